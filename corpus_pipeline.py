"""Pipeline that turns raw documents into training pieces.

Each stage takes the documents that the stage before kept and returns them with the same
columns; the last returns piece ids. ``run`` applies all stages and stores what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import broadcast_if_small
from tidecast.llm.corpus import read_table, stored
from tidecast.llm.languages import identify_languages, trigram_model
from tidecast.llm.line_dedup import delete_repeated_blocks
from tidecast.llm.mixing import mix_sources
from tidecast.llm.pieces import encode_pieces, model_path, read_model
from tidecast.llm.set_join import similar_documents

# Held-out documents in the learned languages reach 2 and more, texts in other languages stay below 0.
LEAST_FIT = 0.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a mixture of the labelled languages explains better than chance.

    A NULL text or one without letters goes. Without any labels, all others stay.
    """
    labels, model = trigram_model(docs, "text", "lang", "doc_id")
    if not labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, labels, model)
    known = stored(found.where(F.col("fit") >= LEAST_FIT).select(F.col("doc_id").alias("known_id")).distinct(),
                   "known_languages")
    same = F.col("doc_id").eqNullSafe(F.col("known_id"))
    return docs.where("text is not null").join(broadcast_if_small(known), same, "left_semi")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without blocks of earlier ones; a document that consists of such blocks goes."""
    found = delete_repeated_blocks(docs).where("not emptied")
    columns = [F.col("text") if c == "text" else F.col(f"row.{c}") for c in docs.columns]
    kept = found.select(*columns)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document (by id) of each group of near copies: five-word shingles, 0.8 or more.

    Of fully repeated rows one stays. Only their few hashes are joined, so no text is shuffled
    to find them.
    """
    groups = similar_documents(docs, shingle_words=5, percent=80)
    copies = stored(groups.where("component_id <> doc_id").select("doc_id").distinct(), "near_copies")
    row_hash = F.xxhash64("doc_id", "text")
    repeated = stored(docs.groupBy(row_hash.alias("repeated")).count().where("count > 1").select("repeated"), "repeated_rows")
    kept = docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    again = row_hash == F.col("repeated")
    return kept.join(repeated, again, "left_anti").unionByName(
        kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once; those of small sources up to 1.5 times on average."""
    return mix_sources(docs, max_repeats=1.5).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document in the mixture."""
    return encode_pieces(docs, read_model(model_path()))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("piece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
