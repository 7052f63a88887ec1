"""Mixing sources to target weights by temperature.

A source's weight is its token share raised to an exponent between 0 (all sources equal) and
1 (as the corpus is), normalised. Bisection finds the exponent that meets a target entropy or
keeps every source within a repetition limit. The weights times a token budget say how often
each source is read: whole passes, then part of one. Each pass deals the source's blocks in a
new random order, and the last pass stops where the source's budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.corpus import read_table, stored

BLOCKS = 1024
WORDS = r"[^\x20\x09-\x0D]+"


def token_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def _block(key: Column) -> Column:
    """Block of a document within its source, from a hash of its id."""
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(BLOCKS)).cast("int")


def _draw(source: Column, block: Column, epoch: Column, seed: int) -> Column:
    """Place of a block in one pass over its source: a hash as a number from 0 to 1."""
    return F.pmod(F.xxhash64(F.lit(seed), source.cast("string"), block.cast("int"), epoch.cast("int")),
                  F.lit(1 << 40)) / float(1 << 40)


def find_exponent(shares: DataFrame, max_repeats: float | None, entropy: float | None,
                  passes: float | None, jobs: int = 4) -> float:
    """Smallest exponent from 0 to 1 that meets the target, by bisection.

    ``shares`` has one row per source and its token ``share``. A growing exponent lowers both
    the weights' entropy and the repetition of the rarest source. ``passes`` is the budget as a
    multiple of all tokens; None stands for reading the largest source once. One aggregation
    evaluates all the exponents that eight halvings can reach, so each job halves eight times.
    A target out of reach gives the nearer end.
    """
    low, high = 0.0, 1.0
    raised = F.pow("share", "exponent")
    for _ in range(jobs):
        tries = [low + (high - low) * k / 256 for k in range(257)]
        found = {r["exponent"]: r for r in
                 shares.select("share", F.explode(F.lit(tries)).alias("exponent")).groupBy("exponent")
                 .agg(F.sum(raised).alias("norm"), F.sum(raised * F.log("share")).alias("logs"),
                      F.max(raised / F.col("share")).alias("most"), F.min(raised / F.col("share")).alias("least"))
                 .collect()}

        def too_flat(k: int) -> bool:
            t = found[tries[k]]
            if entropy is not None:
                return math.log(t["norm"]) - tries[k] * t["logs"] / t["norm"] > entropy
            return (t["most"] / t["least"] if passes is None else passes * t["most"] / t["norm"]) > max_repeats

        if not too_flat(0):
            return low
        left, right = 0, 256
        while right - left > 1:
            middle = (left + right) // 2
            left, right = (middle, right) if too_flat(middle) else (left, middle)
        low, high = tries[left], tries[right]
    return high


def mixture_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 max_repeats: float | None = 1.5, entropy: float | None = None,
                 budget_tokens: int | None = None, seed: int = 7) -> DataFrame:
    """One row per source: its tokens, weight, passes and where the last pass stops.

    Give a repetition limit or a target ``entropy`` (in nats; it wins if both are given).
    Without a budget the largest source is read exactly once and none less often. Token sums
    per block come from one scan; what follows works on at most 1,024 rows per source. A NULL
    source is a source like any other; a source without any word has no weight and no row.
    """
    blocks = stored(docs.select(F.col(source_col).alias("source"), _block(F.col(id_col)).alias("block"),
                                token_count(F.col(text_col)).alias("tokens"))
                    .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mixture_blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    total = sources.agg(F.sum("tokens")).first()[0]
    shares = stored(sources.withColumn("share", F.col("tokens") / F.lit(float(total or 1))), "mixture_sources")
    exponent, norm, passes = 1.0, 1.0, 1.0
    if total:
        passes = None if budget_tokens is None else budget_tokens / total
        exponent = find_exponent(shares, max_repeats, entropy, passes)
        norm, least = shares.agg(F.sum(F.pow("share", F.lit(exponent))),
                                 F.min(F.pow("share", F.lit(exponent - 1)))).first()
        passes = norm / least if passes is None else passes
    weight = F.pow("share", F.lit(exponent)) / F.lit(float(norm))
    # Rounded so that a source meant to be read once isn't read 0.999... times.
    planned = (shares.withColumn("weight", weight)
               .withColumn("passes", F.round(F.lit(float(passes)) * F.col("weight") / F.col("share"), 9))
               .withColumn("full_passes", F.floor("passes").cast("int")))
    # The last pass takes blocks in its own order up to the block nearest to the budget.
    held = blocks.withColumnRenamed("tokens", "block_tokens").alias("b").join(
        planned.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source"))).select("s.*", "block", "block_tokens")
    held = held.withColumn("draw", _draw(F.col("source"), F.col("block"), F.col("full_passes"), seed))
    so_far = F.sum("block_tokens").over(Window.partitionBy("source").orderBy("draw", "block"))
    rest = (F.col("passes") - F.col("full_passes")) * F.col("tokens")
    return (held.withColumn("taken", so_far - F.col("block_tokens") / 2 <= rest)
            .groupBy("source", "tokens", "share", "weight", "passes", "full_passes")
            .agg(F.coalesce(F.max(F.when(F.col("taken") & (rest > 0), F.col("draw"))), F.lit(-1.0)).alias("last_draw")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 7, **target) -> DataFrame:
    """The mixture itself: every row as often as its source's weight asks for.

    Returns ``row`` (the input row as a struct, so its column names can't clash), ``source``,
    ``epoch`` (the pass, from 0), ``block`` and ``position`` (0 to 1). Ordered by ``position``
    the sources interleave at their weights and each pass goes block by block. ``target`` goes
    to :func:`mixture_plan`. Rows without words travel with their block; a source without any
    word is left out. Repeated rows and NULL ids are kept. An empty table gives an empty result.
    """
    plan = stored(mixture_plan(docs, id_col, text_col, source_col, seed=seed, **target)
                  .select(F.col("source").alias("planned"), "full_passes", "last_draw"), "mixture_plan")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), _block(F.col(id_col)).alias("block"))
    dealt = (rows.join(plan, rows["source"].eqNullSafe(plan["planned"]))
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("full_passes"))))
             .withColumn("draw", _draw(F.col("source"), F.col("block"), F.col("epoch"), seed))
             .where((F.col("epoch") < F.col("full_passes")) | (F.col("draw") <= F.col("last_draw"))))
    length = F.col("full_passes") + F.greatest(F.col("last_draw"), F.lit(0.0))
    return dealt.select("row", "source", "epoch", "block", ((F.col("epoch") + F.col("draw")) / length).alias("position"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training order of all documents: small sources repeat, none more than 1.5 times."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, max_repeats=1.5)
    return mixed.select("row.doc_id", "source", "epoch", "block", "position")
