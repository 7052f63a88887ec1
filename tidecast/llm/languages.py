"""Language identification as a mixture: the share of each language in a document.

A language is a distribution over letter trigrams, learned from labelled documents. A
document may mix languages, so expectation-maximisation estimates the shares that explain its
trigrams best. More languages always explain more; a penalty per language decides how many
the document really holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.corpus import in_fold, read_table

GRAM_BITS = 16
UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """Lower-case code point of each letter below 65,536, and a space for anything else."""
    table = np.full(1 << 16, 32, np.uint32)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def trigram_counts(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams centred on each letter of the whole text, and how often each occurs."""
    if not text:
        return np.empty(0, np.uint16), np.empty(0, np.int64)
    raw = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = letters[np.minimum(raw, len(letters) - 1)]
    beyond = raw >= len(letters)
    if beyond.any():
        known = np.unique(raw[beyond])
        alpha = known[[chr(c).isalpha() for c in known]]
        codes = np.where(np.isin(raw, alpha), raw, codes)
    padded = np.concatenate(([32], codes, [32])).astype(np.uint32)
    grams = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77)
             + padded[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return np.unique((grams[codes != 32] >> np.uint32(32 - GRAM_BITS)).astype(np.uint16), return_counts=True)


def _shares(likelihood: np.ndarray, counts: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Language shares by expectation-maximisation, and their log-likelihood."""
    shares = np.full(likelihood.shape[1], 1.0 / likelihood.shape[1])
    total = counts.sum()
    for _ in range(rounds):
        shares = shares * ((counts / (likelihood @ shares)) @ likelihood) / total
    return shares, float(counts @ np.log(likelihood @ shares))


def language_mixture(likelihood: np.ndarray, counts: np.ndarray, penalty: float,
                     rounds: int = 12) -> tuple[np.ndarray, float]:
    """Shares of the chosen languages (0 for the others) and the confidence in the largest.

    ``likelihood`` has a row per distinct trigram and a column per language. Languages join in
    order of their share among all of them while each raises the log-likelihood by more than
    ``penalty`` times the log of the trigram count.
    """
    alone = counts @ np.log(likelihood)
    order = np.argsort(-_shares(likelihood, counts, rounds)[0], kind="stable")
    first = int(np.argmax(alone))
    order = np.concatenate(([first], order[order != first]))
    chosen, shares, best = order[:1], np.ones(1), float(alone[first])
    for size in range(2, len(order) + 1):
        tried, reached = _shares(likelihood[:, order[:size]], counts, rounds)
        if reached - best <= penalty * np.log(counts.sum() + 1):
            break
        chosen, shares, best = order[:size], tried, reached
    mixture = np.zeros(len(order))
    mixture[chosen] = shares
    top = int(np.argmax(mixture))
    certainty = 1.0 / np.exp(np.minimum(alone - alone[top], 50.0)).sum() if len(chosen) == 1 else 1.0
    return mixture, float(min(1.0, mixture[top] * certainty))


def trigram_model(labelled: DataFrame, text_col: str, lang_col: str, id_col: str,
                  max_docs_per_language: int = 5000) -> tuple[list[str], np.ndarray]:
    """Labels and the probability of each hashed trigram per label, one column each.

    Learns from at most about ``max_docs_per_language`` documents of a language, chosen by a
    hash of their ids. The model holds 65,536 numbers per language whatever the corpus size.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    labels = sorted(sizes)
    if not labels:
        return [], np.empty((1 << GRAM_BITS, 0))
    share = F.create_map(*[F.lit(x) for lang in labels
                           for x in (lang, min(1.0, max_docs_per_language / sizes[lang]))])
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, found = letter_table(), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                grams, counts = trigram_counts(text, letters)
                np.add.at(found.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64)), grams, counts)
        for lang, total in found.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": total[seen]})

    counted = (rows.where(draw < share[F.col("lang")]).select("lang", "text")
               .mapInPandas(count, "lang string, gram int, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((1 << GRAM_BITS, len(labels)), 0.1)
    np.add.at(table, (counted["gram"].to_numpy(int), np.searchsorted(labels, counted["lang"].to_numpy(str))),
              counted["n"].to_numpy(float))
    return labels, table / table.sum(axis=0)


def identify_languages(docs: DataFrame, labels: list[str], model: np.ndarray, id_col: str = "doc_id",
                       text_col: str = "text", penalty: float = 3.0) -> DataFrame:
    """Predicted language, confidence and language shares of every row's whole text.

    Adds ``lang_pred``, ``score`` (0 to 1), ``lang_shares`` (a map of the languages found) and
    ``fit`` to the id. ``fit`` is the mean log-likelihood of a trigram in the mixture above that
    of a random one: below 0, none of the languages explains the text. A NULL text, a text
    without letters, or an empty model gives ``und``, 0 and a NULL ``fit``.
    Repeated rows are judged one by one; an empty table gives an empty result; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.astype(np.float64))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, likelihood = letter_table(), shared.value
        for batch in batches:
            found = []
            for text in batch["text"]:
                grams, counts = trigram_counts(text, letters)
                if not len(grams) or not labels:
                    found.append((UNDETERMINED, 0.0, {}, None))
                    continue
                mixture, score = language_mixture(likelihood[grams], counts, penalty)
                fit = counts @ np.log(likelihood[grams] @ mixture) / counts.sum() + np.log(len(likelihood))
                found.append((labels[int(np.argmax(mixture))], score,
                              {labels[k]: float(mixture[k]) for k in np.flatnonzero(mixture)}, float(fit)))
            out = pd.DataFrame(found, columns=["lang_pred", "score", "lang_shares", "fit"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        predict, f"id {id_type}, lang_pred string, score double, lang_shares map<string,double>, fit double",
    ).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    labels, model = trigram_model(docs.where(~in_fold(F.col("doc_id"), 4, 2)), "text", "lang", "doc_id")
    found = identify_languages(docs, labels, model)
    return found.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"),
                        "lang_pred", "score", "lang_shares")
