"""Periodic runs of words: passages that repeat the same few words over and over.

Reading a text word by word, a word that equals the one ``lag`` words before lengthens the
match of that lag, and a lag whose match ends after enough words gives a run. Following every
earlier occurrence of every word takes quadratic time, so only lags that can still lead to a run
are followed. A run of period ``p`` repeats passages of at least ``p`` words, and within it the
latest earlier occurrence of such a passage lies exactly ``p`` words back. So for each passage
size (16 words, then doubling) a word follows just the lag to the latest occurrence of the
passage that it ends: at most one lag per word and size, however often a word occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3
PASSAGE = 16  # matched words that every run has: more than MIN_WORDS less the period, or twice the period
RUNS = "array<struct<start:long,length:long,period:long>>"


def latest_lags(codes: np.ndarray) -> np.ndarray:
    """Distance from each place to the latest earlier one with the same code, 0 if there is none."""
    order = np.argsort(codes, kind="stable")
    again = codes[order[1:]] == codes[order[:-1]]
    lags = np.zeros(len(codes), np.int64)
    lags[order[1:][again]] = (order[1:] - order[:-1])[again]
    return lags


def periodic_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run among words given as numbers, in order.

    A run has at least ``MIN_WORDS`` words and ``MIN_REPEATS`` periods, and no neighbouring word
    extends it. Time grows with the number of words times its logarithm.
    """
    runs: list[tuple[int, int, int]] = []
    size, passages = 1, np.unique(codes, return_inverse=True)[1].astype(np.int64)
    while 2 * size <= len(codes):
        # Passages of double size: one number per distinct pair of neighbours, so equal numbers mean equal words.
        pairs = passages[:-size] * len(codes) + passages[size:]
        distinct, passages = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            break
        size *= 2
        if size < PASSAGE:
            continue
        lags = latest_lags(passages)
        places = np.flatnonzero((lags <= size) & (lags > (size // 2 if size > PASSAGE else 0)))
        active = matched = last = 0
        for place, lag in [*zip(places.tolist(), lags[places].tolist(), strict=True), (-1, 0)]:
            if lag == active and place == last + 1:
                matched += 1
            else:
                if matched + active >= max(MIN_WORDS, MIN_REPEATS * active) and active:
                    runs.append((last + size - matched - active, matched + active, active))
                active, matched = lag, size
            last = place
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Marks the words to keep: each run's first period and everything outside runs."""
    edges = np.zeros(n_words + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:-1]) == 0


def collapse(text: str | None) -> tuple[list[tuple[int, int, int]], bytes]:
    """Runs of one text, and its words with each run cut down to one period."""
    words = text.encode().split() if text else []
    if len(words) < MIN_WORDS:
        return [], b" ".join(words)
    slots: dict[bytes, int] = {}
    runs = periodic_runs(np.fromiter((slots.setdefault(w, len(slots)) for w in words), np.int64, len(words)))
    if runs:
        words = [words[k] for k in np.flatnonzero(without_repeats(len(words), runs)).tolist()]
    return runs, b" ".join(words)


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find periodic runs in every whole text and cut each down to its first period.

    Words lie between ASCII white space. Returns ``row`` (the input row as a struct, so its
    column names can't clash), ``runs`` (start, length and period in words, by start, then
    period) and ``collapsed`` (the kept words joined by one space). A word goes if any run holds
    it after that run's first period. A NULL or empty text has no runs and collapses to an empty
    one; repeated rows are treated alike; an empty table gives an empty result.
    """
    kind = pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                      ("collapsed", pa.string())])

    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results = [collapse(text.as_py()) for text in batch]
            runs = pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in runs]
                             for runs, _ in results], kind[0].type)
            texts = pa.array([text for _, text in results], pa.binary()).cast(pa.string())
            yield pa.StructArray.from_arrays([runs, texts], fields=list(kind))

    return docs.select(F.struct("*").alias("row"), found(F.col(text_col)).alias("found")).select(
        "row", "found.runs", "found.collapsed")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document: number of runs, the run repeated most often, and digests of all runs and of the kept words.

    The most repeated run has the greatest length by period; of equal ones the first counts, then the
    one with the smaller period.
    """
    def better(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    nothing = F.lit(None).cast("struct<start:long,length:long,period:long>")
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = F.aggregate("runs", nothing, better)
    return collapsed.select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "best.start", "best.length", "best.period",
             F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
