"""Quality rules applied as a short-circuit cascade.

Every rule rejects a document for one kind of fault. The verdict is the same in any order,
so the order is chosen for speed: each rule's run time and rejection share are measured on a
sample, rules run by rejections per second, and a document leaves at its first rejection.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.corpus import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 8
_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_window_words(words: list[bytes], width: int = WINDOW) -> int:
    """How many words stand in ``width``-word windows that occur twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows = (windows ^ (windows >> np.uint64(29))) * _MIX + ids[k:k + n]
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[width:width + n] -= repeated
    return int((np.cumsum(edges[:-1]) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated windows."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            repeated_lines(text), repeated_window_words(words))


def _too_many_symbols(text: str) -> bool:
    return 10 * sum(map(text.count, SYMBOLS)) > len(text.split())


def _mostly_shouting(text: str) -> bool:
    upper = sum(map(str.isupper, text.split()))
    return 10 * upper > 3 * len(text.split())


def _few_distinct_words(text: str) -> bool:
    """Under a fifth of the words are distinct within spans of 200 words."""
    words = text.split()
    spans = range(0, len(words), 200)
    distinct = sum(len(set(words[i:i + 200])) for i in spans)
    return len(words) >= 20 and 5 * distinct < len(words)


def _stuttering(text: str) -> bool:
    """Over a fifth of the words repeat the word before."""
    words = text.split()
    return 5 * sum(map(str.__eq__, words[1:], words)) > len(words)


def _odd_word_length(text: str) -> bool:
    words = len(text.split())
    letters = len(text) - sum(map(text.count, SPACES))
    return not 2 * words <= letters <= 20 * words


def _few_letter_words(text: str) -> bool:
    words = text.split()
    return 10 * sum(any(map(str.isalpha, w)) for w in words) < 7 * len(words)


def _mostly_repeated_lines(text: str) -> bool:
    """Over three tenths of five or more lines repeat an earlier line."""
    lines = text.count("\n") + 1
    return lines >= 5 and 10 * repeated_lines(text) > 3 * lines


# name -> whether a text is rejected
RULES: dict[str, Callable[[str], bool]] = {
    "symbols": _too_many_symbols,
    "shouting": _mostly_shouting,
    "few_distinct_words": _few_distinct_words,
    "stuttering": _stuttering,
    "word_length": _odd_word_length,
    "few_letter_words": _few_letter_words,
    "repeated_lines": _mostly_repeated_lines,
}


def cascade_order(docs: DataFrame, rules: dict[str, Callable[[str], bool]], text_col: str = "text",
                  sample_rows: int = 1000) -> list[str]:
    """Rule names by rejections per second on ``sample_rows`` rows, best first.

    The sample only sets the order; it can't change which documents are kept. Rules that
    reject nothing in it come last, cheapest first.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t for t in batch["text"] if t]
            for name, rejects in rules.items():
                start = time.perf_counter()
                rejected = sum(map(rejects, texts))
                yield pd.DataFrame({"rule": [name], "seconds": [time.perf_counter() - start],
                                    "rejected": [rejected]})

    sample = docs.select(F.col(text_col).alias("text")).limit(sample_rows)
    found = (sample.mapInPandas(measure, "rule string, seconds double, rejected long")
             .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
             .collect())
    cost = {r["rule"]: (-r["rejected"] / max(r["seconds"], 1e-9), r["seconds"]) for r in found}
    return sorted(rules, key=lambda name: (cost.get(name, (0.0, 0.0)), name))


def quality_cascade(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    rules: dict[str, Callable[[str], bool]] | None = None,
                    min_words: int = 20, max_repeat_percent: int = 30,
                    sample_rows: int = 1000) -> DataFrame:
    """Measure every text and judge it by the rules in cascade order.

    Returns one row per input row: the id, the measures of :func:`text_measures`,
    ``base_failed`` (fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated windows), ``kept`` and ``rejected_by`` (``base``, the first rejecting rule,
    or NULL). A NULL or empty text has no words and fails the base test. Repeated rows are
    judged one by one; an empty table gives an empty result; other columns are ignored.
    """
    rules = RULES if rules is None else rules
    ordered = [(name, rules[name]) for name in cascade_order(docs, rules, text_col, sample_rows)]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([text_measures(t) for t in batch["text"]], columns=columns, dtype="int64")
            failed = (out["n_words"] < min_words) | (
                100 * out["n_repeat_words"] > max_repeat_percent * out["n_words"])
            out["base_failed"] = failed
            by = ["base" if bad else next((name for name, rejects in ordered if rejects(text)), None)
                  for bad, text in zip(failed, batch["text"], strict=True)]
            out["rejected_by"] = pd.Series(by, dtype=object)
            out["kept"] = out["rejected_by"].isna()
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    id_type = docs.schema[id_col].dataType.simpleString()
    judged = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        judge, f"id {id_type}, " + ", ".join(f"{c} long" for c in columns)
        + ", base_failed boolean, rejected_by string, kept boolean")
    return judged.select(F.col("id").alias(id_col), *columns, "base_failed", "kept", "rejected_by")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality cascade for every document."""
    return quality_cascade(read_table(spark, data_dir, "documents"))
