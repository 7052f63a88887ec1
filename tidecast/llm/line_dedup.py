"""Line deduplication by pairwise alignment.

A document that repeats lines of earlier documents is aligned with each of them, and common
blocks are deleted from the later one. Candidates come from hashes of passages, the shortest
runs of lines with enough words: every repeated passage leads from each later document to the
earliest one that holds it, so a passage in a million documents makes a million pairs and not
their square, and a block of short lines is found whoever else holds its single lines.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidecast.llm.corpus import read_table, stored

LINE_WORDS = r"[^\x20\x09-\x0D]+"
HASH_BASE = 0x9E3779B97F4A7C15


def patience_matches(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of equal lines, in order.

    Lines that occur once on each side anchor the alignment, as far as they keep their order;
    equal lines next to an anchor or an edge join it, and the gaps are aligned likewise.
    """
    matches, todo = [], [(0, len(left), 0, len(right))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and left[a] == right[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and left[a_end - 1] == right[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once_left, once_right = Counter(left[a:a_end]), Counter(right[b:b_end])
        place = {line: k for k, line in enumerate(right[b:b_end], b) if once_right[line] == 1}
        both = [(k, place[line]) for k, line in enumerate(left[a:a_end], a) if once_left[line] == 1 and line in place]
        if not both:  # every shared line repeats: anchor its first occurrences
            place = {line: k for k, line in reversed(list(enumerate(right[b:b_end], b)))}
            both = sorted((k, place[line]) for line, k in
                          {x: k for k, x in reversed(list(enumerate(left[a:a_end], a)))}.items() if line in place)
        anchors = _longest_rising(both)
        if not anchors:
            continue
        matches += anchors
        edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
        todo += [(p[0] + 1, q[0], p[1] + 1, q[1]) for p, q in zip(edges, edges[1:], strict=False)]
    return sorted(matches)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence whose second numbers rise."""
    tops: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for k, (_, value) in enumerate(pairs):
        pile = bisect.bisect_left(tops, value)
        before.append(at[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [value]
        at[pile:pile + 1] = [k]
    out, k = [], at[-1] if at else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def passages(lines: Iterable, words: Iterable, min_words: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Starts, ends and hashes of each document's shortest runs of lines with ``min_words`` words.

    One run starts at each line and one ends at each, so together those inside a block of
    ``min_words`` or more cover all of it. All documents are hashed in one pass.
    """
    lines = list(lines)
    if not lines:
        return []
    sizes = np.array([len(x) for x in lines])
    edges = np.concatenate(([0], np.cumsum(sizes)))
    first, last = np.repeat(edges[:-1], sizes), np.repeat(edges[1:], sizes)
    hashes = np.concatenate(lines, dtype=np.int64, casting="unsafe").view(np.uint64) + np.uint64(HASH_BASE)
    total = np.concatenate(([0], np.cumsum(np.concatenate(list(words), dtype=np.int64, casting="unsafe"))))
    each = np.arange(len(hashes))
    ends = np.maximum(np.searchsorted(total, total[:-1] + min_words), each + 1)
    starts = np.minimum(np.searchsorted(total, total[1:] - min_words, "right") - 1, each)
    ahead, back = ends <= last, (starts >= first) & (ends[starts] != each + 1)
    start, end = np.concatenate((each[ahead], starts[back])), np.concatenate((ends[ahead], each[back] + 1))
    order = np.argsort(start, kind="stable")
    start, end = start[order], end[order]
    power, inverse = (np.cumprod(np.full(len(hashes), x, np.uint64)) for x in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64)))
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * power)))
    keys = ((running[end] - running[start]) * inverse[start]).view(np.int64)
    start, end, cuts = start - first[start], end - first[start], np.searchsorted(start, edges)
    return [(start[a:b], end[a:b], keys[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def common_passages(later: tuple, earlier: tuple) -> tuple[list[int], list[int]]:
    """Lines of the later document in passages that the earlier one has too, and those that moved.

    Passages in the same order on both sides align. All other common ones moved: they cross the
    alignment or come again, and are taken together, so any order takes the same time.
    """
    keys, other = later[2].tolist(), earlier[2].tolist()
    shared = set(keys).intersection(other)
    common = [k for k, key in enumerate(keys) if key in shared]
    aligned = {common[a] for a, _ in patience_matches([keys[k] for k in common], [key for key in other if key in shared])}
    in_order, moved = set(), set()
    for k in common:
        (in_order if k in aligned else moved).update(range(later[0][k], later[1][k]))
    return sorted(in_order | moved), sorted(moved - in_order)


def repeated_blocks(later: list[int], words: list[int], earlier: list[int], min_words: int) -> list[int]:
    """Lines of ``later`` in common blocks of at least ``min_words`` words."""
    n_words = dict(zip(later, words, strict=True))
    return common_passages(*passages([later, earlier], [words, [n_words.get(line, 0) for line in earlier]], min_words))[0]


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def cut(value: str | None, lines) -> str | None:
        if lines is None or value is None:
            return value
        gone = set(lines)
        return "\n".join(line for k, line in enumerate(value.split("\n")) if k not in gone)

    return pd.Series([cut(*row) for row in zip(text, dropped, strict=True)], dtype=object)


def _document(id_col: Column, text: Column) -> Column:
    """Identity and order of a document: its id, then its text for rows that share an id."""
    return F.struct(id_col.alias("id"), F.xxhash64(text).alias("text"))


def delete_repeated_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = 8) -> DataFrame:
    """Delete from each document the line blocks that an earlier document (by id) has too.

    Returns ``row`` (the input row as a struct, so its column names can't clash), ``text``
    (what is left, its lines joined as before), ``dropped_lines`` (their positions, from 0; NULL if
    nothing was deleted), ``moved_lines`` (those that stood in another order in an earlier
    document, or come again) and ``emptied`` (lines were deleted and no word is left). Common
    blocks of fewer than ``min_words`` words recur by chance and stay. A later copy of a whole
    document ends up empty. NULL and empty texts are returned as they are; fully repeated rows
    count as one document, so none of them deletes the other; an empty table gives an empty result.
    """
    split = F.split(F.col(text_col), "\n")
    lines = stored(docs.where(F.col(text_col) != "").select(
        _document(F.col(id_col), F.col(text_col)).alias("doc"),
        F.transform(split, lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform(split, lambda x: F.regexp_count(x, F.lit(LINE_WORDS))).alias("words")), "lines")

    @F.pandas_udf("array<long>")
    def passage_hashes(hashes: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([keys for _, _, keys in passages(hashes, words, min_words)], dtype=object)

    each = lines.select("doc", F.explode(passage_hashes("hashes", "words")).alias("passage")).distinct()
    first = each.groupBy("passage").agg(F.min("doc").alias("earlier"), F.count("*").alias("n")).where("n > 1")
    pairs = each.join(first, "passage").where(F.col("doc") > F.col("earlier")).select("doc", "earlier").distinct()

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(map(common_passages, passages(batch["hashes"], batch["words"], min_words),
                             passages(batch["other"], batch["other_words"], min_words)))
            yield pd.DataFrame({"id": batch["id"], "hash": batch["hash"], "dropped": [x for x, _ in found],
                                "moved": [x for _, x in found]})

    id_type = docs.schema[id_col].dataType.simpleString()
    own = lines.dropDuplicates(["doc"])
    both = pairs.join(own, "doc").join(own.select(
        F.col("doc").alias("earlier"), F.col("hashes").alias("other"), F.col("words").alias("other_words")), "earlier")
    aligned = both.select(F.col("doc.id").alias("id"), F.col("doc.text").alias("hash"), "hashes", "words", "other", "other_words").mapInPandas(
        align, f"id {id_type}, hash long, dropped array<int>, moved array<int>")
    dropped = aligned.where(F.size("dropped") > 0).groupBy("id", "hash").agg(*(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(f"{c}_lines") for c in ("dropped", "moved")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_hash"),
                       F.col(text_col).alias("own_text"))
    same = rows["own_id"].eqNullSafe(dropped["id"]) & (rows["own_hash"] == dropped["hash"])
    # Found without the cut text: a filter on that would cut every text twice, in twice as many Python workers.
    with_words = F.transform(F.split("own_text", "\n"), lambda line, k: F.when(line.rlike(LINE_WORDS), k))
    left = F.exists(F.array_except(with_words, "dropped_lines"), lambda k: k.isNotNull())
    return rows.join(dropped, same, "left").select(
        "row", _without_lines("own_text", "dropped_lines").alias("text"), "dropped_lines", "moved_lines",
        F.when(F.col("dropped_lines").isNull(), False).otherwise(~left).alias("emptied"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line blocks that earlier documents hold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return delete_repeated_blocks(docs).select("row.doc_id", "text", "dropped_lines", "moved_lines")
