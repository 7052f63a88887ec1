"""Merkle manifests against a tree built level by level from whole lists."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidecast.llm import manifest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _proofs(digests):
    """Root of a list and each member's witness, level by level."""
    steps, below = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        runs = [range(k, min(k + 8, len(digests))) for k in range(0, len(digests), 8)]
        for run in runs:
            for own in run:
                step = "".join(digests[k] for k in run if k < own), "".join(digests[k] for k in run if k > own)
                for leaf in below[own]:
                    steps[leaf].append(step)
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        digests = [_hash("".join(digests[k] for k in run)) for run in runs]
    return digests[0], steps


@pytest.mark.parametrize("count", [1, 2, 7, 8, 9, 63, 64, 65, 513, 600])
def test_a_growing_tree_equals_whole_levels(count):
    digests = [_hash(str(k)) for k in range(count)]
    tree = manifest.GrowingTree()
    nodes = [tree.append(digest) for digest in digests]
    root, steps = _proofs(digests)
    assert tree.finish() == root
    assert [[(s["before"], s["after"]) for s in node.witness([])] for node in nodes] == steps


def test_row_digests_tell_null_from_text(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "-", "é"), (None, "", None)], "a long, b string, c string")
    found = [r[0] for r in rows.select(manifest.row_digest(
        F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [_hash("1:1-2:é"), _hash("1:11:-2:é"), _hash("-0:-")]


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_of_parts(spark, levels):
    rng = random.Random(2)
    rows = [(k, part, _hash(f"{part}{k}"), "x") for part, n in (("big", 700), (None, 9), ("é", 1), ("", 64), ("z", 65)) for k in range(n)]
    rows += [(5, "z", _hash("z5"), "x"), (None, "z", _hash("none"), "x")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, root string").repartition(5)
    found = manifest.dataset_manifest(table, "leaf", "lang", "doc_id", levels)
    found = found.withColumn("again", manifest.folded(F.col("row.leaf"), F.col("witness"))).withColumn(
        "other", manifest.folded(F.sha2(F.lit("other"), 256), F.col("witness"))).withColumn(
        "proof", manifest.witness_digest(F.col("witness"))).collect()
    parts = {}
    for doc, part, leaf, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        parts.setdefault(part, []).append((doc, leaf))
    order = sorted(parts, key=lambda part: (part is not None, (part or "").encode()))
    trees = {part: _proofs([leaf for _, leaf in parts[part]]) for part in order}
    root, last = _proofs([trees[part][0] for part in order])
    expected = sorted((str((doc, part)), leaf, trees[part][0], str(steps + last[k]), _hash("".join(a + b for a, b in steps + last[k])))
                      for k, part in enumerate(order) for (doc, leaf), steps in zip(parts[part], trees[part][1], strict=True))
    assert sorted((str((r["row"]["doc_id"], r["row"]["lang"])), r["row"]["leaf"], r["subroot"],
                   str([(s["before"], s["after"]) for s in r["witness"]]), r["proof"]) for r in found) == expected
    assert all(r["root"] == r["again"] == root != r["other"] for r in found)


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(1, None, "d")], "doc_id long, lang string, leaf string")
    found = manifest.dataset_manifest(one, "leaf", "lang", "doc_id").collect()
    assert [(r["subroot"], r["root"], r["witness"]) for r in found] == [("d", "d", [])]
    assert manifest.dataset_manifest(one.limit(0), "leaf", "lang", "doc_id").count() == 0
