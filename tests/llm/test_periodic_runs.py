"""Periodic runs against a brute-force search over all stretches."""

import hashlib
import random
import time

import numpy as np

from tidecast.llm import periodic_runs


def _all_runs(words):
    """Every maximal stretch with its smallest period, by comparing each word with the one a period before."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(5)
    seen = 0
    for _ in range(3000):
        words = []
        while len(words) < rng.randrange(10, 260):
            block = [rng.randrange(rng.choice((1, 2, 3, 50))) for _ in range(rng.randrange(1, 45))]
            words += block * rng.randrange(1, 6) + block[:rng.randrange(len(block) + 1)]
        expected = _all_runs(words)
        assert periodic_runs.periodic_runs(np.array(words)) == expected
        seen += len(expected)
    assert seen > 2000


def test_runs_that_overlap_drop_only_repeats():
    runs = [(0, 24, 1), (20, 30, 5)]
    kept = periodic_runs.without_repeats(60, runs)
    assert np.flatnonzero(kept).tolist() == [0, 24, *range(50, 60)]


def test_a_text_of_one_word_takes_no_quadratic_time():
    started = time.monotonic()
    assert periodic_runs.periodic_runs(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]
    assert time.monotonic() - started < 30


def test_texts_collapse_to_one_period(spark):
    texts = [None, "", " \t", "a b c " * 8, "a b c " * 7 + "a b", "x " * 30 + "end\n" + "y z " * 20, "x " * 30 + "end\n" + "y z " * 20]
    rows = spark.createDataFrame([(k, t, "mine", 1) for k, t in enumerate(texts)], "doc_id long, text string, runs string, row int")
    collapsed = periodic_runs.collapse_runs(rows)
    found = {r["row"]["doc_id"]: r for r in collapsed.collect()}
    assert [found[k]["collapsed"] for k in range(7)] == ["", "", "", "a b c", texts[4], "x end y z", "x end y z"]
    assert [tuple(run) for run in found[5]["runs"]] == [(0, 30, 1), (31, 40, 2)]
    digests = {r["doc_id"]: r for r in periodic_runs.run_digests(collapsed).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(digests[0]) == (0, 0, None, None, None, None, nothing, nothing)
    assert tuple(digests[5]) == (5, 2, 0, 30, 1, 30_000, hashlib.sha256(b"0,30,1\n31,40,2\n").hexdigest(),
                                 hashlib.sha256(b"x end y z").hexdigest())
    assert periodic_runs.run_digests(periodic_runs.collapse_runs(rows.limit(0))).count() == 0
