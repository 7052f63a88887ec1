"""Comparisons in large groups of near copies, and joins that leave texts where they are."""

import random

import numpy as np

import corpus_pipeline


def test_known_languages_are_found_without_shuffling_texts(spark):
    """Made-up texts in two languages."""
    texts = [("en", "the cat sat on the mat and looked at the dog"), ("de", "der hund liegt unter dem tisch und schaut")]
    docs = spark.createDataFrame([(k, texts[k % 2][1], texts[k % 2][0]) for k in range(40)],
                                 "doc_id long, text string, lang string")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        kept = corpus_pipeline.keep_known_languages(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert kept.count() == 40
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
