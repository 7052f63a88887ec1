"""Stored winners survive a check, and a repeated merge changes nothing."""

from tidecast.plans import selection_jobs
from tidecast.session import new_run_dir


def _rows(df):
    return sorted(map(str, df.collect()))


def test_merged_winners_stay_stored(spark, sf001):
    store = new_run_dir(spark, "test_reselection")
    first = selection_jobs.reselection_check(spark, sf001, store=store)
    flagged = first.where("reselect").count()
    before = _rows(selection_jobs.stored_winners(spark, store, "2021-01-17"))
    merged = _rows(selection_jobs.partial_reselection_merge(spark, sf001, store=store))
    assert len(merged) == len(before) and 0 < len(set(merged) - set(before)) <= flagged
    selection_jobs.reselection_check(spark, sf001, store=store).count()
    assert _rows(selection_jobs.stored_winners(spark, store, "2021-01-17")) == merged
    assert _rows(selection_jobs.partial_reselection_merge(spark, sf001, store=store)) == merged
