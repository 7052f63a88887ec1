"""Selection, refit and winner reports (default straight-line preset) against reference SQL."""

import pytest

from tests.oracle import assert_matches
from tidecast.plans import selection_jobs, store_sql


@pytest.mark.parametrize("name", ["model_selection_run", "refit_forecast_run",
                                  "forecast_accuracy_monitor", "reselection_check",
                                  "partial_reselection_merge",
                                  "winner_error_reports", "forecast_bias_by_step",
                                  "segment_coverage_status"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_selection_job_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(selection_jobs, name)(spark, data_dir)
    assert_matches(df, getattr(store_sql, name.upper() + "_SQL"), data_dir)
