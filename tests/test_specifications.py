"""Tests that every job with a SQL specification returns the same result as that SQL."""

import pytest

from aircast.catalog import get_all_jobs
from aircast.session import run_together
from aircast.specifications import list_specifications
from tests.support import assert_matches_specification

SPECIFIED_JOBS = [name for name in get_all_jobs() if name in list_specifications()]

# These jobs report on a fixed list of columns, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "correlation_matrix": 54 * 54,
    "explore_features": 56,
    "forecast_feature_drift": 52,
    "preparation_state": 52,
}


@pytest.mark.parametrize("name", SPECIFIED_JOBS)
def test_job_matches_sql_specification_and_handles_empty_input(
    spark, small, awkward, empty, name
):
    job = get_all_jobs()[name]

    def check_sample_tables():
        assert_matches_specification(job(spark, small), small, name)

    def check_edge_case_tables():
        assert_matches_specification(job(spark, awkward), awkward, name)

    def check_empty_tables():
        assert job(spark, empty).toArrow().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )

    run_together(
        spark, [check_sample_tables, check_edge_case_tables, check_empty_tables]
    )
