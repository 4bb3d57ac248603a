"""Test that every query with a SQL equivalent returns the same rows in Spark and DuckDB."""

import pytest

from playtally.commands import named_queries
from playtally.restated import load_restated_queries
from tests.support import assert_matches_sql

BATCH_SQL = load_restated_queries("playtally.plans")
ALL_SQL = load_restated_queries("playtally.plans", "playtally.streaming")


@pytest.mark.parametrize("name", ALL_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        named_queries()[name](spark, sample_dir), ALL_SQL[name], sample_dir
    )


@pytest.mark.parametrize("name", BATCH_SQL)
def test_query_matches_sql_on_edge_case_tables(
    spark, awkward_dir, low_thresholds, name
):
    assert_matches_sql(
        named_queries()[name](spark, awkward_dir), BATCH_SQL[name], awkward_dir
    )
