"""Tests that queries succeed on empty input tables."""

import pytest

from playtally.commands import named_queries
from playtally.plans.latency import average_latency
from playtally.plans.stream_log import throughput_summary
from tests.support import assert_rows_equal

# Reports with a fixed row count. All others return no rows for empty input.
FIXED_ROW_COUNTS = {
    "average_latency": 1,
    "catalog_rollup": 1,
    "dashboard_kpis": 4,
    "listen_profile": 6,
    "serving_snapshot": 1,
    "throughput_summary": 1,
    "trending_panel": 10,
}


@pytest.mark.parametrize("name", named_queries())
def test_every_query_handles_empty_input(spark, empty_dir, name):
    assert len(
        named_queries()[name](spark, empty_dir).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)


def test_summaries_return_zeros_for_empty_input(spark, empty_dir):
    assert_rows_equal(average_latency(spark, empty_dir), [(0.0, 0)])
    assert_rows_equal(throughput_summary(spark, empty_dir), [(0, 0, None, 0)])
