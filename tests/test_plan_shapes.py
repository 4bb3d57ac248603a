"""Test physical plan properties that only affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when, xxhash64

from playtally.commands import named_queries
from playtally.defaults import AS_OF
from playtally.operators import lookups
from playtally.operators.skew import lookup
from playtally.plans.charts import chart_entries
from playtally.plans.trending import trending_in_store
from playtally.sinks import tables
from playtally.sinks.event_store import event_store
from playtally.streaming.consumer import start_consumer
from tests.support import (
    run_stream_to_completion,
    payload,
    get_physical_plan,
    record,
    session_settings,
)

# Disable broadcast joins and lower the AQE thresholds so small tables are planned like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    return lambda name: get_physical_plan(
        named_queries()[name](spark, sample_dir), capsys
    )


def test_trending_pushes_down_filter_and_avoids_global_sort(plan_of):
    plan = plan_of("trending_now")
    assert "GreaterThanOrEqual(processed_at,2026-10-26)" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "event_id" not in plan


def test_throughput_reads_one_column(plan_of):
    assert "ReadSchema: struct<arrived_at:timestamp>" in plan_of("throughput_summary")


def test_rankings_share_one_scan_and_apply_limit_before_shuffle(plan_of):
    plan = plan_of("ranking_labels")
    assert plan.count("ReadSchema") == 1
    assert re.search(r"row_number\(\), 10, Partial", plan)


@pytest.mark.parametrize(
    "name", ["late_event_report", "chart_entries", "lake_week_report"]
)
def test_json_is_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json") == 1
    assert "Python" not in plan


def test_multi_file_input_is_parsed_without_shuffle(spark, awkward_dir, capsys):
    assert "Exchange" not in get_physical_plan(
        chart_entries(spark, awkward_dir), capsys
    )


def test_lookup_uses_skew_join_for_hot_key(spark, capsys):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(20_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id")
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df, capsys)


def test_trending_in_store_pushes_down_written_at_filter(spark, data, capsys):
    delivery = {
        "delivery_id": 1,
        "received_at": AS_OF,
        "records": [record("1", payload(artist="a"))],
    }
    source = data.add("deliveries", [delivery])
    run_stream_to_completion(
        start_consumer, data, source, data.path("store"), data.path("archive")
    )
    plan = get_physical_plan(
        trending_in_store(spark, data.path("store"), AS_OF), capsys
    )
    assert "GreaterThanOrEqual(written_at," in plan


def test_compacted_store_rows_are_read_with_filter_pushdown_and_no_shuffle(
    spark, data, capsys
):
    store = event_store(spark, data.path("store"))
    for commit in range(tables.FAN_IN + 4):
        batch_df = spark.range(
            100 * commit, 100 * commit + 101, numPartitions=1
        ).select(
            col("id").cast("string").alias("event_id"),
            lit(f"artist {commit}").alias("artist"),
            timestamp_seconds(lit(commit)).alias("written_at"),
        )
        store.upsert(
            f"commit-{commit}", batch_df.unionByName(store.read().limit(0), True)
        )

    filtered_df = store.read().filter("artist = 'artist 15'")
    assert len(filtered_df.collect()) == 100
    plan = get_physical_plan(filtered_df, capsys)
    compacted_branch = plan[plan.index("Union") : plan.index("Scan parquet")]
    assert "LeftAnti" in compacted_branch and "Exchange" not in compacted_branch
    assert (
        "EqualTo(artist,artist 15)" in plan and "GreaterThanOrEqual(written_at," in plan
    )


def test_lake_week_report_pushes_down_path_range_filter(plan_of):
    assert "GreaterThanOrEqual(object_path,lake/2026/10/17)" in plan_of(
        "lake_week_report"
    )


def test_lookup_table_prunes_buckets_by_key(spark, monkeypatch, capsys):
    monkeypatch.setattr(lookups, "ROWS_PER_BUCKET", 100)
    table = lookups.LookupTable(
        spark.range(1_000).withColumn("twice", 2 * col("id")), ["id"]
    )
    matched_df = table.matching(spark.range(7, 8))
    assert re.search(
        r"PartitionFilters: \[.*_bucket#\d+L = \d",
        get_physical_plan(matched_df, capsys),
    )
    assert matched_df.collect() == [(7, 14)]
