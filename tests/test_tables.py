"""Test the restart-safe tables and the shared workspace."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit, raise_error

from playtally.operators.pruning import MAX_TIME_RANGES, TimeRanges
from playtally.plans.sql_requests import SOURCE_ERRORS
from playtally.session import run_concurrently
from playtally.sinks import tables
from playtally.sources.workspace import materialize, scratch_space
from tests.support import assert_rows_equal, at, frame

SCHEMA = "key string, value int"


def test_append_is_idempotent_per_commit(spark, data):
    table = tables.AppendTable(spark, data.path("table"), SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    for commit in ("first", "second", "second"):
        table.append(commit, frame(spark, SCHEMA, [(commit, 1)]))
    assert_rows_equal(table.read(), [("first", 1), ("second", 1)])


def test_failed_write_is_not_visible_and_can_be_retried(spark, data):
    table = tables.SnapshotTable(spark, data.path("table"), SCHEMA)
    table.replace("first", frame(spark, SCHEMA, [("old", 1)]))
    with pytest.raises(SOURCE_ERRORS):
        table.replace("second", table.read().withColumn("value", raise_error("key")))
    assert_rows_equal(table.read(), [("old", 1)])
    table.replace("second", table.read().withColumn("value", lit(2)))
    assert_rows_equal(table.read(), [("old", 2)])


def test_later_of_two_concurrent_commits_fails(spark, data, monkeypatch):
    fast_table, slow_table = (
        tables.AppendTable(spark, data.path("table"), SCHEMA) for _ in range(2)
    )
    write_parquet = DataFrameWriter.parquet

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        fast_table.append("fast", frame(spark, SCHEMA, [("fast", 1)]))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(tables.ConcurrentWriteError):
        slow_table.append("slow", frame(spark, SCHEMA, [("slow", 1)]))
    assert_rows_equal(fast_table.read(), [("fast", 1)])
    slow_table.append("slow", frame(spark, SCHEMA, [("slow", 1)]))
    assert_rows_equal(fast_table.read(), [("fast", 1), ("slow", 1)])


def test_compaction_preserves_upserts_and_deletes(spark, data, monkeypatch):
    monkeypatch.setattr(tables, "FAN_IN", 2)
    table = tables.KeyedTable(spark, data.path("table"), SCHEMA, key=["key"])
    changes = [
        ("abc", ""),
        ([None], ""),
        ("b", "a"),
        ("d", ""),
        ([None], "c"),
        ("c", "d"),
    ]
    expected = {}
    for version, (upserted_keys, deleted_keys) in enumerate(changes):
        updates_df = frame(spark, SCHEMA, [(key, version) for key in upserted_keys])
        table.upsert(
            f"commit-{version}",
            updates_df,
            frame(spark, "key string", list(zip(deleted_keys))),
        )
        expected = {
            key: value
            for key, value in expected.items()
            if key not in list(deleted_keys)
        }
        expected.update(dict.fromkeys(upserted_keys, version))
        assert_rows_equal(table.read(), expected.items())
    assert list(Path(table.path).glob("*compacted"))


def test_out_of_order_upsert_does_not_overwrite_newer_version(spark, data):
    table = tables.KeyedTable(
        spark, data.path("table"), SCHEMA, key=["key"], newest_by=["value"]
    )
    table.upsert("first", frame(spark, SCHEMA, [("a", 5), ("a", 4), ("b", 1)]))
    table.upsert("second", frame(spark, SCHEMA, [("a", 3), ("b", 2)]))
    assert_rows_equal(table.read(), [("a", 5), ("b", 2)])


def test_cleanup_removes_only_directories_from_current_run(
    spark, data, monkeypatch, new_run
):
    monkeypatch.setattr(tables, "READER_GRACE", timedelta(seconds=-1))
    df = frame(spark, SCHEMA, [("a", 1)])
    tables.SnapshotTable(spark, data.path("table"), SCHEMA).replace("inherited", df)
    new_run()
    table = tables.SnapshotTable(spark, data.path("table"), SCHEMA)
    table.replace("superseded", df)
    table.replace("current", df)
    remaining_commits = {
        directory.name.rpartition("-")[2] for directory in Path(table.path).iterdir()
    }
    assert remaining_commits == {"inherited", "current"}
    (reclaimable,) = table.reclaim()
    assert reclaimable.endswith("inherited") and Path(reclaimable).exists()


def test_scratch_tables_use_shared_directory_and_are_removed_on_exit(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_space(spark):
        run_concurrently(spark, lambda df: materialize(df, "probe"), [spark.range(3)])
        assert len(list(shared_dir.glob("playtally/*/scratch-*/probe-*"))) == 1
    assert not list(shared_dir.glob("playtally/*/scratch-*"))


def test_time_ranges_exclude_gaps_between_distant_timestamps(spark):
    batch_df = frame(
        spark, "time timestamp", [(at("1970-01-01"),), (at("2026-10-26T12:00"),)]
    )
    in_range = [at("1970-01-01T00:10"), at("2026-10-26T11:50")]
    out_of_range = [at("2000-01-01"), at("2026-10-26T12:10:00.000001")]
    stored_df = frame(spark, "time timestamp", list(zip(in_range + out_of_range)))
    time_ranges = TimeRanges(batch_df, "time", "time", timedelta(minutes=10))
    assert_rows_equal(stored_df.filter(time_ranges.overlap()), zip(in_range))


def test_time_ranges_are_capped_and_cover_every_row(spark):
    times = [(at("2026-01-01") + timedelta(days=day * day),) for day in range(40)]
    batch_df = frame(spark, "time timestamp", times)
    time_ranges = TimeRanges(batch_df, "time", "time")
    assert len(time_ranges.ranges) == MAX_TIME_RANGES
    assert_rows_equal(batch_df.filter(time_ranges.overlap()), times)


@pytest.mark.parametrize("value", [None, 7])
def test_compaction_distributes_rows_with_equal_sort_keys_across_files(
    spark, data, many_partitions, value
):
    table = tables.KeyedTable(
        spark, data.path("table"), SCHEMA, key=["key"], order_by=["value"]
    )
    rows = [(f"key {number}", value) for number in range(2_000)]
    table.upsert("first", frame(spark, SCHEMA, rows[:1_500]))
    table.upsert("second", frame(spark, SCHEMA, rows[1_000:]))
    table.settle()
    assert_rows_equal(table.read(), rows)
    rows_per_file_df = (
        table.versions().select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] <= len(rows) / 4
