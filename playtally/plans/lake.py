"""Compaction, export, merge and reconciliation jobs for the JSON archive and the tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from playtally.defaults import REPORT_FIRST_DAY, REPORT_LAST_DAY
from playtally.functions.columns import zero_if_null, safe_sum
from playtally.functions.events import EVENT_FIELDS, unknown_fields
from playtally.functions.text import is_non_empty, null_if_empty
from playtally.sinks.archive import read_archive, write_archive
from playtally.sinks.event_store import to_store_rows, event_store, read_events
from playtally.sinks.parquet import overwrite_day_partitions
from playtally.sinks.tables import KeyedTable, generate_commit_name
from playtally.sources import files
from playtally.sources.lake import inspect_lake, lake_day, lake_events, read_documents
from playtally.sources.tables import read_source, read_table, table_path
from playtally.sources.workspace import new_scratch_path, materialize

COMPARED_FIELDS = ["artist", "track", "playcount"]


def rejected_files_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rejected archive files and their rejection reasons."""
    schema = "object_path string, modified_at timestamp, reason string"
    return KeyedTable(spark, path, schema, key=["object_path"])


def compact_lake(spark: SparkSession, lake: str, table: str, rejects: str) -> DataFrame:
    """Compact the archive's documents into a Parquet table partitioned by day, and return it.

    Only partitions for days present in `lake` are overwritten. Files without an event are recorded
    in `rejects`. Rebalancing writes one file per small partition and splits skewed ones across tasks.
    """
    parsed = _materialize_parsed_files(spark, lake)
    _record_rejected_files(parsed, rejects)
    events = parsed.filter(col("reason").isNull()).drop("reason")
    events = events.withColumn("lake_day", lake_day())
    return overwrite_day_partitions(
        events.hint("rebalance", "lake_day"), table, "lake_day"
    )


def export_store(spark: SparkSession, store: str, archive: str) -> DataFrame:
    """Export stored events to the JSON archive, overwriting their day partitions, and return it."""
    write_archive(read_events(spark, store), archive)
    return read_archive(spark, archive)


def load_store(spark: SparkSession, source: str, store: str) -> None:
    """Upsert a Parquet export of events into a store, preserving versions with known lineage."""
    events = read_source(spark, source, "music_events")
    event_store(spark, store).upsert(
        generate_commit_name("load"), to_store_rows(events)
    )


def merge_lake(spark: SparkSession, lake: str, store: str, rejects: str) -> None:
    """Upsert archived events into the store. Each event's latest file replaces the entire row.

    The store compares versions by lineage, so order, batching and retries do not affect the result.
    """
    missing_id_reason = when(null_if_empty("event_id").isNull(), "no_event_id")
    parsed = _materialize_parsed_files(spark, lake).withColumn(
        "reason", coalesce("reason", missing_id_reason)
    )
    _record_rejected_files(parsed, rejects)
    upserts = parsed.filter(col("reason").isNull()).withColumnRenamed(
        "modified_at", "written_at"
    )
    event_store(spark, store).upsert(
        generate_commit_name("archive"), to_store_rows(upserts)
    )


def reconcile(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Compare the store and archive by event ID, returning the match status and differing fields."""
    compared = struct(*COMPARED_FIELDS)
    stored = events.select("event_id", compared.alias("stored"))
    archived = (
        lake_events(objects, "event_id", *COMPARED_FIELDS)
        .filter(is_non_empty("event_id"))
        .groupBy("event_id")
        .agg(
            max_by(compared, struct("modified_at", "object_path")).alias("archived"),
            count("*").alias("copies"),
        )
    )
    store_values = col("stored")
    lake_values = col("archived")
    status = (
        when(lake_values.isNull(), "store_only")
        .when(store_values.isNull(), "lake_only")
        .when(store_values == lake_values, "same")
        .otherwise("different")
    )
    differing_fields = [
        when(
            (store_values != lake_values)
            & ~store_values[name].eqNullSafe(lake_values[name]),
            name,
        )
        for name in COMPARED_FIELDS
    ]
    return stored.join(archived, "event_id", "full").select(
        "event_id",
        status.alias("status"),
        array_compact(array(*differing_fields)).alias("differing_fields"),
        zero_if_null("copies").alias("lake_copies"),
    )


def aggregate_daily_artists(
    objects: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Aggregate event, distinct track and play counts per archive day and artist.

    Files outside the date range are filtered out before parsing.
    """
    in_range = objects.withColumn("lake_day", lake_day()).filter(
        col("lake_day").between(first_day, last_day)
    )
    return (
        lake_events(in_range, "artist", "track", "playcount")
        .groupBy("lake_day", "artist")
        .agg(
            count("*").alias("event_count"),
            count_distinct("track").alias("track_count"),
            safe_sum(zero_if_null("playcount")).alias("total_playcount"),
        )
    )


def report_days(
    spark: SparkSession, lake: str, first_day: date, last_day: date
) -> DataFrame:
    """Return daily artist totals from the archive at `lake` for an inclusive date range."""
    return aggregate_daily_artists(
        read_documents(spark, lake, (first_day, last_day)), first_day, last_day
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a new table and read it back."""
    root = new_scratch_path(spark, "compaction")
    lake = table_path(data_dir, "lake_objects")
    events = compact_lake(
        spark, lake, files.join(root, "events"), files.join(root, "rejects")
    )
    return events.select("object_path", "lake_day", *EVENT_FIELDS).drop("sent_time")


def lake_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored events to a new archive and read them back."""
    store = table_path(data_dir, "music_events")
    archived = export_store(spark, store, new_scratch_path(spark, "archive"))
    return archived.select(
        "event_id", "folder", "artist", "track", "playcount", "latency_ms"
    )


def event_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store, merge the archive into it, and return each event's upsert outcome."""
    root = new_scratch_path(spark, "upsert")
    store = files.join(root, "store")
    load_store(spark, table_path(data_dir, "music_events"), store)
    existing_ids = read_events(spark, store).select(
        "event_id", lit(True).alias("was_stored")
    )
    merge_lake(
        spark, table_path(data_dir, "lake_objects"), store, files.join(root, "rejects")
    )
    outcome = (
        when(col("object_path").isNull(), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    output_columns = ["processed_at", "artist", "track", "country", "playcount"]
    merged = read_events(spark, store).join(existing_ids, "event_id", "left")
    return merged.select("event_id", outcome.alias("outcome"), *output_columns)


def store_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event store with the archive, since the two are not written atomically."""
    return reconcile(
        read_table(spark, data_dir, "music_events"),
        read_table(spark, data_dir, "lake_objects"),
    )


def lake_week_report(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REPORT_FIRST_DAY,
    last_day: date = REPORT_LAST_DAY,
) -> DataFrame:
    """Return daily event and play counts per artist for one week of the archive."""
    return report_days(spark, table_path(data_dir, "lake_objects"), first_day, last_day)


def _materialize_parsed_files(spark: SparkSession, lake: str) -> DataFrame:
    """Parse all files into typed rows and materialize them to avoid rereading many small files."""
    parsed = inspect_lake(read_documents(spark, lake), *EVENT_FIELDS)
    extra = when(col("reason").isNull(), unknown_fields("body"))
    return materialize(parsed.withColumn("extra", extra).drop("body"), "documents")


def _record_rejected_files(parsed: DataFrame, rejects: str) -> None:
    rejected = parsed.filter(col("reason").isNotNull())
    rejected_files_table(parsed.sparkSession, rejects).upsert(
        generate_commit_name("sweep"), rejected
    )
