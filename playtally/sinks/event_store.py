"""Keyed event store shared by the consumer, backfill and archive merge jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    unix_micros,
)

from playtally.functions.events import (
    EVENT_FIELDS,
    event_columns,
    latency_ms,
    unknown_fields,
)
from playtally.functions.times import from_micros, utc_iso
from playtally.sinks.tables import KeyedTable
from playtally.sources.events import filter_events_between
from playtally.sources.tables import SCHEMAS, read_source

# Lineage of an event version. Deduplication compares these columns in order and keeps the latest.
LINEAGE_COLUMNS = {
    "written_at": "timestamp",
    "delivery_id": "bigint",
    "record_no": "int",
    "sequence_no": "string",
    "object_path": "string",
}
STORE_SCHEMA = ", ".join(
    [
        SCHEMAS["music_events"],
        "extra string",
        *(f"{name} {dtype}" for name, dtype in LINEAGE_COLUMNS.items()),
    ]
)
QUARANTINE_SCHEMA = (
    "delivery_id bigint, record_no int, sequence_no string, reason string, raw_data string, "
    "received_at timestamp"
)

# Event columns populated by the sender. The consumer sets the other three.
SENT_COLUMNS = [
    name
    for name in EVENT_FIELDS
    if name not in ("event_id", "processed_at", "latency_ms")
]


def event_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the event table, keyed by `event_id`. `extra` holds unknown fields as JSON."""
    return KeyedTable(
        spark,
        path,
        STORE_SCHEMA,
        key=["event_id"],
        newest_by=list(LINEAGE_COLUMNS),
        order_by=["written_at"],
    )


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of records rejected by the consumer, with the reason and raw data."""
    return KeyedTable(spark, path, QUARANTINE_SCHEMA, key=["delivery_id", "record_no"])


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events from an event store or a plain Parquet export of one."""
    store = event_store(spark, path)
    return store.read() if store.exists() else read_source(spark, path, "music_events")


def read_events_around(
    spark: SparkSession, path: str, start: datetime, end: datetime
) -> DataFrame:
    """Read a subset of `read_events` that includes every event between `start` and `end`.

    An event can only be replaced by a later version, so rows written before the earliest write of
    those events can be skipped. This avoids a full table scan for recent time ranges.
    """
    store = event_store(spark, path)
    if not store.exists():
        return read_source(spark, path, "music_events")
    written_at = col("written_at")
    min_written_micros, has_null_written_at = (
        filter_events_between(store.versions(), start, end)
        .agg(F.min(unix_micros(written_at)), bool_or(written_at.isNull()))
        .first()
    )
    return store.read(
        narrow=(
            None
            if has_null_written_at
            else written_at >= from_micros(min_written_micros)
        )
    )


def to_store_rows(events: DataFrame) -> DataFrame:
    """Add `extra` and the lineage columns as typed nulls where they are missing."""
    optional = {"extra": "string", **LINEAGE_COLUMNS}
    missing = {
        name: dtype for name, dtype in optional.items() if name not in events.columns
    }
    return events.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def enrich_records(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert decoded, valid records to store rows with an event ID, processing time and latency.

    The ID is derived from the stream sequence number, which makes redelivery idempotent. Records
    without a sequence number fall back to their delivery ID and record number. Records from
    non-stream sources provide their own `event_id`.
    """
    event_id = coalesce(
        "event_id" if "event_id" in records.columns else lit(None),
        concat(lit("seq-"), "sequence_no"),
        concat_ws("-", lit("call"), "delivery_id", "record_no"),
    )
    enriched = {
        "event_id": event_id,
        **event_columns(*SENT_COLUMNS),
        "processed_at": utc_iso("received_at"),
        "latency_ms": latency_ms("received_at", col("doc.sent_time")),
        "extra": unknown_fields("text"),
        "written_at": col("received_at"),
    }
    columns = [value.alias(name) for name, value in enriched.items()]
    position_columns = ["delivery_id", "record_no", "sequence_no"]
    return to_store_rows(
        records.select(*columns, *position_columns, *passthrough_columns)
    )
