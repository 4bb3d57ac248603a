"""Deduplicate stream events that were resent by producer retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.text import null_if_empty
from playtally.sinks.tables import AppendTable
from playtally.sources.records import parse_stream_events
from playtally.sources.tables import StreamSource, stream_source
from playtally.streaming.runtime import (
    LIVE_TRIGGER,
    Trigger,
    run_backfill,
    write_stream,
)

# Records that match on these columns are duplicates of the same event.
DEDUP_KEY = ["event_timestamp", "artist", "track", "country", "event_type"]
_SCHEMA = ", ".join(f"{name} string" for name in ("sequence_no", *DEDUP_KEY))


def start_dedup(
    spark: SparkSession,
    source: StreamSource,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Emit each event once, regardless of how late its retries arrive.

    Records without an event timestamp are never merged.

    `dropDuplicates` would send every duplicate in a retry storm to one task, whereas an aggregation
    combines them before the shuffle. The aggregation tracks the timestamps of the first and last
    micro-batch containing each event, and the event is new if and only if the two are equal.
    """
    fallback_key = when(null_if_empty("event_timestamp").isNull(), col("sequence_no"))
    new_events = (
        parse_stream_events(stream_source(spark, source, "stream_records"), *DEDUP_KEY)
        .withColumn("batch", current_timestamp())
        .groupBy(*DEDUP_KEY, fallback_key.alias("untimed"))
        .agg(
            F.min("sequence_no").alias("sequence_no"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        .filter("is_new")
    )
    return write_stream(
        new_events, AppendTable(spark, output, _SCHEMA), checkpoint, trigger
    )


def read_deduplicated(spark: SparkSession, output: str) -> DataFrame:
    """Read the output table of `start_dedup`."""
    return AppendTable(spark, output, _SCHEMA).read()


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all stream records and return each event exactly once."""
    return read_deduplicated(
        spark, run_backfill(start_dedup, spark, data_dir, "stream_records")
    )
