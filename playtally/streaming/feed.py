"""Materialized feed of the latest events, so requests do not have to replay the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.times import add_duration
from playtally.operators.pruning import max_time_literal
from playtally.plans.stream_log import (
    FEED_LOOKBACK,
    build_feed,
    replay_shards,
    get_oldest_per_shard,
)
from playtally.sinks.tables import AppendTable, SnapshotTable
from playtally.sources import files
from playtally.sources.tables import SCHEMAS, StreamSource, stream_source
from playtally.streaming.runtime import (
    LIVE_TRIGGER,
    Trigger,
    run_backfill,
    for_each_batch,
)

_FEED_SCHEMA = "position int, sequence_no string, event_timestamp string, artist string, track string"


def start_feed(
    spark: SparkSession,
    source: StreamSource,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Start a stream that overwrites the feed snapshot whenever records arrive.

    Only records that can still appear in the feed are retained: those within `FEED_LOOKBACK` of the
    latest arrival, and the oldest of each shard, as a fallback for when the shard is idle.
    """
    schema = SCHEMAS["stream_records"]
    feed_table = SnapshotTable(spark, output, _FEED_SCHEMA)
    recent_table = AppendTable(
        spark, files.join(output, "recent"), schema, ["arrived_at"]
    )
    oldest_table = SnapshotTable(spark, files.join(output, "oldest"), schema)

    def process_batch(commit_id: str, records: DataFrame) -> None:
        cutoff = add_duration(
            max_time_literal(recent_table.read().union(records), "arrived_at"),
            -FEED_LOOKBACK,
        )
        is_recent = col("arrived_at") >= cutoff
        recent_table.append(commit_id, records.filter(is_recent), retain=is_recent)
        oldest_table.replace(
            commit_id, get_oldest_per_shard(oldest_table.read().union(records))
        )
        retained_records = (
            recent_table.read()
            .filter(is_recent)
            .union(oldest_table.read().filter(~is_recent))
        )
        feed_table.replace(
            commit_id, build_feed(replay_shards(retained_records, cutoff))
        )

    records = stream_source(spark, source, "stream_records", parse=False)
    return for_each_batch(records, checkpoint, trigger, process_batch)


def read_feed(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by `start_feed`."""
    return SnapshotTable(spark, output, _FEED_SCHEMA).read()


def latest_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed from all stream records and return the 20 latest events."""
    return read_feed(spark, run_backfill(start_feed, spark, data_dir, "stream_records"))
