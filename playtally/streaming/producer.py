"""Producer that converts chart responses into one JSON message per track, keyed by artist.

Messages have the `topic`, `key` and `value` columns that a message broker sink expects. Failed
polls and invalid entries go to a dead-letter topic in the same write, so Spark's file sink commits
both topics exactly once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.columns import once
from playtally.functions.times import epoch_seconds, local_iso
from playtally.sinks.messages import Destination, FileSink, as_sink
from playtally.sources.charts import (
    MIN_ERROR_STATUS,
    entry_artist,
    entry_count,
    entry_track,
    with_entries,
)
from playtally.sources.records import parse_stream_events
from playtally.sources.tables import StreamSource, stream_source
from playtally.streaming.runtime import LIVE_TRIGGER, Trigger, run_backfill

EVENT_TOPIC = "events"
PROBLEM_TOPIC = "problems"


def messages(polls: DataFrame) -> DataFrame:
    """Build messages from batch or streaming polls, truncating each at its first invalid entry.

    Message timestamps come from the poll time, so replays are deterministic.
    """
    completeness_flags = transform("tracks", _is_complete)
    entries = (
        with_entries(polls)
        .withColumn("tracks", once(transform("entries", _extract_track_fields)))
        .withColumn(
            "first_bad", once(nullif(array_position(completeness_flags, False), lit(0)))
        )
        .withColumns(
            {
                "timestamp": local_iso("polled_at"),
                "sent_time": epoch_seconds("polled_at"),
            }
        )
        .select("*", posexplode_outer("tracks").alias("index", "entry"))
        .withColumn("position", col("index") + 1)
        .filter(col("first_bad").isNull() | (col("position") <= col("first_bad")))
        .withColumn("problem", _problem_reason())
    )
    is_event = col("problem").isNull()
    event_json = to_json(struct("timestamp", "entry.*", "sent_time"))
    raw_entry = get("entries", "index").alias("entry")
    problem_json = to_json(struct("problem", "chart_id", "http_status", raw_entry))
    return entries.select(
        "poll_id",
        "position",
        col("polled_at").alias("published_at"),
        coalesce("problem", "entry.artist").alias("key"),
        when(is_event, event_json).otherwise(problem_json).alias("value"),
        when(is_event, EVENT_TOPIC).otherwise(PROBLEM_TOPIC).alias("topic"),
    )


def start_producer(
    spark: SparkSession,
    source: StreamSource,
    output: Destination,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Start a stream that publishes messages for the chart responses in `source`.

    `output` is a directory, written as Parquet unless given as `json=FOLDER` or `orc=FOLDER`.
    Python callers can also pass any `MessageSink`.
    """
    writer = as_sink(output).writer(
        messages(stream_source(spark, source, "chart_polls"))
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_topic(spark: SparkSession, output: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Read a topic's committed messages from a file sink."""
    return FileSink.named(output).read(spark).filter(col("topic") == topic)


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """Read the published events and deserialize them as a subscriber would."""
    fields = [
        "event_timestamp",
        "artist",
        "track",
        "listeners",
        "playcount",
        "sent_time",
    ]
    events = parse_stream_events(
        read_topic(spark, output).withColumnRenamed("value", "payload"), *fields
    )
    return events.select(
        "poll_id", "position", col("key").alias("partition_key"), *fields
    )


def chart_producer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events from all saved polls and read them back."""
    return read_published(
        spark, run_backfill(start_producer, spark, data_dir, "chart_polls")
    )


def chart_producer_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer over all saved polls and return the failed polls and invalid entries."""
    output = run_backfill(start_producer, spark, data_dir, "chart_polls")
    problems = read_topic(spark, output, PROBLEM_TOPIC)
    return problems.select("poll_id", "position", col("key").alias("problem"))


def _extract_track_fields(entry: Column) -> Column:
    """Extract the event fields from a chart entry. Missing or mistyped fields are null."""
    return struct(
        entry_track(entry).alias("track"),
        entry_artist(entry).alias("artist"),
        entry_count(entry, "listeners").alias("listeners"),
        entry_count(entry, "playcount").alias("playcount"),
    )


def _is_complete(track: Column) -> Column:
    has_names = track["track"].isNotNull() & track["artist"].isNotNull()
    return has_names & track["listeners"].isNotNull() & track["playcount"].isNotNull()


def _problem_reason() -> Column:
    return (
        when(col("http_status").isNull(), "timeout")
        .when(col("http_status") >= MIN_ERROR_STATUS, "error_status")
        .when(~col("usable"), "no_tracks")
        .when(col("position") == col("first_bad"), "bad_entry")
    )
