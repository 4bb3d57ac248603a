"""End-to-end event pipeline: chart responses, keyed messages, consumer, store and trending."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from playtally.defaults import AS_OF
from playtally.functions.columns import safe_sum
from playtally.functions.times import MINUTE, as_utc, instant
from playtally.operators.ranking import best_first, top
from playtally.plans.trending import TRENDING_MINUTES, TRENDING_SIZE
from playtally.sinks.event_store import event_store
from playtally.sinks.messages import Destination, as_sink
from playtally.sources import files
from playtally.sources.raw_json import stream_envelope_records, stream_responses
from playtally.sources.tables import StreamSource, table_path
from playtally.sources.workspace import new_scratch_path, materialize
from playtally.streaming.consumer import Consumer
from playtally.streaming.producer import EVENT_TOPIC, start_producer
from playtally.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    LIVE_TRIGGER,
    Trigger,
    for_each_batch,
)

CHART_SOURCE = "chart"


def start_event_path(
    spark: SparkSession,
    source: StreamSource,
    messages: Destination,
    store: str,
    archive: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
    other_records: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Start the producer and a consumer of its messages. Each resumes from its own checkpoint.

    The store supports a single writer, so `other_records` is unioned into the consumer's input.
    """
    producer = start_producer(
        spark, source, messages, files.join(checkpoint, "producer"), trigger
    )
    if trigger == AVAILABLE_NOW_TRIGGER:
        producer.awaitTermination()
    event_messages = (
        as_sink(messages).subscribe(spark).filter(col("topic") == EVENT_TOPIC)
    )
    records = event_messages.select(
        concat_ws("-", lit(CHART_SOURCE), "poll_id", "position").alias("event_id"),
        col("poll_id").alias("delivery_id"),
        col("position").alias("record_no"),
        col("published_at").alias("received_at"),
        lit(None).cast("string").alias("sequence_no"),
        col("value").alias("raw_data"),
        col("value").cast("binary").alias("payload"),
    )
    if other_records is not None:
        records = records.unionByName(other_records, allowMissingColumns=True)
    process_batch = Consumer(spark, store, archive).handle
    return [
        producer,
        for_each_batch(
            records, files.join(checkpoint, "consumer"), trigger, process_batch
        ),
    ]


def start_json_intake(
    spark: SparkSession,
    envelopes: str,
    responses: str,
    messages: Destination,
    store: str,
    archive: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> list[StreamingQuery]:
    """Ingest two raw JSON directories, record envelopes and chart responses, into one event store.

    Malformed envelopes and invalid records go to the store's quarantine. Malformed responses go to
    the producer's dead-letter topic.
    """
    polls = stream_responses(spark, responses)
    records = stream_envelope_records(spark, envelopes)
    return start_event_path(
        spark, polls, messages, store, archive, checkpoint, trigger, records
    )


def read_events_with_lineage(spark: SparkSession, store: str) -> DataFrame:
    """Read stored events with their source type, document ID and position in that document."""
    source = when(col("event_id").startswith(CHART_SOURCE), CHART_SOURCE).otherwise(
        "envelope"
    )
    events = event_store(spark, store).read()
    return events.select(
        source.alias("source"),
        col("delivery_id").alias("document_id"),
        col("record_no").alias("position"),
        col("written_at").alias("processed_at"),
        "artist",
        "track",
        "playcount",
    )


def compute_song_activity(
    spark: SparkSession, store: str, as_of: datetime, minutes: int = TRENDING_MINUTES
) -> DataFrame:
    """Aggregate event and play counts per song, and rank the songs trending at `as_of`."""
    song_key = ["artist", "track"]
    window_start = as_utc(as_of) - minutes * MINUTE
    is_recent = col("written_at").between(instant(window_start), instant(as_of))
    events = event_store(spark, store).read()
    song_totals = events.groupBy(*song_key).agg(
        count("*").alias("stored_events"),
        safe_sum("playcount").alias("total_playcount"),
        safe_sum(when(is_recent, col("playcount"))).alias("recent_playcount"),
    )
    song_totals = materialize(song_totals, "songs")
    active_songs = song_totals.filter(col("recent_playcount").isNotNull())
    top_songs = top(
        active_songs, best_first("recent_playcount", *song_key), TRENDING_SIZE
    )
    trending_ranks = top_songs.select(
        *song_key, col("position").alias("trending_position")
    )
    return song_totals.join(trending_ranks, song_key, "left")


def chart_to_trending_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run all saved polls through the event pipeline and return the resulting song activity."""
    root = new_scratch_path(spark, "event-path")
    dir_names = ("messages", "store", "archive", "checkpoint")
    paths = {name: files.join(root, name) for name in dir_names}
    source = table_path(data_dir, "chart_polls")
    for query in start_event_path(
        spark, source, **paths, trigger=AVAILABLE_NOW_TRIGGER
    ):
        query.awaitTermination()
    return compute_song_activity(spark, paths["store"], as_of)
