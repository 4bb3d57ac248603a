"""Running aggregates. Spark's state store holds the sums, and only changed rows are upserted."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.columns import finite_or_null, zero_if_null, safe_sum
from playtally.functions.text import is_non_empty
from playtally.functions.times import HOUR, time_bucket_start
from playtally.operators.lookups import LookupTable
from playtally.sinks.tables import KeyedTable
from playtally.sources.records import parse_stream_events, parse_stream_songs
from playtally.sources.tables import StreamSource, read_source, stream_source
from playtally.sources.workspace import materialize
from playtally.streaming.runtime import (
    LIVE_TRIGGER,
    Trigger,
    run_backfill,
    write_stream,
)

TICK_INTERVAL = timedelta(seconds=5)
DISPLAYED_TICKS = 15


def start_artist_totals(
    spark: SparkSession,
    source: StreamSource,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain each artist's event count, total play count and latest track from the raw stream."""
    records = stream_source(spark, source, "stream_records")
    events = parse_stream_events(records, "artist", "track", "playcount")
    totals = events.groupBy("artist").agg(
        count("*").alias("event_count"),
        safe_sum(zero_if_null("playcount")).alias("total_playcount"),
        F.max("arrived_at").alias("last_arrived_at"),
        max_by("track", struct("arrived_at", "sequence_no")).alias("last_track"),
    )
    return write_stream(totals, _artist_table(spark, output), checkpoint, trigger)


def read_artist_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by `start_artist_totals`."""
    return _artist_table(spark, output).read()


def start_metric_history(
    spark: SparkSession,
    source: StreamSource,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain throughput and mean latency per tick. Late samples update their event-time tick."""
    tick_metrics = (
        stream_source(spark, source, "stream_performance")
        .filter(col("measured_at").isNotNull())
        .groupBy(time_bucket_start("measured_at", TICK_INTERVAL).alias("tick_start"))
        .agg(
            count("*").alias("samples"),
            avg(zero_if_null(finite_or_null("latency_ms"))).alias("average_latency_ms"),
        )
        .withColumn("events_per_second", col("samples") / TICK_INTERVAL.total_seconds())
    )
    return write_stream(tick_metrics, _tick_table(spark, output), checkpoint, trigger)


def read_metric_history(spark: SparkSession, output: str) -> DataFrame:
    """Read all ticks, with `shown` flagging the latest ones displayed in the live charts."""
    tick_metrics = _tick_table(spark, output).read()
    display_start = (
        tick_metrics.orderBy(desc("tick_start"))
        .limit(DISPLAYED_TICKS)
        .agg(F.min("tick_start"))
    )
    return tick_metrics.withColumn("shown", col("tick_start") >= display_start.scalar())


def start_live_tracks(
    spark: SparkSession,
    source: StreamSource,
    history: str,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain hourly event counts per song, enriched with historical song and artist listens.

    History is aggregated once at startup. Each batch reads only the counts near its join keys.
    """
    listens = read_source(spark, history, "listens").filter(is_non_empty("artist"))
    counts = listens.groupBy("artist", "track").agg(count("*").alias("track_listens"))
    song_lookup = LookupTable(counts, ["artist", "track"])
    counts = song_lookup.rows.groupBy("artist").agg(
        F.sum("track_listens").alias("artist_listens")
    )
    artist_lookup = LookupTable(counts, ["artist"])

    def enrich_with_history(batch_df: DataFrame) -> DataFrame:
        enriched_df = batch_df = materialize(batch_df, "changed")
        for table in (song_lookup, artist_lookup):
            enriched_df = enriched_df.join(table.matching(batch_df), table.key, "left")
        return enriched_df.withColumn("is_new", col("track_listens").isNull()).fillna(0)

    hourly_counts = (
        parse_stream_songs(stream_source(spark, source, "stream_records"))
        .groupBy(
            time_bucket_start("arrived_at", HOUR).alias("hour_start"), "artist", "track"
        )
        .agg(count("*").alias("live_events"))
    )
    return write_stream(
        hourly_counts,
        _live_track_table(spark, output),
        checkpoint,
        trigger,
        enrich_with_history,
    )


def read_live_tracks(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by `start_live_tracks`."""
    return _live_track_table(spark, output).read()


def artist_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from all stream records and return the totals per artist."""
    output = run_backfill(start_artist_totals, spark, data_dir, "stream_records")
    return read_artist_totals(spark, output)


def metric_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from all latency samples and return the metrics per five-second tick."""
    output = run_backfill(start_metric_history, spark, data_dir, "stream_performance")
    return read_metric_history(spark, output)


def live_tracks_with_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from all stream records and return hourly song activity, flagging new songs."""
    output = run_backfill(
        start_live_tracks, spark, data_dir, "stream_records", "listens"
    )
    return read_live_tracks(spark, output)


def _artist_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "artist string, event_count bigint, total_playcount bigint, last_arrived_at timestamp, "
        "last_track string"
    )
    return KeyedTable(spark, output, schema, key=["artist"])


def _tick_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "tick_start timestamp, samples bigint, events_per_second double, average_latency_ms double"
    return KeyedTable(
        spark, output, schema, key=["tick_start"], order_by=["tick_start"]
    )


def _live_track_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "hour_start timestamp, artist string, track string, live_events bigint, "
        "track_listens bigint, artist_listens bigint, is_new boolean"
    )
    key = ["hour_start", "artist", "track"]
    return KeyedTable(spark, output, schema, key=key, order_by=key)
