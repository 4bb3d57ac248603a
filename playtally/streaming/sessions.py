"""Incremental sessionization in which late-arriving listens can extend and merge sessions.

Spark's session window either drops late rows or rewrites all sessions on every batch, and it sorts
all of a listener's listens in one task. This job instead uses time buckets as long as the session
gap. A listener's listens in one bucket always share a session, so they are pre-aggregated, and
sessions are then built from at most one row per listener and bucket.

Raw listens are not retained. The only state besides the sessions is each session's artist list, so
even an always-active account's session can be extended without rescanning its listens.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.columns import zero_if_null
from playtally.functions.text import null_if_empty
from playtally.functions.times import to_micros, micros_between, time_bucket_index
from playtally.operators.pruning import TimeRanges
from playtally.plans.flows import SESSION_GAP
from playtally.sinks.tables import AppendTable, KeyedTable
from playtally.sources import files
from playtally.sources.tables import StreamSource, stream_source
from playtally.sources.workspace import materialize
from playtally.streaming.runtime import (
    LIVE_TRIGGER,
    Trigger,
    run_backfill,
    for_each_batch,
)

_KEY = ["listener_id", "session_start"]
_SESSION_BOUNDS = ("session_start", "session_end")
_SESSION_SCHEMA = (
    "listener_id bigint, session_start timestamp, session_end timestamp, listen_count bigint, "
    "artist_count bigint"
)
_ARTIST_SCHEMA = "listener_id bigint, session_start timestamp, artist string"


def start_sessions(
    spark: SparkSession,
    source: StreamSource,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Start a stream that upserts sessions and deletes those merged into another session."""
    session_table = _session_table(spark, output)
    artist_table = AppendTable(
        spark, files.join(output, "artists"), _ARTIST_SCHEMA, ["session_start"]
    )

    def process_batch(commit_id: str, listens: DataFrame) -> None:
        listen_counts = materialize(_preaggregate_listens(listens), "pieces")
        candidates = session_table.read(
            narrow=TimeRanges(listen_counts, *_SESSION_BOUNDS, SESSION_GAP).overlap()
        )
        segments = materialize(
            _assign_segments_to_sessions(listen_counts, candidates), "parts"
        )
        new_artists = artist_table.append(
            commit_id,
            _find_new_session_artists(segments, listen_counts, artist_table.read()),
        )
        session_table.upsert(
            commit_id,
            _aggregate_sessions(segments, new_artists),
            deletes=_merged_session_deletes(segments),
        )

    listens = stream_source(spark, source, "listens").select(
        "listener_id", "listened_at", "artist"
    )
    valid_listens = listens.dropna(subset=["listener_id", "listened_at"])
    return for_each_batch(valid_listens, checkpoint, trigger, process_batch)


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by `start_sessions`."""
    return _session_table(spark, output).read()


def listening_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from all listens and return every session, including open ones."""
    return read_sessions(
        spark, run_backfill(start_sessions, spark, data_dir, "listens")
    )


def _session_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, _SESSION_SCHEMA, key=_KEY, order_by=_KEY[::-1])


def _preaggregate_listens(listens: DataFrame) -> DataFrame:
    """Aggregate listens by listener, time bucket (`slot`) and artist."""
    bucket = time_bucket_index("listened_at", SESSION_GAP).alias("slot")
    return listens.groupBy(
        "listener_id", bucket, null_if_empty("artist").alias("artist")
    ).agg(
        F.min("listened_at").alias("session_start"),
        F.max("listened_at").alias("session_end"),
        count("*").alias("listen_count"),
    )


def _assign_segments_to_sessions(
    listen_counts: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Return the segments of all affected sessions, each with its merged session's start and end.

    A segment is a time bucket of new listens (`slot` is set) or a stored session (`stored_start`
    is set).
    """
    buckets = listen_counts.groupBy("listener_id", "slot").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("listen_count").alias("listen_count"),
    )
    candidates = stored_sessions.join(
        buckets.select("listener_id").distinct(), "listener_id", "left_semi"
    )
    candidates = candidates.withColumn("stored_start", col("session_start"))

    listener_window = Window.partitionBy("listener_id").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        listener_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("listener_id", "session_no")
    session_columns = {
        "session_start": F.min("session_start").over(session_window),
        "session_end": F.max("session_end").over(session_window),
        "new_slots": count("slot").over(session_window),
    }
    return (
        buckets.unionByName(candidates, allowMissingColumns=True)
        .withColumn(
            "opens",
            micros_between(max_prev_end, "session_start") > to_micros(SESSION_GAP),
        )
        .withColumn("session_no", count_if("opens").over(listener_window))
        .withColumns(session_columns)
        .filter("new_slots > 0")
        .drop("opens", "session_no", "new_slots")
    )


def _find_new_session_artists(
    segments: DataFrame, listen_counts: DataFrame, stored_artists: DataFrame
) -> DataFrame:
    """Return the segments' artists that are not yet stored for their merged session."""
    stored_key = ["listener_id", "stored_start"]
    bucket_key = ["listener_id", "slot"]
    stored_segments = segments.filter(col("stored_start").isNotNull())
    existing_artists = (
        stored_artists.withColumnRenamed("session_start", "stored_start")
        .filter(TimeRanges(stored_segments, "stored_start", "stored_start").overlap())
        .join(stored_segments, stored_key)
    )
    batch_artists = (
        listen_counts.select(*bucket_key, "artist").dropna().join(segments, bucket_key)
    )
    return (
        batch_artists.unionByName(existing_artists)
        .groupBy(*_KEY, "artist")
        .agg(count_if(col("stored_start") == col("session_start")).alias("listings"))
        .filter("listings = 0")
    )


def _aggregate_sessions(segments: DataFrame, new_artists: DataFrame) -> DataFrame:
    """Aggregate segments into sessions, adding new artists to the count stored for the same key."""
    stored_artist_count = when(
        col("stored_start") == col("session_start"), col("artist_count")
    )
    return (
        segments.groupBy(*_KEY, "session_end")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            F.max(stored_artist_count).alias("listed"),
        )
        .join(new_artists.groupBy(*_KEY).agg(count("*").alias("added")), _KEY, "left")
        .withColumn("artist_count", zero_if_null("listed") + zero_if_null("added"))
    )


def _merged_session_deletes(segments: DataFrame) -> DataFrame:
    """Return tombstones for stored sessions that were merged into an earlier session.

    Each tombstone carries the merged session's end time, so any time-range read that includes the
    deleted row also includes its tombstone.
    """
    superseded = segments.filter("stored_start != session_start")
    return superseded.select(
        "listener_id", col("stored_start").alias("session_start"), "session_end"
    )
