"""Trending song rankings, updated incrementally as events arrive."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.columns import WIDE_COUNT_TYPE, zero_if_null, decimal_sum
from playtally.functions.documents import (
    as_count,
    as_text,
    decode_utf8,
    with_parsed_json,
)
from playtally.functions.events import UNKNOWN_NAME
from playtally.functions.times import (
    MINUTE,
    from_micros,
    iso_time,
    add_duration,
    time_bucket_start,
)
from playtally.operators.pruning import TimeRanges, max_time_literal
from playtally.operators.ranking import top_per_group, with_global_row_number
from playtally.operators.skew import lookup
from playtally.plans.trending import (
    TRENDING_MINUTES,
    TRENDING_SIZE,
    play_count_order,
    sum_plays_by_song,
)
from playtally.session import get_shuffle_partitions
from playtally.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from playtally.sources import files
from playtally.sources.events import fill_play_defaults, filter_timestamped_events
from playtally.sources.tables import StreamSource, stream_source
from playtally.streaming.runtime import (
    LIVE_TRIGGER,
    Trigger,
    run_backfill,
    for_each_batch,
)

_WINDOW_DURATION = timedelta(minutes=TRENDING_MINUTES)
_SONG_TIME_SCHEMA = "event_time timestamp, artist string, track string"
_MINUTES_SCHEMA = f"{_SONG_TIME_SCHEMA}, playcount {WIDE_COUNT_TYPE}"
_PENDING_SCHEMA = f"{_SONG_TIME_SCHEMA}, playcount bigint, batch string"


def start_trend_table(
    spark: SparkSession,
    source: StreamSource,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain a ranking of all songs in the trailing window from the raw stream.

    The window ends at the high-water mark of arrival times. Each batch adds events entering the
    window to the song totals and subtracts expired ones, so an event is read only when it crosses a
    window boundary. Future-dated events are buffered until the high-water mark reaches them.
    """
    trend_table = _trend_table(spark, output)
    pending_table = AppendTable(
        spark, files.join(output, "pending"), _PENDING_SCHEMA, ["event_time"]
    )
    event_time = col("event_time")

    def process_batch(commit_id: str, records: DataFrame) -> None:
        prev_snapshot = trend_table.read()
        prev_as_of = (
            max_time_literal(prev_snapshot, "as_of")
            if trend_table.exists()
            else from_micros(None)
        )
        as_of = greatest(max_time_literal(records, "arrived_at"), prev_as_of)
        prev_start = add_duration(prev_as_of, -_WINDOW_DURATION)
        start = add_duration(as_of, -_WINDOW_DURATION)
        plays = (
            _parse_plays(records)
            .filter(event_time >= start)
            .withColumn("batch", lit(commit_id))
        )
        new_plays = pending_table.append(
            commit_id, plays, retain=event_time >= prev_start
        )
        prev_plays = pending_table.read().filter(col("batch") != commit_id)
        added_plays = new_plays.union(
            prev_plays.filter(event_time > prev_as_of)
        ).filter(event_time.between(start, as_of))
        expired_plays = prev_plays.filter(
            event_time.between(prev_start, prev_as_of) & (event_time < start)
        )
        song_totals = _update_rolling_sums(prev_snapshot, added_plays, expired_plays)
        # A sentinel row with no song persists `as_of` even when the window is empty.
        sentinel = spark.range(1, numPartitions=1).drop("id")
        ranked = with_global_row_number(song_totals, play_count_order()).unionByName(
            sentinel, allowMissingColumns=True
        )
        trend_table.replace(commit_id, ranked.withColumn("as_of", as_of))

    records = stream_source(spark, source, "stream_records").select(
        "arrived_at", "payload"
    )
    return for_each_batch(records, checkpoint, trigger, process_batch)


def read_trend_table(spark: SparkSession, output: str) -> DataFrame:
    """Read the ranking written by `start_trend_table`."""
    return (
        _trend_table(spark, output).read().filter("events > 0").drop("total", "events")
    )


def start_sliding_trends(
    spark: SparkSession,
    source: StreamSource,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain the top songs per sliding window (one-minute slide) from a stream of stored events.

    History is stored as totals per minute and song, not per window. Each batch re-ranks only the
    windows containing its events, no matter how late those events arrive.
    """
    window_table = _window_table(spark, output)
    minute_table = AppendTable(
        spark, files.join(output, "minutes"), _MINUTES_SCHEMA, ["event_time"]
    )

    def process_batch(commit_id: str, plays: DataFrame) -> None:
        minute_totals = plays.groupBy("event_time", "artist", "track").agg(
            decimal_sum("playcount").alias("playcount")
        )
        affected_minutes = (
            minute_table.append(commit_id, minute_totals)
            .select("event_time")
            .distinct()
        )
        scan_ranges = TimeRanges(
            affected_minutes, "event_time", "event_time", _WINDOW_DURATION
        )
        stale_windows = (
            _assign_sliding_windows(affected_minutes).select("window_start").distinct()
        )
        required_minutes = stale_windows.select(
            _explode_window_minutes("window_start", MINUTE).alias("event_time")
        ).distinct()
        history = minute_table.read().filter(scan_ranges.overlap())
        top_songs = _rank_songs_by_window(
            lookup(history, required_minutes, ["event_time"], "left_semi")
        )
        window_table.upsert(
            commit_id, top_songs.join(stale_windows, "window_start", "left_semi")
        )

    plays = fill_play_defaults(
        filter_timestamped_events(stream_source(spark, source, "music_events"))
    ).select(
        time_bucket_start("event_time", MINUTE).alias("event_time"),
        "artist",
        "track",
        "playcount",
    )
    return for_each_batch(plays, checkpoint, trigger, process_batch)


def read_sliding_trends(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by `start_sliding_trends`."""
    return _window_table(spark, output).read()


def trending_now_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from all stream records and return the ranking. The top five songs are trending."""
    return read_trend_table(
        spark, run_backfill(start_trend_table, spark, data_dir, "stream_records")
    )


def trending_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from all stored events and return the top five songs per sliding window."""
    output = run_backfill(start_sliding_trends, spark, data_dir, "music_events")
    return read_sliding_trends(spark, output)


def _trend_table(spark: SparkSession, output: str) -> SnapshotTable:
    schema = (
        "artist string, track string, play_count bigint, position bigint, as_of timestamp, "
        f"total {WIDE_COUNT_TYPE}, events bigint"
    )
    return SnapshotTable(spark, output, schema)


def _update_rolling_sums(
    song_totals: DataFrame, added_plays: DataFrame, expired_plays: DataFrame
) -> DataFrame:
    def to_deltas(plays: DataFrame, sign: int) -> DataFrame:
        delta = col("playcount").cast("decimal(19,0)") * sign
        return plays.select("artist", "track", delta, lit(sign))

    return (
        song_totals.select("artist", "track", "total", "events")
        .union(to_deltas(added_plays, 1))
        .union(to_deltas(expired_plays, -1))
        .groupBy("artist", "track")
        .agg(F.sum("total").alias("total"), F.sum("events").alias("events"))
        .filter("events > 0")
        .withColumn("play_count", col("total").try_cast("bigint"))
    )


def _window_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "window_start timestamp, window_end timestamp, position int, artist string, track string, "
        "play_count bigint"
    )
    return KeyedTable(
        spark, output, schema, key=["window_start"], order_by=["window_start"]
    )


def _parse_plays(records: DataFrame) -> DataFrame:
    def extract_name(field: str) -> Column:
        """Extract a name, defaulting to 'Unknown' if missing. An explicit JSON null stays null."""
        value = col("doc")[field]
        return when(value.isNull(), UNKNOWN_NAME).otherwise(as_text(value)).alias(field)

    fields = ["timestamp", "artist", "track", "playcount"]
    return with_parsed_json(records, decode_utf8("payload"), fields).select(
        iso_time(as_text("doc.timestamp")).alias("event_time"),
        extract_name("artist"),
        extract_name("track"),
        zero_if_null(as_count("doc.playcount")).alias("playcount"),
    )


def _rank_songs_by_window(minute_totals: DataFrame) -> DataFrame:
    """Return the top songs in each window from their per-minute totals.

    Rows are repartitioned by song before being exploded into windows, so the exploded rows are
    aggregated and pruned to the top songs without being shuffled.
    """
    partitioned_df = minute_totals.repartition(
        get_shuffle_partitions(minute_totals.sparkSession), "artist", "track"
    )
    window_totals = sum_plays_by_song(
        _assign_sliding_windows(partitioned_df), "window_start"
    )
    top_songs = top_per_group(
        window_totals, ["window_start"], play_count_order(), TRENDING_SIZE
    )
    return top_songs.withColumn(
        "window_end", add_duration("window_start", _WINDOW_DURATION)
    )


def _assign_sliding_windows(minutes_df: DataFrame) -> DataFrame:
    """Explode each per-minute row into one row per window containing it, adding `window_start`."""
    return minutes_df.withColumn(
        "window_start", _explode_window_minutes("event_time", -MINUTE)
    )


def _explode_window_minutes(start_col: str, step: timedelta) -> Column:
    return explode(
        array(*(add_duration(start_col, n * step) for n in range(TRENDING_MINUTES)))
    )
