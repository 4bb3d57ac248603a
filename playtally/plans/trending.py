"""Trending songs: play counts from the event store, summed over a trailing window.

Windows are inclusive at both ends and are measured back from an explicit `as_of`.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit

from playtally.defaults import AS_OF, PANEL_TIMESTAMPS
from playtally.functions.columns import safe_sum
from playtally.functions.events import DEFAULT_COUNTRY
from playtally.functions.text import or_default
from playtally.functions.times import (
    MINUTE,
    as_utc,
    instant,
    format_local_iso,
    utc_or_now,
)
from playtally.operators.ranking import best_first, top, top_per_group
from playtally.operators.sequences import trailing_sums
from playtally.sinks.event_store import read_events_around
from playtally.sources.events import (
    fill_play_defaults,
    filter_events_between,
    filter_timestamped_events,
)
from playtally.sources.tables import read_table

TRENDING_MINUTES = 15
PANEL_MINUTES = 5
TRENDING_SIZE = 5
EMPTY_BAR_LABEL = "-"


def play_count_order() -> list[Column]:
    """Return the sort order shared by all trending lists."""
    return best_first("play_count", "artist", "track")


def get_recent_plays(events: DataFrame, as_of: datetime, minutes: int) -> DataFrame:
    """Return events in the window ending at `as_of`, with defaults for missing names and counts."""
    return fill_play_defaults(
        filter_events_between(events, as_utc(as_of) - minutes * MINUTE, as_of)
    )


def sum_plays_by_song(plays: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Return the total `play_count` per song, optionally also grouped by `group_columns`."""
    return plays.groupBy(*group_columns, "artist", "track").agg(
        safe_sum("playcount").alias("play_count")
    )


def trending(
    events: DataFrame, as_of: datetime, minutes: int = TRENDING_MINUTES
) -> DataFrame:
    """Return the top songs by total play count in the window ending at `as_of`."""
    top_songs = top(
        sum_plays_by_song(get_recent_plays(events, as_of, minutes)),
        play_count_order(),
        TRENDING_SIZE,
    )
    return top_songs.withColumns(
        {
            "window": lit(f"{minutes}_minutes"),
            "updated_at": lit(format_local_iso(as_of)),
        }
    )


def trending_in_store(
    spark: SparkSession,
    store: str,
    as_of: datetime | None = None,
    minutes: int = TRENDING_MINUTES,
) -> DataFrame:
    """Return the trending songs from the event store at `as_of`, which defaults to now."""
    as_of = utc_or_now(as_of)
    events = read_events_around(spark, store, as_utc(as_of) - minutes * MINUTE, as_of)
    return trending(events, as_of, minutes)


def build_trending_panel(
    events: DataFrame, timestamps: Sequence[datetime], minutes: int = PANEL_MINUTES
) -> DataFrame:
    """Build the trending panel's labelled bars for each timestamp, padded to `TRENDING_SIZE`."""
    padding = events.sparkSession.range(TRENDING_SIZE, numPartitions=1).drop("id")
    candidates = (
        sum_plays_by_song(get_recent_plays(events, as_of, minutes))
        .unionByName(padding, allowMissingColumns=True)
        .withColumn("as_of", instant(as_of))
        for as_of in timestamps
    )
    bars = top_per_group(
        reduce(DataFrame.union, candidates),
        ["as_of"],
        play_count_order(),
        TRENDING_SIZE,
    )
    label = concat("track", lit(" ("), "artist", lit(")"))
    return bars.select("as_of", "position", label.alias("label"), "play_count").fillna(
        {"label": EMPTY_BAR_LABEL, "play_count": 0}
    )


def rank_songs_by_country(
    events: DataFrame, as_of: datetime, minutes: int = TRENDING_MINUTES
) -> DataFrame:
    """Rank trending songs per country. Events without a country are grouped under 'Global'."""
    country = or_default("country", DEFAULT_COUNTRY).alias("country")
    totals = sum_plays_by_song(get_recent_plays(events, as_of, minutes), country)
    return top_per_group(totals, ["country"], play_count_order(), TRENDING_SIZE).select(
        "country", "position", "artist", "track", "play_count"
    )


def find_rising_songs(
    events: DataFrame, as_of: datetime, minutes: int = TRENDING_MINUTES, limit: int = 20
) -> DataFrame:
    """Return the songs with the largest increase in event count over the previous window."""
    is_current = col("event_time") >= instant(as_utc(as_of) - minutes * MINUTE)
    song_counts = (
        get_recent_plays(events, as_of, 2 * minutes)
        .groupBy("artist", "track")
        .agg(
            count_if(is_current).alias("current_events"),
            count_if(~is_current).alias("previous_events"),
        )
        .withColumn("gain", col("current_events") - col("previous_events"))
    )
    return top(
        song_counts.filter("gain > 0"), best_first("gain", "artist", "track"), limit
    )


def find_song_peaks(events: DataFrame, minutes: int = TRENDING_MINUTES) -> DataFrame:
    """Return the earliest time at which each song's rolling play count reached its maximum."""
    song_keys = ["artist", "track"]
    plays = fill_play_defaults(filter_timestamped_events(events))
    rolling_totals = trailing_sums(
        plays, song_keys, "event_time", "playcount", minutes * MINUTE
    )
    return top_per_group(
        rolling_totals, song_keys, best_first("total", "event_time"), 1
    ).select(
        *song_keys,
        col("event_time").alias("peak_at"),
        col("total").alias("peak_play_count"),
        col("rows").alias("peak_events"),
    )


def trending_now(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    minutes: int = TRENDING_MINUTES,
) -> DataFrame:
    """Return the top five trending songs."""
    return trending(read_table(spark, data_dir, "music_events"), as_of, minutes)


def trending_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's five trending bars at a low-traffic and a high-traffic timestamp."""
    return build_trending_panel(
        read_table(spark, data_dir, "music_events"), PANEL_TIMESTAMPS
    )


def trending_by_country(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top five trending songs per country."""
    return rank_songs_by_country(read_table(spark, data_dir, "music_events"), as_of)


def trending_risers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 20 fastest-rising songs, which lifetime play counts would not reveal."""
    return find_rising_songs(read_table(spark, data_dir, "music_events"), as_of)


def trending_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each song's rolling play count peaked, across the entire event store."""
    return find_song_peaks(read_table(spark, data_dir, "music_events"))
