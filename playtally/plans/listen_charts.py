"""Daily and weekly charts built from the listen history, using local calendar dates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    lag,
    when,
)

from playtally.functions.text import is_non_empty
from playtally.functions.times import instant, local_date, local_week, utc_date
from playtally.operators.pruning import TimeRanges
from playtally.operators.ranking import best_first, top_per_group
from playtally.plans.listeners import MIN_VALID_TIMESTAMP
from playtally.sinks.parquet import overwrite_day_partitions
from playtally.sources.tables import read_source, read_table, table_path
from playtally.sources.workspace import new_scratch_path, materialize

# A local day lasts 25 hours when daylight saving time ends.
_MAX_DAY_LENGTH = timedelta(hours=25)


def build_daily_chart(listens: DataFrame, size: int = 10) -> DataFrame:
    """Return each day's top songs by listen count, breaking ties by most distinct listeners.

    Counting distinct listeners shuffles every listen, so it is done only for songs with enough
    listens to qualify for the chart.
    """
    song_day_key = ["chart_day", "artist", "track"]
    valid_listens = (
        listens.filter(
            col("listened_at").isNotNull()
            & is_non_empty("artist")
            & is_non_empty("track")
        )
        .withColumn("chart_day", local_date("listened_at"))
        .select(*song_day_key, "listener_id")
    )
    rank = F.rank().over(Window.partitionBy("chart_day").orderBy(desc("listen_count")))
    candidates = (
        valid_listens.groupBy(*song_day_key)
        .agg(count("*").alias("listen_count"))
        .withColumn("rank", rank)
        .filter(col("rank") <= size)
    )
    counts = (
        valid_listens.join(materialize(candidates, "contenders"), song_day_key)
        .groupBy(*song_day_key, "listen_count")
        .agg(count_distinct("listener_id").alias("listener_count"))
    )
    sort_order = [
        desc("listen_count"),
        *best_first("listener_count", "artist", "track"),
    ]
    return top_per_group(counts, ["chart_day"], sort_order, size).select(
        "chart_day", "position", "artist", "track", "listen_count", "listener_count"
    )


def publish_daily_charts(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Write the daily charts, overwriting the matching day partitions, and return the table."""
    charts = build_daily_chart(read_source(spark, source, "listens"))
    return overwrite_day_partitions(charts, table, "chart_day")


def refresh_daily_charts(
    spark: SparkSession, source: str, table: str, export_day: date
) -> DataFrame:
    """Overwrite only the day partitions affected by one export, and return the table."""
    listens = read_source(spark, source, "listens").filter(
        col("listened_at").isNotNull()
    )
    export_listens = listens.filter(col("export_day") == export_day)
    affected_days = export_listens.select(
        local_date("listened_at").alias("chart_day")
    ).distinct()
    time_ranges = TimeRanges(
        export_listens, "listened_at", "listened_at", _MAX_DAY_LENGTH
    )
    charts = build_daily_chart(listens.filter(time_ranges.overlap())).join(
        affected_days, "chart_day", "left_semi"
    )
    return overwrite_day_partitions(charts, table, "chart_day")


def build_weekly_chart(listens: DataFrame, size: int = 40) -> DataFrame:
    """Return each week's top artists with their movement, peak position and weeks on the chart."""
    counts = (
        listens.filter(col("listened_at").isNotNull() & is_non_empty("artist"))
        .groupBy(local_week("listened_at").alias("week_start"), "artist")
        .agg(count("*").alias("listen_count"))
    )
    top_artists = top_per_group(
        counts, ["week_start"], best_first("listen_count", "artist"), size
    )

    artist_window = Window.partitionBy("artist").orderBy("week_start")
    position = col("position")
    weeks_on_chart = count("*").over(artist_window)
    charted_last_week = lag("week_start").over(artist_window) == date_sub(
        "week_start", 7
    )
    previous_position = when(charted_last_week, lag(position).over(artist_window))
    movement = (
        when(weeks_on_chart == 1, "new")
        .when(previous_position.isNull(), "return")
        .when(position < previous_position, "up")
        .when(position > previous_position, "down")
        .otherwise("same")
    )
    return top_artists.select(
        "week_start",
        "position",
        "artist",
        "listen_count",
        previous_position.alias("previous_position"),
        F.min(position).over(artist_window).alias("peak_position"),
        weeks_on_chart.alias("weeks_on_chart"),
        movement.alias("movement"),
    )


def compute_completeness(listens: DataFrame) -> DataFrame:
    """Compute the cumulative share of each UTC day's listens by export delay in days (`nights`).

    Listens with a null timestamp, or one before 2000 from a reset device clock, are excluded.
    """
    listen_day = utc_date("listened_at")
    counts_by_delay = (
        listens.filter(col("listened_at") >= instant(MIN_VALID_TIMESTAMP))
        .groupBy(
            listen_day.alias("listen_day"),
            datediff("export_day", listen_day).alias("nights"),
        )
        .agg(count("*").alias("listen_count"))
    )
    day_window = Window.partitionBy("listen_day")
    cumulative_count = F.sum("listen_count").over(day_window.orderBy("nights"))
    return counts_by_delay.withColumn(
        "known_share", cumulative_count / F.sum("listen_count").over(day_window)
    )


def export_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each day's listens arrive, to show when its chart can be considered final."""
    return compute_completeness(read_table(spark, data_dir, "listens"))


def daily_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten songs of every local day and read them back."""
    source = table_path(data_dir, "listens")
    return publish_daily_charts(spark, source, new_scratch_path(spark, "daily-charts"))


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 40 artists."""
    return build_weekly_chart(read_table(spark, data_dir, "listens"))
