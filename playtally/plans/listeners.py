"""Listener activity and retention reports.

Listens are aggregated to days or weeks before any window function to limit skew. Even a shared
account with a large part of the history sends at most one row per day or week to a task.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
)

from playtally.functions.text import null_if_empty
from playtally.functions.times import instant, local_date, local_week
from playtally.operators.ranking import argmax
from playtally.sources.tables import read_table

# Earlier timestamps come from devices whose clock was reset.
MIN_VALID_TIMESTAMP = datetime(2000, 1, 1, tzinfo=UTC)


def build_recap(listens: DataFrame) -> DataFrame:
    """Summarize each listener's listens, artists, top artist, active days and longest streak."""
    valid_listens = listens.filter(col("listener_id").isNotNull())
    artist_stats = (
        valid_listens.groupBy("listener_id", null_if_empty("artist").alias("artist"))
        .count()
        .groupBy("listener_id")
        .agg(
            F.sum("count").alias("listen_count"),
            count("artist").alias("artist_count"),
            argmax("artist", "count").alias("top_artist"),
        )
    )
    row_number = F.row_number().over(Window.partitionBy("listener_id").orderBy("day"))
    activity_stats = (
        valid_listens.filter(col("listened_at").isNotNull())
        .select("listener_id", local_date("listened_at").alias("day"))
        .distinct()
        .withColumn("streak", date_sub("day", row_number))
        .groupBy("listener_id", "streak")
        .count()
        .groupBy("listener_id")
        .agg(
            F.sum("count").alias("active_days"), F.max("count").alias("longest_streak")
        )
    )
    return artist_stats.join(activity_stats, "listener_id", "left").fillna(
        0, ["active_days", "longest_streak"]
    )


def retention(listens: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping listeners into cohorts by their first active week."""
    listener_weeks = (
        listens.filter(col("listener_id").isNotNull())
        .filter(col("listened_at") >= instant(MIN_VALID_TIMESTAMP))
        .groupBy("listener_id")
        .agg(collect_set(local_week("listened_at")).alias("weeks"))
        .select(array_min("weeks").alias("cohort_week"), "weeks")
        .withColumn("week", explode("weeks"))
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_window = Window.partitionBy("cohort_week")
    return (
        listener_weeks.groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("active_listeners"))
        .withColumn("cohort_size", F.max("active_listeners").over(cohort_window))
        .withColumn("retention", col("active_listeners") / col("cohort_size"))
    )


def listener_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a personal recap for every listener."""
    return build_recap(read_table(spark, data_dir, "listens"))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention rates for weekly cohorts of new listeners."""
    return retention(read_table(spark, data_dir, "listens"))
