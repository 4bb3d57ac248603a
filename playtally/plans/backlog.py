"""Per-minute consumer lag metrics for the stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from playtally.functions.columns import zero_if_null
from playtally.functions.times import DAY, MINUTE, to_micros, time_bucket_index
from playtally.sources.records import unpack_deliveries
from playtally.sources.tables import read_table
from playtally.sources.workspace import materialize

_COUNT_COLUMNS = ("arrived", "delivered", "lost")
_MINUTES_PER_DAY = DAY // MINUTE


def backlog(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return arrived, delivered and lost counts and the closing backlog per shard and minute.

    Each record is counted at its arrival and delivery minutes, never exploded across those between.
    The backlog is a running sum, and the oldest pending record is the earliest arrival among all
    later deliveries. Both windows process one row per minute, regardless of shard volume.
    """
    counts = materialize(_aggregate_by_minute(records, deliveries), "minutes")
    minutes = _build_minute_spine(counts).join(counts, ["shard_id", "minute"], "left")
    minutes = minutes.fillna(0, _COUNT_COLUMNS)
    shard_window = Window.partitionBy("shard_id")
    later_window = shard_window.orderBy(desc("minute")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    pending_count = F.sum(expr("arrived - delivered - lost")).over(
        shard_window.orderBy("minute")
    )
    start = col("minute") * to_micros(MINUTE)
    oldest_age = (
        start
        + to_micros(MINUTE)
        - unix_micros(F.min("first_arrival").over(later_window))
    )
    return minutes.select(
        "shard_id",
        timestamp_micros(start).alias("minute_start"),
        *_COUNT_COLUMNS,
        pending_count.alias("backlog"),
        (greatest(zero_if_null(oldest_age), lit(0)) / 1000).alias("oldest_age_ms"),
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's consumer backlog and the age of its oldest pending record."""
    records, deliveries = (
        read_table(spark, data_dir, name, parse=False)
        for name in ("stream_records", "deliveries")
    )
    return backlog(records, deliveries)


def _aggregate_by_minute(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return counts and the `first_arrival` of delivered records per shard and active minute."""
    first_received_at = F.min("received_at").alias("at")
    first_deliveries = (
        unpack_deliveries(deliveries).groupBy("sequence_no").agg(first_received_at)
    )
    is_lost = col("at").isNull()
    is_delivery = col("step") == 1
    event_times = array("arrived_at", when(~is_lost, greatest("at", "arrived_at")))
    return (
        records.join(first_deliveries, "sequence_no", "left")
        .select("*", posexplode(array_compact(event_times)).alias("step", "time"))
        .groupBy("shard_id", time_bucket_index("time", MINUTE).alias("minute"))
        .agg(
            count_if(~is_delivery).alias("arrived"),
            count_if(is_delivery).alias("delivered"),
            count_if(is_lost).alias("lost"),
            F.min(when(is_delivery, col("arrived_at"))).alias("first_arrival"),
        )
    )


def _build_minute_spine(counts: DataFrame) -> DataFrame:
    """Generate one row per shard and minute, from the shard's first event to its last.

    Minutes are exploded a day at a time so that an outlier timestamp cannot create a huge array.
    """
    bounds = F.min("minute").alias("low"), F.max("minute").alias("high")
    spans = counts.groupBy("shard_id").agg(*bounds)
    days = spans.withColumn(
        "low", explode(sequence("low", "high", lit(_MINUTES_PER_DAY)))
    )
    day_minutes = sequence("low", least(col("low") + _MINUTES_PER_DAY - 1, "high"))
    return days.select("shard_id", explode(day_minutes).alias("minute"))
