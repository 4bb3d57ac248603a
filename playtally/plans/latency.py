"""Sender-to-consumer event latency metrics, computed from the latency samples table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    grouping,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    var_pop,
    when,
)

from playtally.functions.columns import finite_or_null, zero_if_null
from playtally.functions.times import (
    HOUR,
    MINUTE,
    add_duration,
    time_bucket_index,
    time_bucket_start,
)
from playtally.operators.quantiles import exact_percentiles
from playtally.sources.tables import read_table

INCIDENT_SLOT = timedelta(minutes=5)
INCIDENT_THRESHOLD_FACTOR = 3

APPROX_PERCENTILES = (50, 90, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / accuracy.
APPROX_PERCENTILE_ACCURACY = 2000


def compute_mean_latency(samples: DataFrame) -> DataFrame:
    """Compute the mean latency and sample count. Null and non-finite latencies count as 0."""
    mean = avg(zero_if_null(finite_or_null("latency_ms")))
    return samples.agg(
        F.round(zero_if_null(mean), 2).alias("average_latency_ms"),
        count("*").alias("samples"),
    )


def compute_hourly_percentiles(samples: DataFrame) -> DataFrame:
    """Compute the exact p50, p95, p99 and maximum latency per shard and hour."""
    hourly_samples = _filter_valid_samples(samples).withColumn(
        "hour_start", time_bucket_start("measured_at", HOUR)
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    return exact_percentiles(
        hourly_samples, ["shard_id", "hour_start"], "latency_ms", percentiles
    )


def estimate_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate percentiles per shard and overall in a single pass, using mergeable sketches."""
    fractions = [percentile / 100 for percentile in APPROX_PERCENTILES]
    shard_rollup = (
        samples.filter(finite_or_null("latency_ms").isNotNull())
        .rollup("shard_id")
        .agg(
            when(grouping("shard_id") == 1, "all").otherwise("shard").alias("scope"),
            count("*").alias("samples"),
            percentile_approx(
                "latency_ms", fractions, APPROX_PERCENTILE_ACCURACY
            ).alias("values"),
        )
    )
    estimates = explode(map_from_arrays(lit(list(APPROX_PERCENTILES)), "values"))
    return shard_rollup.select("*", estimates.alias("percentile", "latency_ms")).select(
        "scope", "shard_id", "percentile", "samples", "latency_ms"
    )


def aggregate_by_ingest_rate(samples: DataFrame) -> DataFrame:
    """Aggregate latency by ingest rate (samples per minute, rounded down to a power of two)."""
    latency = finite_or_null("latency_ms")
    minute_stats = (
        samples.filter(col("measured_at").isNotNull())
        .groupBy(time_bucket_index("measured_at", MINUTE))
        .agg(
            count("*").alias("rate"),
            count(latency).alias("measured"),
            F.sum(latency).alias("total"),
            F.max(latency).alias("worst"),
        )
    )
    rate_band = F.pow(2, length(F.bin("rate")) - 1).cast("bigint")
    return minute_stats.groupBy(rate_band.alias("rate_band")).agg(
        count("*").alias("minutes"),
        F.sum("rate").alias("samples"),
        try_divide(F.sum("total"), F.sum("measured")).alias("mean_latency_ms"),
        F.max("worst").alias("max_latency_ms"),
    )


def detect_incidents(samples: DataFrame) -> DataFrame:
    """Group each shard's consecutive slow time buckets into incidents.

    A bucket is slow if its median latency exceeds `INCIDENT_THRESHOLD_FACTOR` times the shard's
    overall median.
    """
    valid_samples = _filter_valid_samples(samples).filter(col("shard_id").isNotNull())
    bucketed_samples = valid_samples.withColumn(
        "slot", time_bucket_start("measured_at", INCIDENT_SLOT)
    )
    baselines = exact_percentiles(
        valid_samples, ["shard_id"], "latency_ms", {"normal_ms": 50}
    )
    slow_buckets = (
        exact_percentiles(
            bucketed_samples, ["shard_id", "slot"], "latency_ms", {"median_ms": 50}
        )
        .join(baselines.drop("samples"), "shard_id")
        .filter(col("median_ms") > INCIDENT_THRESHOLD_FACTOR * col("normal_ms"))
    )
    row_number = F.row_number().over(Window.partitionBy("shard_id").orderBy("slot"))
    return (
        slow_buckets.withColumn(
            "incident", time_bucket_index("slot", INCIDENT_SLOT) - row_number
        )
        .groupBy("shard_id", "incident")
        .agg(
            F.min("slot").alias("started_at"),
            add_duration(F.max("slot"), INCIDENT_SLOT).alias("ended_at"),
            F.sum("samples").alias("samples"),
            F.max("median_ms").alias("worst_median_ms"),
            F.max("normal_ms").alias("normal_ms"),
        )
        .drop("incident")
    )


def fit_load_model(samples: DataFrame) -> DataFrame:
    """Fit a per-shard least-squares regression of latency on stream-wide samples per minute.

    All samples in a minute have the same load, so the fit needs only the count, mean and variance
    per shard and minute. This takes a single scan and no joins.
    """
    latency = finite_or_null("latency_ms")
    shard_minute_stats = (
        samples.filter(col("measured_at").isNotNull())
        .groupBy(time_bucket_index("measured_at", MINUTE).alias("minute"), "shard_id")
        .agg(
            count("*").alias("rows"),
            count(latency).alias("n"),
            avg(latency).alias("mean"),
            var_pop(latency).alias("variance"),
            F.min(latency).alias("best"),
            F.max(latency).alias("worst"),
        )
        .withColumn(
            "load", F.sum("rows").over(Window.partitionBy("minute")).cast("double")
        )
        .filter(col("shard_id").isNotNull() & (col("n") > 0))
    )
    n = col("n")
    shard_window = Window.partitionBy("shard_id")
    stats_with_means = shard_minute_stats.withColumns(
        {
            "mid_load": F.sum(n * col("load")).over(shard_window)
            / F.sum(n).over(shard_window),
            "mid_latency": F.sum(n * col("mean")).over(shard_window)
            / F.sum(n).over(shard_window),
        }
    )
    x = col("load") - col("mid_load")
    y = col("mean") - col("mid_latency")
    sum_xx = when(F.min("load") < F.max("load"), F.sum(n * x * x))
    sum_yy = when(F.min("best") < F.max("worst"), F.sum(n * (y * y + col("variance"))))
    sum_xy = F.sum(n * x * y)
    slope = sum_xy / sum_xx
    return stats_with_means.groupBy("shard_id").agg(
        F.sum(n).alias("samples"),
        (F.max("mid_latency") - slope * F.max("mid_load")).alias("intercept_ms"),
        slope.alias("slope_ms"),
        try_divide(slope * sum_xy, sum_yy).alias("r_squared"),
    )


def average_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean stream latency."""
    return compute_mean_latency(read_table(spark, data_dir, "stream_performance"))


def latency_percentiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact hourly percentiles per shard, exposing spikes that the overall mean hides."""
    return compute_hourly_percentiles(read_table(spark, data_dir, "stream_performance"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail latency, cheap enough to refresh frequently."""
    return estimate_percentiles(read_table(spark, data_dir, "stream_performance"))


def latency_by_ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed latency by ingest rate."""
    return aggregate_by_ingest_rate(read_table(spark, data_dir, "stream_performance"))


def latency_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a shard's latency was well above its baseline."""
    return detect_incidents(read_table(spark, data_dir, "stream_performance"))


def latency_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each shard's latency as a function of load, for capacity planning."""
    return fit_load_model(read_table(spark, data_dir, "stream_performance"))


def _filter_valid_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(
        col("measured_at").isNotNull() & finite_or_null("latency_ms").isNotNull()
    )
