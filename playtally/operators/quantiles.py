"""Exact percentiles for groups of any size.

Spark's built-in exact percentile holds all distinct values of a group in one task's memory. Here a
coarse histogram first locates the narrow bucket containing each target rank. Only the distinct
values in that bucket are then sorted, across several tasks if the bucket is large.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from playtally.operators.sequences import with_running_aggregate
from playtally.sources.workspace import materialize

# Histogram buckets are logarithmic. At this resolution, values in a bucket differ by less than 1%.
BANDS_PER_LOG_UNIT = 128


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: dict[str, int]
) -> DataFrame:
    """Return each group's number of `samples` and one column per named percentile.

    Uses the nearest-rank method: percentile p is the value at rank ceiling(p * samples / 100) in
    ascending order, so it is always an observed value. Values must be finite. Keys may be null.
    """
    counts = df.groupBy(*keys, col(value_col).alias("value")).agg(count("*").alias("n"))
    bucket = floor(signum("value") * log1p(F.abs("value")) * BANDS_PER_LOG_UNIT)
    counts = materialize(counts.withColumn("band", bucket), "values")

    running_window = Window.partitionBy(*keys).orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        counts.groupBy(*keys, "band")
        .agg(F.sum("n").alias("in_band"))
        .withColumns(
            {
                "samples": F.sum("in_band").over(full_window),
                "below": F.sum("in_band").over(running_window) - col("in_band"),
            }
        )
    )
    rank_in_bucket = ceil(col("percentile") * col("samples") / 100) - col("below")
    target_ranks = (
        histogram.withColumn(
            "percentile", explode(lit(sorted(set(percentiles.values()))))
        )
        .withColumn("place", rank_in_bucket)
        .filter(col("place").between(1, col("in_band")))
        .select(struct(*keys, "band").alias("cell"), "percentile", "place", "samples")
    )

    candidates = counts.withColumn("cell", struct(*keys, "band")).join(
        target_ranks, "cell"
    )
    cumulative = with_running_aggregate(
        candidates, ["cell", "percentile"], ["value"], {"up_to": col("n")}
    )
    at_or_above_rank = cumulative.filter("up_to >= place")
    percentile_aggs = [
        F.min(when(col("percentile") == percentile, col("value"))).alias(name)
        for name, percentile in percentiles.items()
    ]
    return at_or_above_rank.groupBy(*keys, "samples").agg(*percentile_aggs)
