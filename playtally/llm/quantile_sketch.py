"""A mergeable quantile sketch for non-negative numbers, stored as a DataFrame of bucket counts.

Buckets grow geometrically, so every estimate is within `RELATIVE_ERROR` of the true quantile
(Masson, Rim and Lee, "DDSketch", 2019). Merging sums the counts, so the result is independent of
row order and partitioning. Values from 1e-6 to 1e9 use at most 1,728 buckets per key.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when

RELATIVE_ERROR = 0.01
SMALLEST_VALUE = 1e-6

_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(SMALLEST_VALUE, _GROWTH))


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count values per key and `bucket`. Nulls are skipped, and tiny values are treated as zero."""
    bucket = when(col(value_col) >= SMALLEST_VALUE, ceil(log(_GROWTH, value_col)))
    non_null_rows = df.filter(col(value_col).isNotNull())
    return non_null_rows.groupBy(
        *keys, bucket.otherwise(_ZERO_BUCKET).alias("bucket")
    ).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained sketches, or a union of sketches from several corpora, into one per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's `count` of values and one named column per requested quantile."""
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bucket")) / F.sum("count").over(
        key_window
    )
    bucket_value = when(
        col("bucket") > _ZERO_BUCKET, 2 * F.pow(_GROWTH, "bucket") / (_GROWTH + 1)
    )
    estimates = [
        F.min(when(col("reached") >= quantile, bucket_value.otherwise(0.0))).alias(name)
        for name, quantile in quantiles.items()
    ]
    total = F.sum("count").alias("count")
    return sketches.withColumn("reached", cdf).groupBy(*keys).agg(total, *estimates)
