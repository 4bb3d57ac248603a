"""Order-dependent operations on skewed keys that may be too large for one task.

A window partitioned by key alone would sort all rows of the hottest key in a single task. These
operators split the rows into evenly sized range partitions, process each one locally, and seed it
with an aggregate of the preceding partitions. Only a key's partial aggregates, one row per
partition, are ever shuffled to the same task.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from playtally.functions.columns import ColumnLike, decimal_sum
from playtally.functions.times import to_micros
from playtally.operators.skew import find_hot_keys
from playtally.sources.workspace import materialize


def partition_by_range(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Range-partition and sort, adding the partition ID `_range` and a `_row` counter within it.

    Partition boundaries come from sampling, so the result is materialized to keep rereads stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_cols = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    return materialize(sorted_df.withColumns(index_cols), "ranges")


def preceding_ranges_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each key's preceding ranges. Expects one row per key and range."""
    return (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    values: dict[str, Column],
    agg_func: Callable[[str], Column] = F.sum,
    include_own: bool = True,
) -> DataFrame:
    """Add the running sum, maximum or minimum of each value per key, ordered by `order_by`."""
    partitioned = partition_by_range(df, [*keys, *order_by]).withColumns(values)
    seed_rows = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(agg_func(name).alias(name) for name in values))
        .withColumns(
            {
                name: agg_func(name).over(preceding_ranges_window(keys))
                for name in values
            }
        )
        .dropna("all", subset=list(values))
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(asc_nulls_first("_row"))
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .filter(col("_row").isNotNull())
        .drop("_range", "_row")
    )


def with_previous_row(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add `previous`: the non-key columns of the key's preceding row, or null for its first row.

    The key must not be null, and `order_by` must uniquely order its distinct rows. Exact duplicates
    are dropped. Only hot keys are range-partitioned; all others need a single shuffle.
    """
    row = struct(
        *order_by, *(name for name in df.columns if name not in (key, *order_by))
    )
    hot_keys = find_hot_keys(df, key)
    non_skewed = (
        df.filter(~col(key).isin(hot_keys))
        .withColumn(
            "previous", lag(row).over(Window.partitionBy(key).orderBy(*order_by))
        )
        .filter(~row.eqNullSafe(col("previous")))
    )
    if not hot_keys:
        return non_skewed
    skewed = df.filter(col(key).isin(hot_keys)).distinct()
    return non_skewed.unionByName(
        with_running_aggregate(
            skewed, [key], order_by, {"previous": row}, F.max, include_own=False
        )
    )


def as_of_join(
    df: DataFrame, id_col: str, time_col: str, right_df: DataFrame, value_col: str
) -> DataFrame:
    """Add `value_col` from the latest `right_df` row at or before each row's timestamp.

    Both sides must have `time_col`. The lookback is unbounded, and timestamp ties resolve to the
    greatest value. Rows with no timestamp or no match get null. `id_col` must be unique and
    non-null.
    """
    updates = right_df.select(time_col, struct(time_col, value_col).alias("_mark"))
    timeline = df.unionByName(updates, allowMissingColumns=True)
    filled = with_running_aggregate(
        timeline, [], [time_col, id_col], {"_mark": col("_mark")}, F.max
    )
    return filled.filter(col(id_col).isNotNull()).select(
        *df.columns, f"_mark.{value_col}"
    )


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Return the rolling sum (`total`) and row count (`rows`) per key and distinct timestamp.

    The `lookback` window is inclusive at both ends. A sliding window frame would be re-aggregated
    for every row. Here each timestamp is added once and subtracted once, so the cost stays linear.
    """
    totals = df.groupBy(*keys, unix_micros(time_col).alias("_at")).agg(
        decimal_sum(value_col).alias("total"), count("*").alias("rows")
    )
    sign = col("_sign")
    expiry_offset = to_micros(lookback) + 1
    deltas = totals.withColumn("_sign", explode(lit([1, -1]))).withColumn(
        "_at", when(sign < 0, col("_at") + expiry_offset).otherwise(col("_at"))
    )
    signed_values = {name: col(name) * sign for name in ("total", "rows")}
    sums = with_running_aggregate(deltas, keys, ["_at", "_sign"], signed_values).filter(
        sign > 0
    )
    total = col("total").try_cast("bigint")
    return sums.select(*keys, timestamp_micros("_at").alias(time_col), total, "rows")
