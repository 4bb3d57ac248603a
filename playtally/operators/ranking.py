"""Ranking operators. Every `order_by` must be a total order, so that results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    row_number,
    struct,
    when,
)

from playtally.functions.columns import ColumnLike, zero_if_null
from playtally.operators.sequences import preceding_ranges_window, partition_by_range


def best_first(measure: str, *tiebreakers: str) -> list[Column]:
    """Return the standard sort order: measure descending, tiebreakers by code point, nulls last."""
    return [desc_nulls_last(measure), *(asc_nulls_last(name) for name in tiebreakers)]


def top(df: DataFrame, order_by: Sequence[ColumnLike], n: int) -> DataFrame:
    """Return the top `n` rows with `position` prepended. Each task emits at most `n` rows."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[ColumnLike], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their `position`.

    Spark applies the limit in every task before the shuffle, so a hot group does not cause skew.
    """
    position = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnLike], rankings: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as `position`, without a single-partition sort.

    Rows are range-partitioned and numbered within each partition. Only one offset per partition is
    broadcast. `rankings` may name a low-cardinality column whose groups are numbered separately.
    """
    partitioned = partition_by_range(df, [*rankings, *order_by])
    preceding_count = zero_if_null(
        F.sum("size").over(preceding_ranges_window(rankings))
    )
    offsets = (
        partitioned.groupBy(*rankings, "_range")
        .agg(count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            *rankings,
            "_range",
            (preceding_count + 1 - col("first_row")).alias("_offset")
        )
    )
    position = col("_row") + col("_offset")
    return partitioned.join(broadcast(offsets), [*rankings, "_range"]).select(
        *df.columns, position.alias("position")
    )


def argmax(name_col: str, measure: str) -> Column:
    """Return an aggregate for the name with the highest measure, breaking ties by code point."""
    candidate = when(col(name_col).isNotNull(), struct(-col(measure), col(name_col)))
    return F.min(candidate)[name_col]
