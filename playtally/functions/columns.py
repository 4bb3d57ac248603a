"""Small general-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit, when

ColumnLike = Column | str

WIDE_COUNT_TYPE = "decimal(38,0)"


def column(col: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would reparse
    the same text for every condition. Wrapping the expression in a generator prevents this.
    """
    return explode(array(expr))


def zero_if_null(col: ColumnLike) -> Column:
    """Replace null with 0."""
    return coalesce(col, lit(0))


def finite_or_null(col: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col) < float("inf"), column(col))


def decimal_sum(col: ColumnLike) -> Column:
    """Sum 64-bit counts exactly, using a decimal to avoid overflow."""
    return F.sum(column(col).cast(WIDE_COUNT_TYPE))


def safe_sum(col: ColumnLike) -> Column:
    """Sum counts as a bigint, returning null on overflow where a plain sum would fail the job."""
    return decimal_sum(col).try_cast("bigint")
