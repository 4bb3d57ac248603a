"""String column helpers for normalizing names and labels and parsing numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    length,
    lit,
    lower,
    reflect,
    split,
    substring,
    substring_index,
    when,
)

from playtally.functions.columns import ColumnLike, column

DIGITS = r"^\d+\z"
INTEGER = r"^-?\d+\z"
NUMERIC = r"^-?\d+(?:\.\d+)?\z"


def is_non_empty(text: ColumnLike) -> Column:
    """Return a predicate for non-null, non-empty strings that can be pushed down to Parquet."""
    return column(text) != ""


def null_if_empty(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return when(is_non_empty(text), column(text))


def or_default(text: ColumnLike, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return when(is_non_empty(text), column(text)).otherwise(default)


def parse_integer(text: ColumnLike) -> Column:
    """Parse digits with an optional minus sign as a bigint. Whitespace or overflow returns null."""
    text = column(text)
    return when(text.rlike(INTEGER), text.try_cast("bigint"))


def folded(name: ColumnLike) -> Column:
    """Normalize a name to lowercase Unicode NFC, collapsing and trimming whitespace.

    Spark SQL has no Unicode normalization, so this calls the ICU library that ships with Spark.
    """
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), column(name), lit(False)
    )
    words = array_remove(split(lower(normalized), r"[ \t\r\n]+"), "")
    return when(column(name).isNotNull(), array_join(words, " "))


def shorten_title(title: ColumnLike, max_length: int, prefix_length: int) -> Column:
    """Strip a title's parenthesized suffix and truncate the result if it exceeds `max_length`.

    Truncated titles keep the first `prefix_length` characters, followed by an ellipsis.
    """
    base_title = substring_index(title, " (", 1)
    truncated = concat(substring(base_title, 1, prefix_length), lit("..."))
    return when(length(base_title) > max_length, truncated).otherwise(base_title)
