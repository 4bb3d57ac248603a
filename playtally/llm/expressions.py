"""Per-row column expressions that must stay fast on very long texts."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
)

from playtally.functions.columns import zero_if_null


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often the body's lambdas use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, schema: str) -> Column:
    """Build a large or nested literal with a single JVM call instead of one per element."""
    return from_json(lit(json.dumps(value)), schema)


def concat_bytes(parts: Column) -> Column:
    """Concatenate a short array of binary values."""
    return aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers.

    Appending to an array copies it, so a plain fold would take quadratic time. This scan doubles
    the lookback distance at each step instead (Hillis and Steele, 1986).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        distance = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, zero_if_null(get(acc, i - distance)))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(steps, values, scan_step)

    return let(numbers.cast("array<int>"), scan)
