"""Time predicates derived from a DataFrame, used to prune scans of a long history."""

from datetime import timedelta
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from playtally.functions.times import DAY, from_micros, to_micros, time_bucket_index

MAX_TIME_RANGES = 16


def max_time_literal(rows: DataFrame, time_col: str) -> Column:
    """Return the maximum timestamp as a literal, which allows predicate pushdown."""
    return from_micros(rows.agg(F.max(unix_micros(time_col))).first()[0])


class TimeRanges:
    """A bounded set of time ranges covering all input rows, padded by a margin.

    Stored rows outside the ranges cannot interact with the input, so a batch scans only the
    relevant part of a long history. An outlier from years ago gets its own range instead of
    extending a single range over everything in between. The ranges are computed from the minimum
    and maximum timestamps of each calendar day.
    """

    def __init__(
        self,
        rows: DataFrame,
        start_col: str,
        end_col: str,
        margin: timedelta = timedelta(),
    ):
        self._start = col(start_col)
        self._end = col(end_col)
        daily_bounds = rows.groupBy(time_bucket_index(start_col, DAY)).agg(
            (F.min(unix_micros(start_col)) - to_micros(margin)).alias("low"),
            (F.max(unix_micros(end_col)) + to_micros(margin)).alias("high"),
        )
        self.ranges = _merge_spans(sorted(daily_bounds.select("low", "high").collect()))

    def overlap(self) -> Column:
        """Return a predicate for rows overlapping any range, on the same start and end columns."""
        predicates = (
            (self._end >= from_micros(low)) & (self._start <= from_micros(high))
            for low, high in self.ranges
        )
        return reduce(or_, predicates, lit(False))


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted spans into at most `MAX_TIME_RANGES` ranges, splitting at the largest gaps."""
    if not spans:
        return []
    starts = [low for low, _ in spans]
    max_ends = list(accumulate((high for _, high in spans), max))
    gaps = sorted(
        ((starts[i] - max_ends[i - 1], i) for i in range(1, len(spans))), reverse=True
    )
    splits = sorted(index for gap, index in gaps[: MAX_TIME_RANGES - 1] if gap > 0)
    return [
        (starts[first], max_ends[stop - 1])
        for first, stop in zip([0, *splits], [*splits, len(spans)])
    ]
