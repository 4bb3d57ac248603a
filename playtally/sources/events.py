"""Event-time filters and default values for stored events."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playtally.functions.columns import once, zero_if_null
from playtally.functions.events import event_time, or_unknown
from playtally.functions.times import DAY, as_utc, instant

_MAX_UTC_OFFSET = timedelta(hours=18)


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Add an `event_time` column and drop events without a parseable timestamp."""
    return events.withColumn("event_time", once(event_time())).filter(
        "event_time IS NOT NULL"
    )


def filter_events_between(
    events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the events whose `event_time` is between `start` and `end`, inclusive."""
    candidates = filter_timestamped_events(
        events.filter(_date_pushdown_filter(start, end))
    )
    return candidates.filter(col("event_time").between(instant(start), instant(end)))


def fill_play_defaults(events: DataFrame) -> DataFrame:
    """Fill the defaults needed for trending: 'Unknown' for artist and track, 0 for play count."""
    return events.withColumns(
        {
            "artist": or_unknown("artist"),
            "track": or_unknown("track"),
            "playcount": zero_if_null("playcount"),
        }
    )


def _date_pushdown_filter(start: datetime, end: datetime) -> Column:
    """Build a coarse predicate on the raw timestamp strings that can be pushed down to Parquet.

    ISO timestamps sort by their local date, so the bounds are widened by the maximum UTC offset.
    """
    low = (as_utc(start) - _MAX_UTC_OFFSET).date().isoformat()
    high = (as_utc(end) + _MAX_UTC_OFFSET + DAY).date().isoformat()
    processed_at = col("processed_at")
    event_timestamp = col("event_timestamp")
    is_unprocessed = processed_at.isNull() | (processed_at == "")
    return processed_at.between(low, high) | (
        is_unprocessed & event_timestamp.between(low, high)
    )
