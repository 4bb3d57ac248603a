"""Timestamp parsing, bucketing and formatting, independent of the session time zone."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    replace,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from playtally.functions.columns import ColumnLike, column

LOCAL_ZONE = "Europe/Dublin"

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIME = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"
)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def utc_or_now(moment: datetime | None) -> datetime:
    """Convert a datetime to UTC, defaulting to the current time."""
    return as_utc(moment) if moment else datetime.now(UTC)


def instant(moment: datetime) -> Column:
    """Convert a Python datetime to a timestamp literal."""
    return lit(as_utc(moment))


def from_micros(epoch_micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal."""
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def format_local_iso(moment: datetime) -> str:
    """Format a Python datetime in the same way as `local_iso`."""
    return as_utc(moment).astimezone(ZoneInfo(LOCAL_ZONE)).isoformat()


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def iso_time(text: ColumnLike) -> Column:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset. Other input returns null.

    A plain cast would also accept '2026', 'now' and surrounding whitespace, and would use the
    session time zone.
    """
    text = column(text)
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    suffix = (
        when(F.length(text) == 10, "T00:00:00Z").when(has_offset, "").otherwise("Z")
    )
    return when(text.rlike(_ISO_TIME), concat(text, suffix).try_cast("timestamp"))


def time_bucket_index(time: ColumnLike, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counting from the epoch."""
    return floor(unix_seconds(time) / int(width.total_seconds()))


def time_bucket_start(time: ColumnLike, width: timedelta) -> Column:
    """Floor a timestamp to the start of its UTC-aligned bucket (e.g. tick, minute or hour)."""
    return timestamp_seconds(
        time_bucket_index(time, width) * int(width.total_seconds())
    )


def add_duration(time: ColumnLike, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of DST changes in the session time zone."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def epoch_seconds(time: ColumnLike) -> Column:
    """Return seconds since the epoch as an exact decimal."""
    return (unix_micros(time).cast("decimal(19,0)") / 1_000_000).cast("decimal(19,6)")


def utc_date(time: ColumnLike) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def utc_hour(time: ColumnLike) -> Column:
    """Return the hour of day in UTC, from 0 to 23."""
    return pmod(time_bucket_index(time, HOUR), lit(24))


def utc_iso(time: ColumnLike) -> Column:
    """Format a timestamp in UTC without an offset, e.g. '2026-10-24T12:05:09.120000'.

    Fractional seconds are omitted when zero.
    """
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    formatted = timestamp_add("MICROSECOND", unix_micros(time), epoch).cast("string")
    length = when(unix_micros(time) % 1_000_000 == 0, 19).otherwise(26)
    return rpad(replace(formatted, lit(" "), lit("T")), length, "0")


def local_date(time: ColumnLike) -> Column:
    """Return the calendar date in the local time zone."""
    return utc_date(_to_local_timestamp(time))


def local_week(time: ColumnLike) -> Column:
    """Return the start of the week (Monday) in the local time zone."""
    return trunc(local_date(time), "week")


def local_clock(time: ColumnLike) -> Column:
    """Format a timestamp as local 24-hour time, 'HH:MM:SS'."""
    return substring(utc_iso(_to_local_timestamp(time)), 12, 8)


def local_iso(time: ColumnLike) -> Column:
    """Format as local time with the applicable UTC offset, e.g. '2026-10-24T13:05:09.120000+01:00'.

    Historical offsets are truncated to whole minutes, and the local time uses the truncated offset.
    """
    offset = ((unix_seconds(_to_local_timestamp(time)) - unix_seconds(time)) / 60).cast(
        "bigint"
    )
    local_time = timestamp_micros(unix_micros(time) + offset * to_micros(MINUTE))
    hours, minutes = (
        lpad(floor(part).cast("string"), 2, "0")
        for part in (F.abs(offset) / 60, F.abs(offset) % 60)
    )
    sign = when(offset < 0, "-").otherwise("+")
    return concat(utc_iso(local_time), sign, hours, lit(":"), minutes)


def _to_local_timestamp(time: ColumnLike) -> Column:
    return from_utc_timestamp(time, LOCAL_ZONE)
