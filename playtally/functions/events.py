"""Field mappings and derived columns for music events."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, map_filter, nullif, to_json, when

from playtally.functions.columns import ColumnLike, column
from playtally.functions.documents import parse_json_map, as_count, as_number, as_text
from playtally.functions.text import is_non_empty, null_if_empty
from playtally.functions.times import epoch_seconds, iso_time

UNKNOWN_NAME = "Unknown"
DEFAULT_COUNTRY = "Global"
DEFAULT_EVENT_TYPE = "Stream Play"

# Maps event type keywords to event classes, in order of precedence.
EVENT_CLASSES = {
    "Skip": "skip",
    "Like": "like",
    "Playlist": "playlist",
    "Purchase": "purchase",
}
PLAY_CLASS = "play"

# Maps each stored event column to its source JSON field and converter.
EVENT_FIELDS = {
    "event_id": ("event_id", as_text),
    "event_timestamp": ("timestamp", as_text),
    "processed_at": ("processed_at", as_text),
    "artist": ("artist", as_text),
    "track": ("track", as_text),
    "listeners": ("listeners", as_count),
    "playcount": ("playcount", as_count),
    "sent_time": ("sent_time", as_number),
    "latency_ms": ("latency_ms", as_number),
    "country": ("country", as_text),
    "event_type": ("event_type", as_text),
}


def get_json_field_names(*columns: str) -> list[str]:
    """Return the source JSON field names for the given event columns."""
    return [EVENT_FIELDS[name][0] for name in columns]


def event_columns(*columns: str) -> dict[str, Column]:
    """Build expressions that extract the given event columns from the parsed `doc` struct."""
    specs = {name: EVENT_FIELDS[name] for name in columns}
    return {
        name: convert(col("doc")[field]) for name, (field, convert) in specs.items()
    }


def unknown_fields(text: ColumnLike) -> Column:
    """Return the fields outside the event schema as a JSON object, or null if there are none."""
    known_fields = get_json_field_names(*EVENT_FIELDS)
    extra_fields = map_filter(
        parse_json_map(text), lambda name, _: ~name.isin(known_fields)
    )
    return nullif(to_json(extra_fields), lit("{}"))


def time_source() -> Column:
    """Return the name of the event time column, preferring the consumer's `processed_at`."""
    return when(is_non_empty("processed_at"), "processed_at").when(
        is_non_empty("event_timestamp"), "event_timestamp"
    )


def event_time() -> Column:
    """Parse `processed_at` if non-empty, else `event_timestamp`. Parse failures do not fall back."""
    return iso_time(coalesce(null_if_empty("processed_at"), "event_timestamp"))


def or_unknown(name: ColumnLike) -> Column:
    """Replace a null name with 'Unknown', leaving empty strings unchanged."""
    return coalesce(name, lit(UNKNOWN_NAME))


def event_class(event_type: ColumnLike) -> Column:
    """Classify an event type as 'skip', 'like', 'playlist', 'purchase' or 'play'.

    Matching is case-sensitive, so 'Unlike' is classified as 'play'.
    """
    matches = [
        when(column(event_type).contains(keyword), name)
        for keyword, name in EVENT_CLASSES.items()
    ]
    return coalesce(*matches, lit(PLAY_CLASS))


def latency_ms(received_at: ColumnLike, sent_time: Column) -> Column:
    """Return milliseconds from a JSON `sent_time` (epoch seconds) to receipt, to two decimals.

    Decimal arithmetic keeps the rounding exact. Falls back to doubles only when the send time
    overflows the decimal type.
    """
    received_secs = epoch_seconds(received_at)
    exact_ms = F.round(
        (received_secs - as_number(sent_time, "decimal(30,15)")) * 1000, 2
    )
    approx_ms = F.round((received_secs.cast("double") - as_number(sent_time)) * 1000, 2)
    return coalesce(exact_ms.cast("double"), approx_ms)
