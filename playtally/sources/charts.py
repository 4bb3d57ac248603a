"""Parse stored responses from the chart service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    size,
    try_variant_get,
    when,
)

from playtally.functions.columns import once
from playtally.functions.documents import (
    as_integer,
    as_string,
    as_text,
    with_parsed_json,
)

MIN_ERROR_STATUS = 400


def with_entries(polls: DataFrame) -> DataFrame:
    """Add an `entries` array in chart order and a `usable` flag to each poll.

    A poll is usable if the request succeeded and the response body lists at least one track.
    """
    body = when(col("http_status") < MIN_ERROR_STATUS, col("body"))
    entries = try_variant_get("doc.tracks", "$.track", "array<variant>")
    return (
        with_parsed_json(polls, body, ["tracks"])
        .withColumn("entries", once(entries))
        .withColumn("usable", coalesce(size("entries") > 0, lit(False)))
        .drop("doc")
    )


def filter_usable_polls(polls: DataFrame) -> DataFrame:
    """Return the successful polls that contain a chart, with their parsed `entries`."""
    return with_entries(polls.filter(col("http_status") < MIN_ERROR_STATUS)).filter(
        "usable"
    )


def explode_entries(polls: DataFrame, **extra_counts: str) -> DataFrame:
    """Explode the `entries` column into one typed row per entry, including incomplete entries.

    `is_song` is true when artist and track are both JSON strings, not other values cast to text.
    `extra_counts` maps additional output column names to their integer source fields.
    """
    entry = col("entry")
    return polls.select("*", posexplode("entries").alias("index", "entry")).select(
        "poll_id",
        (col("index") + 1).alias("position"),
        "chart_id",
        "polled_at",
        as_text(_get_field(entry, "name")).alias("track"),
        as_text(_get_field(entry, "artist.name")).alias("artist"),
        entry_count(entry, "listeners").alias("listeners"),
        entry_count(entry, "playcount").alias("playcount"),
        as_text(_get_field(entry, "url")).alias("url"),
        (entry_artist(entry).isNotNull() & entry_track(entry).isNotNull()).alias(
            "is_song"
        ),
        *(
            entry_count(entry, field).alias(name)
            for name, field in extra_counts.items()
        ),
    )


def entry_artist(entry: Column) -> Column:
    """Return the entry's artist name, or null if it is not a string."""
    return as_string(_get_field(entry, "artist.name"))


def entry_track(entry: Column) -> Column:
    """Return the entry's track title, or null if it is not a string."""
    return as_string(_get_field(entry, "name"))


def entry_count(entry: Column, field: str) -> Column:
    """Return a cumulative count field, or null if it is not an integer or a string of digits."""
    return as_integer(_get_field(entry, field))


def _get_field(entry: Column, path: str) -> Column:
    return try_variant_get(entry, f"$.{path}", "variant")
