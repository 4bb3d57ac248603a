"""A unified song catalog built from the listen history, the event store and the charts.

The three sources identify songs only by name, so the song ID is a hash of the exact artist and
track names. It is deterministic across runs and independent of the other songs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    left,
    lit,
    octet_length,
    sha2,
    struct,
)

from playtally.functions.columns import zero_if_null
from playtally.functions.text import is_non_empty, null_if_empty
from playtally.operators.ranking import argmax
from playtally.sinks.event_store import read_events
from playtally.sinks.tables import KeyedTable, generate_commit_name
from playtally.sources.charts import explode_entries, filter_usable_polls
from playtally.sources.tables import read_source, table_path
from playtally.sources.workspace import new_scratch_path

CATALOG_SCHEMA = (
    "artist string, track string, song_id string, album string, duration_seconds bigint, "
    "url string, listen_count bigint, event_count bigint, chart_count bigint"
)

_SONG_KEY = ["artist", "track"]


def song_id() -> Column:
    """Return a 128-bit hash of the artist and track names.

    Prefixing the artist's length prevents collisions such as ('ab', 'c') and ('a', 'bc').
    """
    return left(sha2(concat_ws(":", octet_length("artist"), *_SONG_KEY), 256), lit(32))


def build_song_catalog(
    listens: DataFrame, events: DataFrame, polls: DataFrame
) -> DataFrame:
    """Build one row per song with a non-empty artist and track.

    Each row has the most frequent album, the latest chart details, and the listen, event and
    chart counts.
    """
    album_counts = listens.groupBy(
        *_SONG_KEY, null_if_empty("album").alias("album")
    ).agg(count("*").alias("listens"))
    event_counts = events.groupBy(*_SONG_KEY).agg(count("*").alias("events"))
    details = struct(
        "polled_at", "poll_id", -col("position"), "duration_seconds", "url"
    )
    latest_chart_entries = (
        explode_entries(filter_usable_polls(polls), duration_seconds="duration")
        .filter("is_song")
        .groupBy(*_SONG_KEY, "chart_id")
        .agg(F.max(details).alias("details"))
    )
    return (
        album_counts.unionByName(event_counts, allowMissingColumns=True)
        .unionByName(latest_chart_entries, allowMissingColumns=True)
        .filter(is_non_empty("artist") & is_non_empty("track"))
        .groupBy(*_SONG_KEY)
        .agg(
            song_id().alias("song_id"),
            argmax("album", "listens").alias("album"),
            *(
                F.max("details")[name].alias(name)
                for name in ("duration_seconds", "url")
            ),
            zero_if_null(F.sum("listens")).alias("listen_count"),
            zero_if_null(F.sum("events")).alias("event_count"),
            count("chart_id").alias("chart_count"),
        )
    )


def catalog_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the song catalog table, keyed by `song_id`."""
    return KeyedTable(spark, path, CATALOG_SCHEMA, key=["song_id"])


def update_catalog(
    spark: SparkSession, history: str, store: str, polls: str, catalog: str
) -> DataFrame:
    """Upsert new and changed songs by `song_id`, and return the catalog.

    Songs that no longer appear in any of the three sources keep their last known values.
    """
    table = catalog_table(spark, catalog)
    songs = build_song_catalog(
        read_source(spark, history, "listens"),
        read_events(spark, store),
        read_source(spark, polls, "chart_polls"),
    )
    table.upsert(
        generate_commit_name("update"),
        songs.subtract(table.read()) if table.exists() else songs,
    )
    return table.read()


def song_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new song catalog and read it back."""
    source_paths = (
        table_path(data_dir, name)
        for name in ("listens", "music_events", "chart_polls")
    )
    return update_catalog(spark, *source_paths, new_scratch_path(spark, "catalog"))
