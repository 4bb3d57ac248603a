"""Views over the event store, and deduplication of redelivered events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from playtally.functions.columns import once
from playtally.functions.events import (
    DEFAULT_COUNTRY,
    DEFAULT_EVENT_TYPE,
    event_class,
    event_time,
    or_unknown,
    time_source,
)
from playtally.functions.text import or_default
from playtally.functions.times import iso_time, local_clock, local_date, local_iso
from playtally.sinks.event_store import SENT_COLUMNS, read_events
from playtally.sinks.parquet import save_table
from playtally.sources import files
from playtally.sources.tables import read_table, table_path
from playtally.sources.workspace import new_scratch_path

MISSING_TIME_PLACEHOLDER = "--:--:--"

# Maps each event class to its count column.
ENGAGEMENT_COLUMNS = {
    "play": "plays",
    "skip": "skips",
    "like": "likes",
    "playlist": "playlist_adds",
    "purchase": "purchases",
}

_CONTENT_COLUMNS = [name for name in SENT_COLUMNS if name != "sent_time"]


def resolve_local_times(events: DataFrame) -> DataFrame:
    """Return each event's timestamp, its source field, and the local time and date."""
    timestamped_events = events.select(
        "event_id",
        time_source().alias("time_source"),
        once(event_time()).alias("event_time"),
    )
    return timestamped_events.withColumns(
        {"dublin_time": local_iso("event_time"), "dublin_day": local_date("event_time")}
    )


def format_display_rows(events: DataFrame, key: str = "event_id") -> DataFrame:
    """Format events for the dashboard table, using the sender's timestamp."""
    return events.withColumn("sent_at", once(iso_time("event_timestamp"))).select(
        key,
        coalesce(local_clock("sent_at"), lit(MISSING_TIME_PLACEHOLDER)).alias("clock"),
        or_default("artist", "").alias("artist"),
        or_default("track", "").alias("track"),
        or_default("country", DEFAULT_COUNTRY).alias("country"),
        or_default("event_type", DEFAULT_EVENT_TYPE).alias("event_type"),
        event_class("event_type").alias("event_class"),
    )


def compute_engagement(events: DataFrame) -> DataFrame:
    """Compute each artist's event counts by class and skip rate, skips / (skips + plays)."""
    classified = events.select(
        or_unknown("artist").alias("artist"), event_class("event_type").alias("class")
    )
    counts = [
        count_if(col("class") == kind).alias(name)
        for kind, name in ENGAGEMENT_COLUMNS.items()
    ]
    skip_rate = try_divide("skips", col("skips") + col("plays"))
    return classified.groupBy("artist").agg(*counts).withColumn("skip_rate", skip_rate)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest processed event per duplicate group, adding the group size as `copies`.

    Duplicates match on all sender-supplied fields. Events without a send time are always kept,
    since matching content alone does not prove they are duplicates.
    """
    fallback_key = when(col("sent_time").isNull(), col("event_id"))
    processed_at = col("_processed")
    other_columns = [
        name for name in events.columns if name not in (*SENT_COLUMNS, "event_id")
    ]
    earliest = F.min(
        struct(processed_at.isNull(), processed_at, "event_id", *other_columns)
    )
    return (
        events.withColumn("_processed", once(iso_time("processed_at")))
        .groupBy("sent_time", fallback_key, *_CONTENT_COLUMNS)
        .agg(earliest.alias("first"), count("*").alias("copies"))
        .select("*", "first.*")
        .select(*events.columns, "copies")
    )


def find_removed_duplicates(events: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Map each removed duplicate's `event_id` to the `survivor_id` retained in `deduplicated`."""
    join_keys = ["sent_time", struct(*_CONTENT_COLUMNS).alias("content")]
    survivors = deduplicated.filter("copies > 1").select(
        *join_keys, col("event_id").alias("survivor_id")
    )
    duplicates = events.select(*join_keys, "event_id").join(
        survivors, ["sent_time", "content"]
    )
    return duplicates.filter("event_id != survivor_id").select(
        "event_id", "survivor_id"
    )


def clean_store(
    spark: SparkSession, store: str, cleaned: str, removed: str
) -> DataFrame:
    """Write the deduplicated events and the removed IDs to new tables, and return the events."""
    events = read_events(spark, store)
    deduplicated = save_table(deduplicate_events(events), cleaned)
    save_table(find_removed_duplicates(events, deduplicated), removed)
    return deduplicated


def event_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored event's timestamp and local time, accounting for daylight saving time."""
    return resolve_local_times(read_table(spark, data_dir, "music_events"))


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored events formatted for display."""
    return format_display_rows(read_table(spark, data_dir, "music_events"))


def artist_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, skips, likes, playlist additions and purchases per artist."""
    return compute_engagement(read_table(spark, data_dir, "music_events"))


def event_store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events that were stored more than once under different IDs."""
    root = new_scratch_path(spark, "cleaning")
    store = table_path(data_dir, "music_events")
    deduplicated = clean_store(
        spark, store, files.join(root, "cleaned"), files.join(root, "removed")
    )
    return deduplicated.select("event_id", "artist", "track", "playcount", "copies")
