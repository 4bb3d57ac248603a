"""Retention for the live event store: delete expired events only once they are archived."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    greatest,
    lit,
    struct,
    when,
)

from playtally.functions.times import instant, add_duration, utc_date
from playtally.operators.ranking import top_per_group
from playtally.plans.lake import COMPARED_FIELDS
from playtally.sinks.archive import add_to_archive, read_latest_archived_events
from playtally.sinks.event_store import LINEAGE_COLUMNS, event_store
from playtally.sinks.tables import generate_commit_name
from playtally.sources import files
from playtally.sources.events import filter_timestamped_events
from playtally.sources.lake import lake_events, read_documents
from playtally.sources.whole_files import read_folders
from playtally.sources.workspace import materialize


def expire_events(
    spark: SparkSession,
    store: str,
    archive: str,
    cutoff: datetime,
    documents: str | None = None,
) -> DataFrame:
    """Delete events older than `cutoff` from the store, archiving them first if needed.

    An event is archived unless its latest archived version has the same artist, track and play
    count. It is appended to `archive` as JSON Lines without modifying existing files. `documents`
    is the path to the single-event files and defaults to `archive`. Events are deleted only after
    being read back from the archive, so an interrupted run loses no data and reruns are idempotent.

    Returns every event with its `outcome` ('kept', 'dropped' or 'archived'), the `lake_day` it was
    archived under, and its current stored or archived values.
    """
    store_table = event_store(spark, store)
    values = struct(*COMPARED_FIELDS)
    expired = filter_timestamped_events(store_table.read()).filter(
        col("event_time") < instant(cutoff)
    )
    document_versions = materialize(
        _read_single_event_files(spark, archive, documents), "documents"
    )
    expired = materialize(
        expired.join(_newest(spark, archive, document_versions), "event_id", "left"),
        "expiring",
    )

    is_archived = values.eqNullSafe(col("held"))
    # Ensure the new version is later than the one it supersedes, even with clock skew between writers.
    archived_at = greatest(
        current_timestamp(), add_duration("archived_at", timedelta(seconds=1))
    )
    to_archive = expired.filter(~is_archived).withColumn("archived_at", archived_at)
    add_to_archive(to_archive, archive, generate_commit_name("expired"), regroup=True)

    outcomes = expired.withColumns(
        {
            "outcome": when(is_archived, "dropped").otherwise("archived"),
            "lake_day": when(~is_archived, utc_date("event_time")),
        }
    )
    reread = outcomes.drop("held").join(
        _newest(spark, archive, document_versions), "event_id"
    )
    verified = reread.filter(is_archived).select(
        "event_id", "outcome", "lake_day", "held.*", *LINEAGE_COLUMNS
    )
    to_delete = materialize(verified, "safe")
    if not to_delete.isEmpty():
        # Deletes include the row's lineage so that any newer version is preserved.
        deletes = to_delete.select("event_id", *LINEAGE_COLUMNS)
        store_table.upsert(
            generate_commit_name("expiry"), store_table.read().limit(0), deletes
        )
    store_table.settle()
    store_table.reclaim()
    retained = store_table.read().select(
        "event_id", lit("kept"), lit(None), *COMPARED_FIELDS
    )
    return to_delete.drop(*LINEAGE_COLUMNS).union(retained)


def _read_single_event_files(
    spark: SparkSession, archive: str, documents: str | None
) -> DataFrame:
    """Read event versions from single-event files, treating a missing archive as empty."""
    if documents or files.exists(spark, archive):
        objects = read_documents(spark, documents or archive)
    else:
        objects = read_folders(spark, [], "lake_objects")
    return lake_events(objects, "event_id", *COMPARED_FIELDS).select(
        "event_id",
        col("modified_at").alias("archived_at"),
        "object_path",
        *COMPARED_FIELDS
    )


def _newest(
    spark: SparkSession, archive: str, document_versions: DataFrame
) -> DataFrame:
    """Return the latest archived values (`held`) and `archived_at` for each `event_id`."""
    jsonl_versions = read_latest_archived_events(spark, archive).select(
        "event_id", "archived_at", *COMPARED_FIELDS
    )
    versions = document_versions.unionByName(jsonl_versions, allowMissingColumns=True)
    latest_first = [desc("archived_at"), desc("object_path")]
    latest = top_per_group(versions, ["event_id"], latest_first, 1)
    return latest.select(
        "event_id", "archived_at", struct(*COMPARED_FIELDS).alias("held")
    )
