"""End-of-day close: compact the store and archive for efficient reads, then reconcile them."""

import json
import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.columns import zero_if_null, safe_sum
from playtally.functions.events import event_time
from playtally.functions.times import DAY, utc_date
from playtally.sinks.archive import (
    ArchiveDay,
    Contents,
    list_archive_days,
    read_latest_archived_events,
    close_archive_days,
    summarize_contents_by_day,
    day_folder,
    folder_date,
    read_archive_paths,
)
from playtally.sinks.event_store import event_store
from playtally.sources import files
from playtally.sources.records import unpack_payloads
from playtally.sources.tables import StreamSource, stream_source
from playtally.streaming.consumer import Consumer
from playtally.streaming.runtime import LIVE_TRIGGER, Trigger, for_each_batch

log = logging.getLogger(__name__)

# Report from the latest day close, written to the store directory.
REPORT_FILE = "day-close.json"


def close_days(spark: SparkSession, store: str, archive: str, last_day: date) -> dict:
    """Deduplicate the archive's day partitions through `last_day` and compact the store.

    Saves and returns a report with file and row counts `before` and `after`, and the
    `differing_days` on which the archive and store contain different events. Superseded directories
    written by this run are deleted. Those from other runs are no longer read and are listed as
    `reclaimable`. The job is idempotent and safe to retry after an interruption.
    """
    days = list_archive_days(spark, archive)
    last_folder = last_day.isoformat().replace("-", "/")
    stats_before = _collect_storage_stats(spark, store, days)
    if days_to_close := _find_days_to_close(spark, days, last_folder):
        close_archive_days(spark, archive, days_to_close)
    store_table = event_store(spark, store)
    store_table.settle()
    superseded = [
        path for day in list_archive_days(spark, archive) for path in day.superseded
    ]
    reclaimable = store_table.reclaim() + [
        path for path in superseded if not files.delete_if_owned(spark, path)
    ]
    days = list_archive_days(spark, archive)
    report = {
        "before": stats_before,
        "after": _collect_storage_stats(spark, store, days),
        "differing_days": _find_mismatched_days(
            _read_stored_events(spark, store), days, last_folder
        ),
    }
    log.info(
        "Closed the days to %s: %s; %d folders to reclaim",
        last_day,
        report,
        len(reclaimable),
    )
    report["reclaimable"] = reclaimable
    files.write_text(
        spark, files.join(store, REPORT_FILE), json.dumps(report, indent=2)
    )
    return report


def start_closing_consumer(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    archive: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Ingest deliveries, closing each day between micro-batches once the next day has begun.

    Superseded directories can be deleted because the same run wrote them.
    """
    consumer, open_day = Consumer(spark, store, archive), date.min

    def process_batch(commit: str, deliveries: DataFrame) -> None:
        nonlocal open_day
        consumer.handle(commit, unpack_payloads(deliveries))
        (latest_day,) = deliveries.agg(F.max(utc_date("received_at"))).first()
        if latest_day and latest_day > open_day:
            close_days(spark, store, archive, latest_day - DAY)
            open_day = latest_day

    return for_each_batch(
        stream_source(spark, source, "deliveries"), checkpoint, trigger, process_batch
    )


def compute_daily_totals(spark: SparkSession, store: str, archive: str) -> DataFrame:
    """Aggregate event and play counts per `source`, day and artist. Sums are null on 64-bit overflow."""
    sources = {
        "archive": read_latest_archived_events(spark, archive),
        "store": _read_stored_events(spark, store),
    }
    source_dfs = (
        df.select(lit(source).alias("source"), folder_date(), "artist", "playcount")
        for source, df in sources.items()
    )
    by_day = reduce(DataFrame.union, source_dfs).groupBy("source", "lake_day", "artist")
    total = safe_sum(zero_if_null("playcount")).alias("total_playcount")
    return by_day.agg(count("*").alias("event_count"), total)


def _read_stored_events(spark: SparkSession, store: str) -> DataFrame:
    return (
        event_store(spark, store).read().withColumn("folder", day_folder(event_time()))
    )


def _find_days_to_close(
    spark: SparkSession, days: list[ArchiveDay], last_folder: str
) -> list[ArchiveDay]:
    """Return days with open batches, plus closed days that share an event ID with those batches.

    Closed days are pruned by ID range, so only those that could overlap are scanned.
    """
    days = [day for day in days if day.closed or day.folder <= last_folder]
    open_events = read_archive_paths(spark, [path for day in days for path in day.open])
    closed_days, stale_folders = [day for day in days if not day.open], set()
    if closed_days:
        open_stats = summarize_contents_by_day(open_events).values()
        candidates = (
            day
            for day in closed_days
            if any(map(day.closed_contents.may_share_an_id, open_stats))
        )
        closed_events = read_archive_paths(
            spark, [path for day in candidates for path in day.closed]
        )
        overlapping = (
            closed_events.join(open_events, "event_id", "left_semi")
            .select("folder")
            .distinct()
        )
        stale_folders = {row.folder for row in overlapping.collect()}
    return [day for day in days if day.open or day.folder in stale_folders]


def _find_mismatched_days(
    stored: DataFrame, days: list[ArchiveDay], last_folder: str
) -> list[str]:
    def get_fingerprints(contents: dict[str, Contents]) -> set[tuple]:
        return {
            (folder, stats.rows, stats.checksum)
            for folder, stats in contents.items()
            if stats.rows
        }

    archived = {day.folder: day.closed_contents for day in days}
    unmatched = get_fingerprints(archived) ^ get_fingerprints(
        summarize_contents_by_day(stored)
    )
    return sorted(
        {folder.replace("/", "-") for folder, *_ in unmatched if folder <= last_folder}
    )


def _collect_storage_stats(
    spark: SparkSession, store: str, days: list[ArchiveDay]
) -> dict:
    """Count files and rows, including superseded ones. Closed-day row counts come from metadata."""
    stored = spark.read.schema("event_id string").parquet(
        *event_store(spark, store).folders()
    )
    closed = read_archive_paths(spark, [path for day in days for path in day.closed])
    open_and_superseded = read_archive_paths(
        spark, [path for day in days for path in day.open + day.superseded]
    )
    return {
        "store": {"files": len(stored.inputFiles()), "rows": stored.count()},
        "archive": {
            "files": len(closed.inputFiles()) + len(open_and_superseded.inputFiles()),
            "rows": sum(day.closed_contents.rows for day in days)
            + open_and_superseded.count(),
        },
    }
