"""Streaming consumer that decodes, validates and enriches records, then stores and archives them.

Every output of a micro-batch is written under the batch's commit name, so replaying the batch
recovers from a failure between writes.
"""

import time
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.columns import finite_or_null
from playtally.functions.times import utc_date
from playtally.session import run_concurrently
from playtally.sinks.archive import add_to_archive, day_folder
from playtally.sinks.event_store import (
    SENT_COLUMNS,
    enrich_records,
    event_store,
    quarantine_table,
)
from playtally.sinks.tables import AppendTable
from playtally.sources import files
from playtally.sources.records import decode_payloads, unpack_payloads
from playtally.sources.tables import StreamSource, stream_source, table_path
from playtally.sources.workspace import new_scratch_path
from playtally.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    LIVE_TRIGGER,
    Trigger,
    parse_batch_id,
    for_each_batch,
)

# The consumer writes these two tables to subfolders of the event store.
QUARANTINE_FOLDER = "quarantine"
PROGRESS_FOLDER = "progress"

_PROGRESS_SCHEMA = (
    "batch_id bigint, logged_at timestamp, records bigint, stored bigint, quarantined bigint, "
    "seconds double, records_per_second double, mean_latency_ms double"
)


class Consumer:
    """Processes micro-batches of records that have a `payload` and a position within a delivery.

    A source may add a `fault` column to explain why a record could not be read.
    """

    def __init__(self, spark: SparkSession, store: str, archive: str):
        self._spark = spark
        self._archive = archive
        self._store = event_store(spark, store)
        self._quarantine = quarantine_table(spark, files.join(store, QUARANTINE_FOLDER))
        self._progress = _progress_table(spark, store)

    def handle(self, commit_name: str, records: DataFrame) -> None:
        """Decode a micro-batch once, write its three outputs concurrently, and log its progress."""
        start_time = time.monotonic()
        is_valid = col("reason").isNull()
        decoded_df = decode_payloads(records, *SENT_COLUMNS).withColumn(
            "raw_data", when(~is_valid, col("raw_data"))
        )
        if "fault" in records.columns:
            decoded_df = decoded_df.withColumn("reason", coalesce("fault", "reason"))
        enriched_df = enrich_records(
            decoded_df, "reason", "raw_data", "received_at"
        ).persist()
        try:
            batch_stats = enriched_df.agg(
                count_if(is_valid).alias("stored"),
                count("reason").alias("quarantined"),
                avg(finite_or_null("latency_ms")).alias("mean_latency_ms"),
                collect_set(day_folder("written_at")).alias("days"),
            ).first()
            writes = []
            if batch_stats.stored:
                valid_df = enriched_df.filter(is_valid)
                writes.append(partial(self._store.upsert, commit_name, valid_df))
                writes.append(
                    partial(
                        add_to_archive,
                        valid_df,
                        self._archive,
                        commit_name,
                        batch_stats.days,
                    )
                )
            if batch_stats.quarantined:
                writes.append(
                    partial(
                        self._quarantine.upsert,
                        commit_name,
                        enriched_df.filter(~is_valid),
                    )
                )
            run_concurrently(self._spark, lambda write: write(), writes)
        finally:
            enriched_df.unpersist()
        if writes:
            self._log_progress(commit_name, batch_stats, time.monotonic() - start_time)

    def _log_progress(self, commit_name: str, batch_stats: Row, seconds: float) -> None:
        records = batch_stats.stored + batch_stats.quarantined
        metrics = {
            "batch_id": parse_batch_id(commit_name),
            "logged_at": current_timestamp(),
            "records": records,
            "seconds": seconds,
            "records_per_second": records / seconds,
            **{
                name: batch_stats[name]
                for name in ("stored", "quarantined", "mean_latency_ms")
            },
        }
        progress_df = self._spark.range(1, numPartitions=1).select(
            [lit(value).alias(name) for name, value in metrics.items()]
        )
        self._progress.append(commit_name, progress_df)


def start_consumer(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    archive: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Ingest deliveries from `source` into the event store and the archive."""
    records = unpack_payloads(stream_source(spark, source, "deliveries"))
    return for_each_batch(
        records, checkpoint, trigger, Consumer(spark, store, archive).handle
    )


def read_ingested_events(spark: SparkSession, store: str) -> DataFrame:
    """Read the stored events with their source record identifiers and archive partition date."""
    payload_columns = ["event_timestamp", "artist", "track", "listeners", "playcount"]
    events = event_store(spark, store).read()
    return events.select(
        "delivery_id",
        "record_no",
        "sequence_no",
        "event_id",
        col("written_at").alias("processed_at"),
        utc_date("written_at").alias("lake_day"),
        *payload_columns,
        "latency_ms",
    )


def read_progress(spark: SparkSession, store: str) -> DataFrame:
    """Read the end time, throughput and mean latency of each non-empty micro-batch."""
    return _progress_table(spark, store).read()


def event_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries into a new event store and return the stored events."""
    return read_ingested_events(spark, _ingest_all(spark, data_dir))


def ingest_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries and return the consumer's progress log."""
    return read_progress(spark, _ingest_all(spark, data_dir))


def _progress_table(spark: SparkSession, store: str) -> AppendTable:
    return AppendTable(
        spark, files.join(store, PROGRESS_FOLDER), _PROGRESS_SCHEMA, ["logged_at"]
    )


def _ingest_all(spark: SparkSession, data_dir: str) -> str:
    root = new_scratch_path(spark, "ingest")
    store, archive, checkpoint = (
        files.join(root, name) for name in ("store", "archive", "state")
    )
    source = table_path(data_dir, "deliveries")
    start_consumer(
        spark, source, store, archive, checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return store
