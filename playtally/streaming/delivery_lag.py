"""Measure delivery lag by joining the record stream with the stream of consumer deliveries.

Spark's stream-stream outer join requires watermarks, which drop late rows and delay the last
unmatched ones. Instead, both streams are appended to a single log, and each micro-batch is joined
with only the part of the log that is within the delivery timeout of its rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_distinct, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.times import to_micros, micros_between, add_duration
from playtally.operators.pruning import TimeRanges
from playtally.sinks.tables import AppendTable, KeyedTable
from playtally.sources import files
from playtally.sources.tables import StreamSource, stream_source
from playtally.sources.workspace import materialize
from playtally.streaming.runtime import (
    LIVE_TRIGGER,
    Trigger,
    run_backfill,
    for_each_batch,
)

DELIVERY_TIMEOUT = timedelta(minutes=10)

# An observation with a null delivery_id represents the record's arrival in the stream.
_OBSERVATION_SCHEMA = "sequence_no string, seen_at timestamp, shard_id string, delivery_id bigint, batch string"
_LAG_SCHEMA = "sequence_no string, delivery_id bigint, shard_id string, lag_ms double, due_at timestamp"


def start_delivery_lag(
    spark: SparkSession,
    stream_log: StreamSource,
    deliveries: StreamSource,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain one row per record and on-time delivery, plus one row per unmatched record.

    An unmatched record has a null `delivery_id` and is overdue once its `due_at` has passed. Its
    row is deleted if a matching delivery arrives later.
    """
    lag_table = _lag_table(spark, output)
    observation_log = AppendTable(
        spark, files.join(output, "sightings"), _OBSERVATION_SCHEMA, ["seen_at"]
    )

    def process_batch(commit_name: str, observations: DataFrame) -> None:
        appended_df = observation_log.append(
            commit_name, observations.withColumn("batch", lit(commit_name))
        )
        candidates = observation_log.read().filter(
            TimeRanges(appended_df, "seen_at", "seen_at", DELIVERY_TIMEOUT).overlap()
        )
        candidates = candidates.withColumn("is_new", col("batch") == commit_name)
        arrivals = _select_arrivals(candidates)
        matched_df = materialize(_join_new_deliveries(arrivals, candidates), "matches")
        matched_keys = matched_df.select("sequence_no", "is_new").distinct()
        unmatched_df = arrivals.filter("is_new").join(
            matched_keys, "sequence_no", "left_anti"
        )
        updates = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
        lag_table.upsert(
            commit_name, updates, deletes=matched_keys.filter("NOT is_new")
        )

    return for_each_batch(
        _stream_observations(spark, stream_log, deliveries),
        checkpoint,
        trigger,
        process_batch,
    )


def read_delivery_lag(spark: SparkSession, output: str) -> DataFrame:
    """Read the output table of `start_delivery_lag`."""
    return _lag_table(spark, output).read()


def record_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's delivery lag, or nulls if it was not delivered within the timeout."""
    output = run_backfill(
        start_delivery_lag, spark, data_dir, "stream_records", "deliveries"
    )
    return read_delivery_lag(spark, output).drop("due_at")


def _lag_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, _LAG_SCHEMA, key=["sequence_no", "delivery_id"])


def _stream_observations(
    spark: SparkSession, stream_log: StreamSource, deliveries: StreamSource
) -> DataFrame:
    arrivals = stream_source(spark, stream_log, "stream_records", parse=False).select(
        "sequence_no", col("arrived_at").alias("seen_at"), "shard_id"
    )
    sequence_numbers = array_distinct(array_compact("records.kinesis.sequence_no"))
    delivered_records = stream_source(
        spark, deliveries, "deliveries", parse=False
    ).select(
        explode(sequence_numbers).alias("sequence_no"),
        col("received_at").alias("seen_at"),
        "delivery_id",
    )
    return arrivals.unionByName(delivered_records, allowMissingColumns=True)


def _select_arrivals(observations: DataFrame) -> DataFrame:
    return observations.filter("delivery_id IS NULL").select(
        "sequence_no",
        "shard_id",
        "seen_at",
        add_duration("seen_at", DELIVERY_TIMEOUT).alias("due_at"),
        "is_new",
    )


def _join_new_deliveries(arrivals: DataFrame, observations: DataFrame) -> DataFrame:
    """Join arrivals to their on-time deliveries, keeping pairs where at least one side is new."""
    delivered_records = observations.filter("delivery_id IS NOT NULL").select(
        "sequence_no",
        "delivery_id",
        col("seen_at").alias("received_at"),
        col("is_new").alias("is_new_call"),
    )
    lag_micros = micros_between("seen_at", "received_at")
    return (
        arrivals.join(delivered_records, "sequence_no")
        .filter("is_new OR is_new_call")
        .filter(lag_micros.between(0, to_micros(DELIVERY_TIMEOUT)))
        .withColumn("lag_ms", lag_micros / 1000)
    )
