"""Consumer delivery metrics, quarantine of invalid records, and backfill of missed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from playtally.functions.columns import zero_if_null
from playtally.functions.documents import documents, decode_utf8, with_parsed_json
from playtally.functions.events import get_json_field_names
from playtally.functions.times import HOUR, time_bucket_start
from playtally.sinks.event_store import (
    SENT_COLUMNS,
    enrich_records,
    event_store,
    quarantine_table,
)
from playtally.sinks.tables import generate_commit_name
from playtally.sources.records import unpack_deliveries, validate_deliveries
from playtally.sources.tables import read_source, read_table, table_path
from playtally.sources.workspace import new_scratch_path, materialize

# Status codes the consumer returns for non-empty and empty deliveries.
STATUS_ACCEPTED = 200
STATUS_EMPTY = 400


def outcomes(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's status code and its valid, skipped and redelivered record counts.

    Each sequence number first appears in exactly one delivery. Subtracting first occurrences gives
    the redelivery count without sorting or joining the duplicates of a heavily redelivered record.
    """
    record_counts = (
        validate_deliveries(deliveries)
        .groupBy("delivery_id")
        .agg(count("doc").alias("valid"), count("sequence_no").alias("numbered"))
    )
    first_delivery_id = min_by("delivery_id", struct("received_at", "delivery_id"))
    first_seen_counts = (
        unpack_deliveries(deliveries)
        .filter(col("sequence_no").isNotNull())
        .groupBy("sequence_no")
        .agg(first_delivery_id.alias("delivery_id"))
        .groupBy("delivery_id")
        .agg(count("*").alias("novel"))
    )
    delivery_size = zero_if_null(array_size("records")).cast("bigint")
    status = when(col("record_count") == 0, STATUS_EMPTY).otherwise(STATUS_ACCEPTED)
    return (
        deliveries.select("delivery_id", delivery_size.alias("record_count"))
        .join(record_counts, "delivery_id", "left")
        .join(first_seen_counts, "delivery_id", "left")
        .fillna(0)
        .select(
            "delivery_id",
            status.alias("status_code"),
            "record_count",
            col("valid").alias("valid_records"),
            (col("record_count") - col("valid")).alias("skipped_records"),
            (col("numbered") - col("novel")).alias("redelivered_records"),
        )
    )


def quarantine_deliveries(
    spark: SparkSession, source: str, quarantine: str
) -> DataFrame:
    """Upsert records that cannot be decoded into the quarantine table, and return the table."""
    records = validate_deliveries(read_source(spark, source, "deliveries"))
    table = quarantine_table(spark, quarantine)
    table.upsert(generate_commit_name("sweep"), records.filter(col("doc").isNull()))
    return table.read()


def with_intact_delivery_count(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add `intact`, the number of valid deliveries of each stream record (null if never delivered)."""
    intact_counts = (
        validate_deliveries(deliveries).groupBy("sequence_no").agg(count("doc"))
    )
    return records.join(
        intact_counts.toDF("sequence_no", "intact"), "sequence_no", "left"
    )


def compute_hourly_funnel(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count delivery outcomes per arrival hour for records that were valid when sent.

    Each record is `consumed`, `damaged` in transit or `undelivered`. `repeated` counts the
    consumed records that were delivered intact more than once.
    """
    sent = with_parsed_json(records, decode_utf8("payload"), []).select(
        "sequence_no",
        time_bucket_start("arrived_at", HOUR).alias("hour_start"),
        col("doc").isNotNull().alias("is_valid"),
    )
    is_valid = col("is_valid")
    intact_count = col("intact")
    outcome_conditions = {
        "consumed": intact_count > 0,
        "damaged": intact_count == 0,
        "undelivered": intact_count.isNull(),
        "repeated": intact_count > 1,
    }
    return (
        with_intact_delivery_count(sent, deliveries)
        .groupBy("hour_start")
        .agg(
            count("*").alias("records"),
            count_if(is_valid).alias("valid"),
            *(
                count_if(is_valid & condition).alias(name)
                for name, condition in outcome_conditions.items()
            ),
        )
        .withColumn("loss_rate", try_divide(col("valid") - col("consumed"), "valid"))
    )


def find_missed_records(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return stream records never delivered intact, with a `cause` of 'damaged' or 'undelivered'."""
    cause = when(col("intact").isNull(), "undelivered").when(
        col("intact") == 0, "damaged"
    )
    classified = with_intact_delivery_count(records, deliveries).withColumn(
        "cause", cause
    )
    return classified.filter(col("cause").isNotNull()).drop("intact")


def backfill(
    spark: SparkSession, stream_log: str, deliveries: str, store: str
) -> DataFrame:
    """Upsert the valid events that the consumer missed, and return their source records.

    Events get the same IDs the consumer would have assigned, so neither a rerun nor a
    late delivery creates duplicates.
    """
    missed = find_missed_records(
        read_source(spark, stream_log, "stream_records", parse=False),
        read_source(spark, deliveries, "deliveries"),
    )
    delivery_records = missed.withColumns(
        {
            "text": decode_utf8("payload"),
            "received_at": col("arrived_at"),
            "delivery_id": lit(None).cast("bigint"),
            "record_no": lit(None).cast("int"),
        }
    )
    valid = documents(delivery_records, "text", get_json_field_names(*SENT_COLUMNS))
    recovered = materialize(
        enrich_records(valid, "shard_id", "arrived_at", "cause"), "recovered"
    )
    event_store(spark, store).upsert(generate_commit_name("backfill"), recovered)
    return recovered.select(
        "sequence_no", "shard_id", "arrived_at", "cause", "artist", "track", "playcount"
    )


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status code and record counts for each delivery."""
    return outcomes(read_table(spark, data_dir, "deliveries"))


def delivery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly event loss between the stream and the consumer, by cause."""
    return compute_hourly_funnel(
        read_table(spark, data_dir, "stream_records"),
        read_table(spark, data_dir, "deliveries"),
    )


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skipped record with its rejection reason and raw data, for repair and replay."""
    source = table_path(data_dir, "deliveries")
    quarantined = quarantine_deliveries(
        spark, source, new_scratch_path(spark, "quarantine")
    )
    return quarantined.drop("received_at")


def stream_replay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed events from the retained stream into a new store."""
    return backfill(
        spark,
        table_path(data_dir, "stream_records"),
        table_path(data_dir, "deliveries"),
        new_scratch_path(spark, "store"),
    )
