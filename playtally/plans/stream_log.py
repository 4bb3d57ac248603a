"""Reports on the records retained in the keyed stream."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    octet_length,
    struct,
    timestamp_seconds,
    when,
)

from playtally.defaults import AS_OF
from playtally.functions.columns import once, zero_if_null
from playtally.functions.documents import parse_json_map, json_type, decode_utf8
from playtally.functions.times import (
    HOUR,
    MINUTE,
    as_utc,
    instant,
    iso_time,
    micros_between,
    utc_or_now,
    time_bucket_index,
    time_bucket_start,
)
from playtally.operators.pruning import max_time_literal
from playtally.operators.ranking import argmax, top, top_per_group
from playtally.sources.records import parse_stream_events
from playtally.sources.tables import read_source, read_table, table_path

# Feed limits: lookback window, records read per shard and events returned.
FEED_LOOKBACK = timedelta(minutes=5)
RECORDS_PER_SHARD = 20
FEED_SIZE = 20

# Maximum delay in seconds for each lateness bucket.
LATENESS_THRESHOLDS = {
    "within_5s": 5,
    "within_5m": 300,
    "within_15m": 900,
    "within_1h": 3600,
}

_SHARD_ORDER = ["arrived_at", "sequence_no"]


def get_oldest_per_shard(records: DataFrame) -> DataFrame:
    """Return the oldest records in each shard, up to the per-read limit `RECORDS_PER_SHARD`."""
    return top_per_group(records, ["shard_id"], _SHARD_ORDER, RECORDS_PER_SHARD).drop(
        "position"
    )


def replay_shards(records: DataFrame, start: Column) -> DataFrame:
    """Read one batch per shard from `start`, or from its earliest record if idle since `start`."""
    is_before_start = col("arrived_at") < start
    candidates = top_per_group(
        records, ["shard_id"], [is_before_start, *_SHARD_ORDER], RECORDS_PER_SHARD
    )
    is_idle = bool_and(is_before_start).over(Window.partitionBy("shard_id"))
    return (
        candidates.withColumn("wanted", is_idle | ~is_before_start)
        .filter("wanted")
        .select(records.columns)
    )


def build_feed(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest events, ordered by raw timestamp string, including `extra_columns`."""
    feed_columns = ["event_timestamp", "artist", "track", "playcount", *extra_columns]
    events = parse_stream_events(records, *feed_columns).select(
        "sequence_no", "shard_id", *feed_columns
    )
    return top(
        events, [coalesce("event_timestamp", lit("")).desc(), "sequence_no"], FEED_SIZE
    )


def get_latest_feed(
    records: DataFrame, as_of: datetime, *extra_columns: str
) -> DataFrame:
    """Return the latest-events feed at `as_of`.

    A first pass finds the last arrival time to read from idle shards, without loading payloads.
    Payloads are then scanned only up to that cutoff and within the feed's lookback window.
    """
    arrived_at = col("arrived_at")
    start = instant(as_utc(as_of) - FEED_LOOKBACK)
    visible_records = records.filter(arrived_at <= instant(as_of))
    idle_cutoff = max_time_literal(
        replay_shards(visible_records, start).filter(arrived_at < start), "arrived_at"
    )
    candidates = visible_records.filter(
        (arrived_at <= idle_cutoff) | (arrived_at >= start)
    )
    return build_feed(replay_shards(candidates, start), *extra_columns)


def replay_latest(
    spark: SparkSession, stream_log: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest events from a stream log at `as_of`, which defaults to now."""
    return get_latest_feed(
        read_source(spark, stream_log, "stream_records", parse=False), utc_or_now(as_of)
    )


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Return the record count and first and last arrival per top-level field and JSON type."""
    fields = explode(parse_json_map(decode_utf8("payload"))).alias(
        "field_name", "value"
    )
    return (
        parse_stream_events(records)
        .select("arrived_at", fields)
        .groupBy("field_name", json_type("value").alias("json_type"))
        .agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def compute_throughput(records: DataFrame) -> DataFrame:
    """Compute peak and mean records per minute, counting empty minutes without generating rows."""
    minute_counts = records.groupBy(
        time_bucket_index("arrived_at", MINUTE).alias("minute")
    ).count()
    num_minutes = F.max("minute") - F.min("minute") + 1
    peak_minute = max_by("minute", struct("count", -col("minute")))
    return minute_counts.agg(
        zero_if_null(num_minutes).alias("points"),
        zero_if_null(F.max("count")).alias("peak_per_minute"),
        timestamp_seconds(peak_minute * 60).alias("peak_minute"),
        zero_if_null(floor(F.sum("count") / num_minutes + 0.5)).alias(
            "mean_per_minute"
        ),
    )


def lateness(records: DataFrame) -> DataFrame:
    """Compute the per-shard distribution of delays between event time and arrival time."""
    delay_seconds = (
        micros_between(iso_time("event_timestamp"), "arrived_at") / 1_000_000
    )
    delay = col("delay")
    bucket_cases = [
        when(delay <= limit, name) for name, limit in LATENESS_THRESHOLDS.items()
    ]
    lateness_bucket = (
        when(delay.isNull(), "no_time")
        .when(delay < 0, "ahead")
        .otherwise(coalesce(*bucket_cases, lit("later")))
    )
    share = col("records") / F.sum("records").over(Window.partitionBy("shard_id"))
    return (
        parse_stream_events(records, "event_timestamp")
        .select("shard_id", once(delay_seconds).alias("delay"))
        .groupBy("shard_id", lateness_bucket.alias("lateness"))
        .agg(count("*").alias("records"), F.max(delay).alias("max_delay_seconds"))
        .select(
            "shard_id", "lateness", "records", share.alias("share"), "max_delay_seconds"
        )
    )


def compute_shard_load(records: DataFrame) -> DataFrame:
    """Compute each shard's hourly load, share of that hour's records and hottest partition key."""
    hour = time_bucket_start("arrived_at", HOUR).alias("hour_start")
    key_stats = records.groupBy("shard_id", hour, "partition_key").agg(
        count("*").alias("count"), F.sum(octet_length("payload")).alias("bytes")
    )
    shard_stats = key_stats.groupBy("shard_id", "hour_start").agg(
        F.sum("count").alias("records"),
        F.sum("bytes").alias("payload_bytes"),
        count("*").alias("key_count"),
        argmax("partition_key", "count").alias("top_key"),
        (F.max("count") / F.sum("count")).alias("top_key_share"),
    )
    hourly_total = F.sum("records").over(Window.partitionBy("hour_start"))
    return shard_stats.withColumn("hour_share", col("records") / hourly_total)


def latest_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 20 latest events by replaying the stream's shards."""
    return replay_latest(spark, table_path(data_dir, "stream_records"), as_of)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types observed in producers' payloads."""
    return profile_payload_fields(read_table(spark, data_dir, "stream_records"))


def throughput_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's peak and mean throughput."""
    return compute_throughput(
        read_table(spark, data_dir, "stream_records", parse=False)
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event lateness, showing what an event-time window would miss."""
    return lateness(read_table(spark, data_dir, "stream_records"))


def shard_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shard skew caused by partitioning on artist."""
    return compute_shard_load(
        read_table(spark, data_dir, "stream_records", parse=False)
    )
