"""Batch and streaming readers for the raw input tables, with explicit schemas.

A data directory stores each table as `<name>.parquet`, either a single file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.session import configure
from playtally.sources import files

SCHEMAS = {
    "listens": (
        "listener_id bigint, listened_at timestamp, artist string, track string, album string, "
        "export_day date"
    ),
    "listen_files": "file_path string, landed_at timestamp, body string",
    "chart_polls": (
        "poll_id bigint, chart_id bigint, polled_at timestamp, http_status int, body string"
    ),
    "stream_records": (
        "sequence_no string, shard_id string, arrived_at timestamp, partition_key string, "
        "payload binary"
    ),
    "deliveries": (
        "delivery_id bigint, received_at timestamp, "
        "records array<struct<kinesis: struct<sequence_no: string, data: string>>>"
    ),
    "music_events": (
        "event_id string, event_timestamp string, processed_at string, artist string, "
        "track string, listeners bigint, playcount bigint, sent_time double, latency_ms double, "
        "country string, event_type string"
    ),
    "lake_objects": "object_path string, modified_at timestamp, body string",
    "stream_performance": (
        "sample_id bigint, measured_at timestamp, shard_id string, latency_ms double"
    ),
}

# Tables containing raw text that is expensive to parse.
RAW_TEXT_TABLES = {
    "listen_files",
    "chart_polls",
    "stream_records",
    "deliveries",
    "lake_objects",
}
MIN_BYTES_PER_TASK = 2**17
MAX_BYTES_PER_TASK = 2**27

# A backlog is processed in micro-batches of this size, so a failure reprocesses only part of it.
MAX_BATCH_BYTES = 256 * 2**30

# A landing path for Parquet files, or a streaming DataFrame from any connector.
StreamSource = str | DataFrame


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return files.join(data_dir, f"{table}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, table: str, parse: bool = True
) -> DataFrame:
    """Read a table from `data_dir`. Pass `parse=False` if most of its raw text won't be parsed."""
    return read_source(spark, table_path(data_dir, table), table, parse)


def read_source(
    spark: SparkSession, path: str, table: str, parse: bool = True
) -> DataFrame:
    """Read the Parquet files at `path` using the schema of `table`."""
    df = read_parquet(spark, path, SCHEMAS[table])
    return (
        repartition_small_file(df, path) if parse and table in RAW_TEXT_TABLES else df
    )


def stream_source(
    spark: SparkSession, source: StreamSource, table: str, parse: bool = True
) -> DataFrame:
    """Return a streaming DataFrame over `source` with the schema of `table`."""
    if isinstance(source, DataFrame):
        configure(spark)
        return source.select(StructType.fromDDL(SCHEMAS[table]).names)
    df = stream_parquet(spark, source, SCHEMAS[table])
    return (
        repartition_small_file(df, source) if parse and table in RAW_TEXT_TABLES else df
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid an inference pass over the file footers."""
    return configure(spark).read.schema(schema).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a path."""
    if files.file_size(spark, path) is not None:
        # The file source only accepts folders and globs, so convert a single file path to a glob.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    reader = configure(spark).readStream.schema(schema)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(path)


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition a single small file that would otherwise be parsed by one task.

    Folders and large files are already split across tasks, so they are never shuffled.
    """
    size_bytes = files.file_size(df.sparkSession, path) or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, size_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < parallelism * MAX_BYTES_PER_TASK
        else df
    )
