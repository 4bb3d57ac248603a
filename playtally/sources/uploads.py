"""Parse uploaded CSV files, stored as one (`file_path`, `body`) row each, into records.

Each body is read once and split into chunks of records that include the file's header. Once the
chunks are materialized, even a very large file is processed in parallel without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    explode,
    get,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    size,
    when,
)

from playtally.functions.columns import once
from playtally.functions.csv_text import parse_csv_fields, csv_records
from playtally.sources.listen_csv import REQUIRED_COLUMNS
from playtally.sources.workspace import materialize

ACCEPTED = "accepted"

RECORDS_PER_CHUNK = 2_000


def parse_upload_records(uploads: DataFrame) -> DataFrame:
    """Return one row per record, with its file's `status`, `header` and `missing_columns`.

    Each row has a `record_no`, the raw text in `record` and the parsed values in `fields`. A file
    without records yields one row in which those three columns are null.
    """
    chunks = materialize(_chunk_records(_parse_files(uploads)), "chunks")
    return chunks.select(
        "*", posexplode_outer("records").alias("index", "record")
    ).select(
        "file_path",
        "status",
        "header",
        "missing_columns",
        (col("first_no") + col("index")).alias("record_no"),
        "record",
        once(parse_csv_fields("record")).alias("fields"),
    )


def _parse_files(uploads: DataFrame) -> DataFrame:
    """Parse each file into its `header`, raw `records`, `missing_columns` and `status`."""
    is_csv = col("file_path").endswith(".csv")
    has_header = size("lines") > 0
    empty_array = array().cast("array<string>")
    header = when(has_header, parse_csv_fields(get("lines", 0))).otherwise(empty_array)
    missing_columns = array_except(lit(list(REQUIRED_COLUMNS)), "header")
    status = (
        when(~is_csv, "ignored")
        .when(~has_header, "empty")
        .when(size(missing_columns) > 0, "missing_columns")
        .otherwise(ACCEPTED)
    )
    return (
        uploads.withColumn(
            "lines", once(csv_records(when(is_csv, col("body")).otherwise("")))
        )
        .withColumn("header", once(header))
        .select(
            "file_path",
            "header",
            F.slice("lines", 2, size("lines")).alias("records"),
            when(has_header, missing_columns)
            .otherwise(empty_array)
            .alias("missing_columns"),
            status.alias("status"),
        )
    )


def _chunk_records(parsed_files: DataFrame) -> DataFrame:
    """Split each file's records into chunks, with the starting record number in `first_no`."""
    chunk_starts = sequence(
        lit(1), greatest(size("records"), lit(1)), lit(RECORDS_PER_CHUNK)
    )
    exploded_df = parsed_files.withColumn("first_no", explode(chunk_starts))
    return exploded_df.withColumn(
        "records", F.slice("records", "first_no", RECORDS_PER_CHUNK)
    )
