"""Auditing, schema inference and loading of uploaded listen files, each with its own header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from playtally.functions.columns import once
from playtally.functions.text import NUMERIC, parse_integer, null_if_empty
from playtally.functions.times import iso_time
from playtally.sinks.tables import AppendTable, generate_commit_name
from playtally.sources import files
from playtally.sources.listen_csv import REQUIRED_COLUMNS
from playtally.sources.tables import read_table, table_path
from playtally.sources.uploads import ACCEPTED, parse_upload_records
from playtally.sources.whole_files import read_files
from playtally.sources.workspace import new_scratch_path

LOADED_SCHEMA = (
    "file_path string, listener_id bigint, listened_at timestamp, artist string, track string, "
    "album string"
)
REJECTED_SCHEMA = "file_path string, record_no int, reason string, detail string"


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Report each file's status, found and missing columns, and field count mismatches."""
    return (
        parse_upload_records(uploads)
        .groupBy(
            "file_path",
            "status",
            col("header").alias("found_columns"),
            "missing_columns",
        )
        .agg(
            count("record").alias("records"),
            count_if(_extra_field_count() > 0).alias("long_records"),
            count_if(_extra_field_count() < 0).alias("short_records"),
        )
    )


def infer_types(uploads: DataFrame) -> DataFrame:
    """Per file and column, infer the first type matching all values and count non-empty values."""
    valid_fields = when(_extra_field_count() <= 0, col("fields")).alias("fields")
    column_values = (
        parse_upload_records(uploads)
        .select(
            "file_path",
            valid_fields,
            posexplode("header").alias("index", "column_name"),
        )
        .withColumn("value", once(null_if_empty(get("fields", "index"))))
    )
    value = col("value")
    type_checks = {
        "bigint": parse_integer(value).isNotNull(),
        "double": value.rlike(NUMERIC),
        "boolean": value.rlike(r"(?i)^(?:true|false)\z"),
        "timestamp": iso_time(value).isNotNull(),
    }
    candidate_types = [
        when(bool_and(when(value.isNotNull(), check)), name)
        for name, check in type_checks.items()
    ]
    return column_values.groupBy(
        "file_path", (col("index") + 1).alias("column_no"), "column_name"
    ).agg(
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        count(value).alias("filled"),
    )


def to_typed_listens(records: DataFrame) -> DataFrame:
    """Convert the `parse_upload_records` output of accepted files to typed listens.

    Records with too few fields are padded with nulls.
    """

    def get_field(name: str) -> Column:
        index = (array_position("header", name) - 1).cast("int")
        return once(null_if_empty(get("fields", index)))

    valid_records = records.filter(
        (col("status") == ACCEPTED) & (_extra_field_count() <= 0)
    )
    column_mapping = {
        "Listener": "listener_id",
        "Time": "listened_at",
        **REQUIRED_COLUMNS,
    }
    raw_listens = valid_records.select(
        "file_path",
        *(get_field(header).alias(name) for header, name in column_mapping.items())
    )
    return raw_listens.withColumns(
        {
            "listener_id": parse_integer("listener_id"),
            "listened_at": iso_time("listened_at"),
        }
    )


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected files and records with too many fields, each with a rejection reason.

    For a record, `detail` is its raw text. For a file, it is the header, and `record_no` is null.
    """
    is_accepted = col("status") == ACCEPTED
    is_first_row = coalesce("record_no", lit(1)) == 1
    return records.filter(
        when(is_accepted, _extra_field_count() > 0).otherwise(is_first_row)
    ).select(
        "file_path",
        when(is_accepted, col("record_no")).alias("record_no"),
        when(is_accepted, "too_many_fields").otherwise(col("status")).alias("reason"),
        when(is_accepted, col("record"))
        .otherwise(concat_ws(",", "header"))
        .alias("detail"),
    )


def load_uploads(
    spark: SparkSession, source: str, table: str, rejects: str
) -> DataFrame:
    """Incrementally load new uploads into the table and return its contents.

    Rejects are written first, so a file whose listens are committed is known to be fully processed.
    """
    listens_table = AppendTable(spark, table, LOADED_SCHEMA)
    rejects_table = AppendTable(spark, rejects, REJECTED_SCHEMA)
    new_records = parse_upload_records(
        _filter_new_uploads(listens_table, read_files(spark, source, "listen_files"))
    )
    rejects_table.append(
        generate_commit_name("load"),
        find_rejected_records(_filter_new_uploads(rejects_table, new_records)),
    )
    listens_table.append(generate_commit_name("load"), to_typed_listens(new_records))
    return listens_table.read()


def listen_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads into a new typed table and read it back."""
    root = new_scratch_path(spark, "uploads")
    source = table_path(data_dir, "listen_files")
    return load_uploads(
        spark, source, files.join(root, "listens"), files.join(root, "rejects")
    )


def listen_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's header and per-record field counts before a batch run."""
    return audit_uploads(read_table(spark, data_dir, "listen_files"))


def listen_csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types from all of its values."""
    return infer_types(read_table(spark, data_dir, "listen_files"))


def listen_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and records rejected on load, so that uploaders can correct them."""
    return find_rejected_records(
        parse_upload_records(read_table(spark, data_dir, "listen_files"))
    )


def _extra_field_count() -> Column:
    return array_size("fields") - array_size("header")


def _filter_new_uploads(table: AppendTable, uploads: DataFrame) -> DataFrame:
    return uploads.join(
        table.read().select("file_path").distinct(), "file_path", "left_anti"
    )
