"""Read the listen history from CSV files that share the same header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit, raise_error, when

from playtally.functions.columns import once
from playtally.functions.csv_text import parse_csv_fields
from playtally.functions.text import null_if_empty
from playtally.sources.csv_records import read_csv_records, read_first_records

# Required header names (case-sensitive), mapped to their output column names.
REQUIRED_COLUMNS = {"Artist": "artist", "Track": "track", "Album": "album"}


class MissingColumnsError(ValueError):
    """Raised when the listen history is missing a required column."""


def require_columns(header: list[str]) -> None:
    """Raise `MissingColumnsError` if the header is missing a required column."""
    missing = [name for name in REQUIRED_COLUMNS if name not in header]
    if missing:
        raise MissingColumnsError(
            f"The listens lack the columns {missing}; found {header}."
        )


def read_listen_csv(spark: SparkSession, path: str) -> DataFrame:
    """Validate the required columns and read all columns as strings, named after the header.

    The schema is built from the header, which avoids a schema inference pass and keeps a name
    such as '0417' a string. A file with a different header fails the read instead of being
    misparsed. Empty and missing fields are null, and extra fields are ignored.
    """
    records = read_csv_records(spark, path)
    return _parse_data_records(
        records,
        _parse_header(read_first_records(spark, path)) or _parse_header(records),
    )


def read_first_listens(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read the first few rows of a listen history with the given `columns`, without a full scan."""
    return _split_into_columns(
        read_first_records(spark, path).filter("NOT is_header"), columns
    )


def _parse_header(records: DataFrame) -> list[str]:
    header_row = records.filter("is_header").select(parse_csv_fields("record")).first()
    return header_row[0] if header_row else []


def _parse_data_records(records: DataFrame, header: list[str]) -> DataFrame:
    require_columns(header)
    error_message = concat(lit(f"Expected the header {header}, but found "), "record")
    is_data = (
        when(~col("is_header"), True)
        .when(parse_csv_fields("record") == lit(header), False)
        .otherwise(raise_error(error_message))
    )
    return _split_into_columns(records.filter(is_data), _disambiguate_columns(header))


def _split_into_columns(records: DataFrame, columns: list[str]) -> DataFrame:
    fields_df = records.select(once(parse_csv_fields("record")).alias("fields"))
    indexed_columns = enumerate(columns)
    return fields_df.select(
        [
            null_if_empty(get("fields", index)).alias(name)
            for index, name in indexed_columns
        ]
    )


def _disambiguate_columns(header: list[str]) -> list[str]:
    """Rename columns that are unnamed or collide, ignoring case, with a required or earlier one."""
    required_indices = {header.index(name) for name in REQUIRED_COLUMNS}
    used_names = {"", *(name.lower() for name in REQUIRED_COLUMNS)}
    names = []
    for index, name in enumerate(header):
        has_collision = index not in required_indices and name.lower() in used_names
        names.append(f"_c{index}" if has_collision else name)
        used_names.add(name.lower())
    return names
