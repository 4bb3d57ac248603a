"""Read and write results as CSV with a header, compatible with spreadsheets and web services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from playtally.sources import files

# Standard CSV: quotes are doubled rather than backslash-escaped, and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class NoResultError(FileNotFoundError):
    """A result folder is missing or holds no CSV file."""


def write_result(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame as CSV, one file per task, preserving row order."""
    df.write.mode(mode).options(header=True, **CSV_OPTIONS).csv(folder)


def read_result(
    spark: SparkSession, folder: str, columns: list[str], in_order: bool = False
) -> DataFrame:
    """Read all .csv files in a folder as string columns with the given names.

    Rows with too many fields are dropped, and short rows are padded with nulls. Spark reads the
    largest file first, so set `in_order` to restore the write order at the cost of a sort.
    """
    if not any(name.endswith(".csv") for name in files.list_names(spark, folder)):
        raise NoResultError(f"The result folder {folder} holds no CSV file.")
    fields = [f"_c{index}" for index in range(len(columns))]
    schema = StructType(
        [StructField(name, StringType()) for name in (*fields, "_surplus", "_misfit")]
    )
    df = spark.read.schema(schema).csv(
        folder,
        header=True,
        multiLine=True,
        pathGlobFilter="*.csv",
        columnNameOfCorruptRecord="_misfit",
        **CSV_OPTIONS,
    )
    # The schema has one extra field, so Spark flags every row as corrupt unless it has exactly one
    # extra field too. This detects the extra field even when it is empty.
    is_valid = col("_surplus").isNull() & col("_misfit").isNotNull()
    df = df.filter(is_valid)
    if in_order:
        sort_keys = {
            "_file": col("_metadata.file_name"),
            "_line": monotonically_increasing_id(),
        }
        df = df.withColumns(sort_keys).orderBy(length("_file"), *sort_keys)
    return df.select(*fields).toDF(*columns)
