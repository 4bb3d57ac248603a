"""Read folders of small files as tables with one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

from playtally.session import configure
from playtally.sources.tables import SCHEMAS, read_source


def is_table(path: str) -> bool:
    """Return whether the path is a Parquet table of files rather than a folder of raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read each file's path, timestamp and text using the `listen_files` or `lake_objects` schema.

    A path ending in '.parquet' is a table that already contains these rows. Any other path is a
    folder (or a glob of folders) that is read recursively. Files pruned by a downstream filter on
    their path are never opened.
    """
    return (
        read_source(spark, path, table)
        if is_table(path)
        else read_folders(spark, [path], table)
    )


def read_folders(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Read any number of folders and files into the same schema as `read_files`."""
    if not paths:
        return spark.createDataFrame([], SCHEMAS[table]).limit(0)
    files_df = (
        configure(spark).read.format("binaryFile").load(paths, recursiveFileLookup=True)
    )
    body = make_valid_utf8(col("content").cast("string"))
    columns = StructType.fromDDL(SCHEMAS[table]).names
    return files_df.select("_metadata.file_path", "modificationTime", body).toDF(
        *columns
    )
