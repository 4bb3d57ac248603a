"""Plain Parquet table writers for batch jobs."""

from pyspark.sql import DataFrame


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Raises without writing if the path already exists."""
    df.write.parquet(path)
    return _stored(df, path)


def overwrite_day_partitions(df: DataFrame, path: str, day_column: str) -> DataFrame:
    """Overwrite only the day partitions present in `df` and return the full table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(day_column).parquet(path)
    return _stored(df, path)


def _stored(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
