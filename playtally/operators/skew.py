"""Hot key detection and joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from playtally.functions.columns import once
from playtally.session import get_shuffle_partitions

# A key is hot if it has at least this many rows and would fill a quarter of an average partition.
MIN_HOT_ROWS = 1_000


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the hot values of `key`. By definition, at most four exist per shuffle partition."""
    max_hot_keys = 4 * get_shuffle_partitions(rows.sparkSession)
    counts = (
        rows.groupBy(key)
        .agg(F.count("*").alias("size"))
        .filter(col("size") >= MIN_HOT_ROWS)
    )
    top_keys = counts.orderBy(desc("size")).limit(max_hot_keys).collect()
    total_rows = rows.count() if top_keys else 0
    return [value for value, count in top_keys if count * max_hot_keys >= total_rows]


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that was aggregated by the join keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, whereas
    an aggregate would pass its output partitioning on to the join. Wrapping a key in a generator
    expression prevents that. A small enough lookup table is still broadcast.
    """
    return rows.join(lookup_df.withColumn(keys[0], once(col(keys[0]))), list(keys), how)
