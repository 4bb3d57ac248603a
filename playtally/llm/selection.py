"""Deterministic sampling and ID-based filtering of corpus rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, shiftrightunsigned, xxhash64

# Broadcast up to this many IDs (32 MB). Larger lists use a shuffle join.
MAX_BROADCAST_IDS = 4_000_000


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52


def sample_rate(target_rows: int, total_rows: int) -> float:
    """Return a rate that oversamples slightly, yielding `target_rows` with high probability."""
    return (1.2 * target_rows + 50) / max(total_rows, 1)


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """Sample at most `size` rows by `doc_id` hash, so the result is independent of partitioning."""
    sample_key = uniform("doc_id", lit("sample"))
    candidates = rows.filter(sample_key < sample_rate(size, rows.count()))
    return candidates.orderBy(sample_key, *rows.columns).limit(size)


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose `doc_id` is in `ids`, which is read twice and should be materialized."""
    return rows.join(_prepare_join_ids(ids), "doc_id", "left_semi").select(rows["*"])


def exclude_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is in `ids`. Rows with a null ID never match and are always kept."""
    return rows.join(_prepare_join_ids(ids), "doc_id", "left_anti").select(rows["*"])


def _prepare_join_ids(ids: DataFrame) -> DataFrame:
    join_keys = ids.select("doc_id")
    return broadcast(join_keys) if join_keys.count() <= MAX_BROADCAST_IDS else join_keys
