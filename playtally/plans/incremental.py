"""Incremental ranking counts, updated from nightly exports without reprocessing history.

Merged exports are tracked in the counts table as a fourth ranking keyed by export day. The counts
and the export list are therefore committed atomically, so an interrupted run is safe to retry.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playtally.plans.rankings import RANKINGS, explode_ranking_names
from playtally.sinks.tables import SnapshotTable, generate_commit_name
from playtally.sources.tables import read_source

_EXPORTS = "exports"
_SCHEMA = "ranking string, name string, listen_count bigint, first_export date, last_export date"


def read_stored_counts(spark: SparkSession, table: str) -> DataFrame:
    """Read listen counts per ranking and name, with the first and last contributing export days."""
    return (
        SnapshotTable(spark, table, _SCHEMA)
        .read()
        .filter(col("ranking").isin(*RANKINGS))
    )


def list_merged_exports(spark: SparkSession, table: str) -> list[date]:
    """Return the sorted dates of the nightly exports already merged into the counts."""
    exports = (
        SnapshotTable(spark, table, _SCHEMA).read().filter(col("ranking") == _EXPORTS)
    )
    return sorted(row.first_export for row in exports.select("first_export").collect())


def merge_history(spark: SparkSession, source: str, table: str, before: date) -> None:
    """Merge all unprocessed exports dated earlier than `before`. Used to bootstrap a new table."""
    is_new = ~col("export_day").isin(list_merged_exports(spark, table))
    _merge(spark, source, table, (col("export_day") < before) & is_new)


def merge_export(
    spark: SparkSession, source: str, table: str, export_day: date
) -> bool:
    """Merge one export into the stored counts. Return False if it was already merged."""
    if export_day in list_merged_exports(spark, table):
        return False
    _merge(spark, source, table, col("export_day") == export_day)
    return True


def _merge(spark: SparkSession, source: str, path: str, predicate: Column) -> None:
    listens = read_source(spark, source, "listens").filter(predicate)
    export_markers = listens.select(
        "export_day", lit(_EXPORTS), col("export_day").cast("string")
    )
    increments = (
        explode_ranking_names(listens, "export_day")
        .union(export_markers)
        .select("ranking", "name", lit(1), "export_day", "export_day")
    )
    table = SnapshotTable(spark, path, _SCHEMA)
    merged = (
        table.read()
        .union(increments)
        .groupBy("ranking", "name")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            F.min("first_export").alias("first_export"),
            F.max("last_export").alias("last_export"),
        )
    )
    table.replace(generate_commit_name("merge"), merged)
