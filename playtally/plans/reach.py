"""Approximate distinct counts from HyperLogLog sketches, which merge without rescanning listens."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from playtally.functions.text import null_if_empty
from playtally.functions.times import utc_date
from playtally.plans.flows import timed_listens
from playtally.sinks.tables import KeyedTable, generate_commit_name
from playtally.sources.tables import read_source, read_table, table_path
from playtally.sources.workspace import new_scratch_path

# 2**14 registers give a standard error of about 0.8%. Small sets stay sparse and almost exact.
SKETCH_LG_CONFIG_K = 14

METRICS = {
    "artists": "artist",
    "tracks": "track",
    "albums": "album",
    "listeners": "listener_id",
}
_KEY = ["export_day", "metric"]
_SCHEMA = "export_day date, metric string, sketch binary, total_rows bigint"


def build_export_sketches(listens: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch per export day and metric."""
    sketch_aggs = (
        hll_sketch_agg(
            null_if_empty(col(column).cast("string")), SKETCH_LG_CONFIG_K
        ).alias(metric)
        for metric, column in METRICS.items()
    )
    export_sketches = listens.groupBy("export_day").agg(
        count("*").alias("total_rows"), *sketch_aggs
    )
    return export_sketches.unpivot(
        ["export_day", "total_rows"], list(METRICS), "metric", "sketch"
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per export and overall. Overall rows have a null `export_day`."""
    return sketches.groupingSets([_KEY, ["metric"]], *_KEY).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        F.sum("total_rows").alias("total_rows"),
    )


def summarize_exports(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Upsert sketches for the exports at `source`, and return estimates for the whole table."""
    sketch_table = KeyedTable(spark, table, _SCHEMA, key=_KEY)
    listens = read_source(spark, source, "listens")
    sketch_table.upsert(generate_commit_name("exports"), build_export_sketches(listens))
    return estimate_distinct_counts(sketch_table.read())


def estimate_trailing_reach(listens: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct listeners per artist and day over a trailing window including that day."""
    daily_sketches = (
        timed_listens(listens, "artist")
        .groupBy("artist", utc_date("listened_at").alias("listen_day"))
        .agg(
            count("*").alias("day_listens"),
            hll_sketch_agg("listener_id", SKETCH_LG_CONFIG_K).alias("sketch"),
        )
    )
    artist_window = Window.partitionBy("artist").orderBy(unix_date("listen_day"))
    merged_sketch = hll_union_agg("sketch").over(
        artist_window.rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.withColumn(
        "reach_estimate", hll_sketch_estimate(merged_sketch)
    ).drop("sketch")


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct artists, tracks, albums and listeners, per export and overall."""
    source = table_path(data_dir, "listens")
    return summarize_exports(spark, source, new_scratch_path(spark, "sketches"))


def artist_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's distinct listeners over the trailing 28 days."""
    return estimate_trailing_reach(read_table(spark, data_dir, "listens"))
