"""Catalogue reports from the listen history: column profiles, rollups and long-tail analysis."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, grouping, length, lit, when
from pyspark.sql.types import StringType, StructField

from playtally.functions.columns import zero_if_null
from playtally.functions.text import is_non_empty, null_if_empty
from playtally.operators.ranking import best_first, top_per_group
from playtally.operators.sequences import with_running_aggregate
from playtally.plans.rankings import print_preview
from playtally.sources.tables import read_table
from playtally.sources.workspace import materialize


def count_listens_by_artist(listens: DataFrame) -> DataFrame:
    """Count listens per artist, excluding null and empty artist names."""
    valid_listens = listens.filter(is_non_empty("artist"))
    return valid_listens.groupBy("artist").agg(F.count("*").alias("listen_count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null and exact distinct counts per column, plus empty count and max length for text.

    Each column is aggregated separately, so a columnar source is still read only once overall.
    """
    value, count = col("value"), col("count")

    def profile_column(field: StructField) -> DataFrame:
        is_string = field.dataType == StringType()
        empty_rows = (
            zero_if_null(F.sum(when(value == "", count))) if is_string else lit(None)
        )
        max_length = F.max(length(value)) if is_string else lit(None)
        value_counts = df.groupBy(col(field.name).alias("value")).count()
        return value_counts.agg(
            lit(field.name).alias("column_name"),
            zero_if_null(F.sum(count)).alias("total_rows"),
            zero_if_null(F.sum(when(value.isNull(), count))).alias("null_rows"),
            empty_rows.cast("bigint").alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            max_length.cast("int").alias("max_length"),
        )

    return reduce(DataFrame.union, map(profile_column, df.schema))


def rollup(listens: DataFrame) -> DataFrame:
    """Count listens and exact distinct listeners per track, album and artist, and in total."""
    dimensions = ["artist", "album", "track"]
    measures = [
        F.count("*").alias("listen_count"),
        count_distinct("listener_id").alias("listener_count"),
    ]
    level = (
        when(grouping("album") == 1, "artist")
        .when(grouping("track") == 1, "album")
        .otherwise("track")
    )
    subtotals = (
        listens.withColumns({name: null_if_empty(name) for name in dimensions})
        .groupingSets([dimensions, dimensions[:2], dimensions[:1]], *dimensions)
        .agg(level.alias("level"), *measures)
    )
    # Compute the grand total separately because grouping sets return no rows for empty input.
    grand_total = listens.agg(lit("total").alias("level"), *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *dimensions, "listen_count", "listener_count"
    )


def get_top_tracks(listens: DataFrame, n: int = 3) -> DataFrame:
    """Return each artist's top `n` tracks by listens, with their share of the artist's total."""
    valid_listens = listens.filter(is_non_empty("artist") & is_non_empty("track"))
    counts = valid_listens.groupBy("artist", "track").agg(
        F.count("*").alias("listen_count")
    )
    totals = counts.groupBy("artist").agg(F.sum("listen_count").alias("total"))
    share = col("listen_count") / col("total")
    return (
        top_per_group(counts, ["artist"], best_first("listen_count", "track"), n)
        .join(totals, "artist")
        .select("artist", "position", "track", "listen_count", share.alias("share"))
    )


def compute_long_tail(listens: DataFrame) -> DataFrame:
    """Rank all artists by listen count and assign tiers by cumulative share.

    The 'head' tier covers the first 50% of listens, 'middle' up to 80%, and 'tail' the rest.
    """
    counts = materialize(count_listens_by_artist(listens), "artists")
    total = counts.agg(F.sum("listen_count")).scalar()
    running_cols = {"position": lit(1), "so_far": col("listen_count")}
    ranked = with_running_aggregate(
        counts, [], best_first("listen_count", "artist"), running_cols
    )
    prior_sum = col("so_far") - col("listen_count")
    tier = (
        when(prior_sum * 2 < total, "head")
        .when(prior_sum * 5 < total * 4, "middle")
        .otherwise("tail")
    )
    return ranked.select(
        "artist",
        "listen_count",
        "position",
        (col("so_far") / total).alias("cumulative_share"),
        tier.alias("tier"),
    )


def listen_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print a preview of the listen history and profile each of its columns."""
    listens = read_table(spark, data_dir, "listens")
    print_preview("listens", listens)
    return profile_columns(listens)


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listen and listener counts at every level of the catalogue, for drill-down."""
    return rollup(read_table(spark, data_dir, "listens"))


def top_tracks_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top three tracks by listen count."""
    return get_top_tracks(read_table(spark, data_dir, "listens"))


def artist_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment artists into head, middle and tail tiers by cumulative share of listens."""
    return compute_long_tail(read_table(spark, data_dir, "listens"))
