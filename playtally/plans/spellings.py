"""Deduplicate artists that appear under several spellings in the listen history.

Listens are aggregated by raw name first, so text normalization runs once per distinct name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, monotonically_increasing_id

from playtally.functions.columns import once
from playtally.functions.text import folded, is_non_empty
from playtally.operators.graphs import connected_components
from playtally.operators.ranking import best_first, argmax, with_global_row_number
from playtally.operators.skew import lookup
from playtally.operators.spelling import find_single_edit_edges
from playtally.plans.catalog import count_listens_by_artist
from playtally.sources.tables import read_table
from playtally.sources.workspace import materialize

# Minimum length for fuzzy matching: shorter names one edit apart are often different artists.
MIN_TYPO_LENGTH = 8


def rank_normalized_artists(listens: DataFrame) -> DataFrame:
    """Rank artists ignoring case, spacing and Unicode form, showing their most common spelling."""
    artist_counts = (
        _count_artists_with_key(listens)
        .filter(is_non_empty("artist_key"))
        .groupBy("artist_key")
        .agg(
            argmax("artist", "listen_count").alias("display_name"),
            F.sum("listen_count").alias("listen_count"),
            count("*").alias("spellings"),
        )
    )
    return with_global_row_number(
        artist_counts, best_first("listen_count", "artist_key")
    )


def cluster_spellings(listens: DataFrame) -> DataFrame:
    """Map each raw artist name to the spelling with the most listens in its cluster.

    Clusters are the connected components of normalized names that are one edit apart.
    """
    spelling_counts = materialize(_count_artists_with_key(listens), "names")
    keys = (
        spelling_counts.select("artist_key")
        .distinct()
        .withColumn("id", monotonically_increasing_id())
    )
    keys = materialize(keys, "keys")
    long_keys = keys.filter(length("artist_key") >= MIN_TYPO_LENGTH)
    edges = find_single_edit_edges(long_keys.withColumnRenamed("artist_key", "text"))
    components = connected_components(edges).withColumnRenamed("node", "id")
    clustered_spellings = spelling_counts.join(
        keys.join(components, "id", "left"), "artist_key"
    ).select("artist", "listen_count", coalesce("component", "id").alias("cluster"))
    clusters = clustered_spellings.groupBy("cluster").agg(
        argmax("artist", "listen_count").alias("canonical_artist"),
        F.sum("listen_count").alias("cluster_listens"),
    )
    return lookup(clustered_spellings, clusters, ["cluster"]).drop("cluster")


def artist_ranking_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist ranking with equivalent spellings merged."""
    return rank_normalized_artists(read_table(spark, data_dir, "listens"))


def artist_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical artist for every spelling, including misspellings."""
    return cluster_spellings(read_table(spark, data_dir, "listens"))


def _count_artists_with_key(listens: DataFrame) -> DataFrame:
    return count_listens_by_artist(listens).withColumn(
        "artist_key", once(folded("artist"))
    )
