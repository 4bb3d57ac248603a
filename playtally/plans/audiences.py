"""Artist and song similarity based on shared listeners. All results are exact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    product,
    sort_array,
    struct,
)

from playtally.functions.text import is_non_empty
from playtally.operators.graphs import connected_components
from playtally.operators.itemsets import find_frequent_itemsets
from playtally.operators.overlap import find_overlapping_pairs
from playtally.operators.ranking import best_first, top_per_group
from playtally.operators.skew import lookup
from playtally.sources.tables import read_table
from playtally.sources.workspace import materialize

MIN_SHARED_LISTENERS = 3


def heard(listens: DataFrame, *item_cols: str) -> DataFrame:
    """Return distinct listener-item pairs with a non-null listener and non-empty item columns.

    The result is materialized because it is scanned repeatedly.
    """
    valid_listens = listens.filter(col("listener_id").isNotNull())
    for name in item_cols:
        valid_listens = valid_listens.filter(is_non_empty(name))
    return materialize(
        valid_listens.select("listener_id", *item_cols).distinct(), "heard"
    )


def find_similar_artists(listens: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` most similar artists for each artist, ranked by audience overlap."""
    pairs = find_overlapping_pairs(
        heard(listens, "artist"), ["artist"], MIN_SHARED_LISTENERS, stand_ins=n + 1
    )
    directed_pairs = array(
        *(
            struct(
                col(f"{source}.artist"), col(f"{target}.artist").alias("similar_artist")
            )
            for source, target in (("a", "b"), ("b", "a"))
        )
    )
    matches = pairs.select(
        inline(directed_pairs), col("shared").alias("shared_listeners"), "similarity"
    )
    order_by = [desc("similarity"), *best_first("shared_listeners", "similar_artist")]
    return top_per_group(matches, ["artist"], order_by, n).select(
        "artist", "position", "similar_artist", "shared_listeners", "similarity"
    )


def cluster_artist_scenes(
    listens: DataFrame, min_similarity: float = 0.25
) -> DataFrame:
    """Cluster artists into scenes, the connected components of the audience similarity graph.

    Each scene is named after its first artist in sort order.
    """
    audiences = heard(listens, "artist")
    pairs = find_overlapping_pairs(
        audiences, ["artist"], MIN_SHARED_LISTENERS, min_similarity, stand_ins=1
    )
    components = connected_components(
        pairs.select("a.artist", "b.artist").toDF("source", "target")
    )
    members = lookup(components, components.groupBy("component").count(), ["component"])
    return (
        audiences.select("artist")
        .distinct()
        .join(members.withColumnRenamed("node", "artist"), "artist", "left")
        .select(
            "artist",
            coalesce("component", "artist").alias("scene"),
            coalesce("count", lit(1)).alias("scene_size"),
        )
    )


def find_similar_songs(
    listens: DataFrame, min_similarity: float = 0.5, min_audience: int = 5
) -> DataFrame:
    """Return all song pairs whose audiences meet the Jaccard similarity threshold."""
    pairs = find_overlapping_pairs(
        heard(listens, "artist", "track"),
        ["artist", "track"],
        min_similarity=min_similarity,
        min_audience=min_audience,
    )
    return pairs.select("a.*", "b.*", "similarity").toDF(
        "artist_a", "track_a", "artist_b", "track_b", "similarity"
    )


def find_frequent_artist_sets(
    listens: DataFrame, min_listeners: int = 10, min_percent: int = 2, max_size: int = 4
) -> DataFrame:
    """Return frequent itemsets of artists with their support and lift.

    Baskets contain only individually frequent artists. Basket size is therefore bounded by
    100 / `min_percent` times the mean number of artists per listener, even for outlier accounts.
    """
    audiences = heard(listens, "artist")
    total_listeners = audiences.select("listener_id").distinct().count()
    min_count = max(min_listeners, -(-total_listeners * min_percent // 100))
    frequent_artists = materialize(
        audiences.groupBy("artist")
        .count()
        .filter(col("count") >= min_count)
        .select(
            "artist",
            monotonically_increasing_id().alias("id"),
            (col("count") / total_listeners).alias("share"),
        ),
        "artists",
    )
    baskets = (
        audiences.join(frequent_artists, "artist")
        .groupBy("listener_id")
        .agg(sort_array(collect_list("id")).alias("items"))
    )
    support = col("count") / total_listeners
    return (
        find_frequent_itemsets(baskets, min_count, max_size)
        .withColumn("id", explode("items"))
        .join(frequent_artists, "id")
        .groupBy("items", "count")
        .agg(
            sort_array(collect_list("artist")).alias("artists"),
            product("share").alias("expected"),
        )
        .select(
            "artists",
            col("count").alias("listener_count"),
            support.alias("support"),
            (support / col("expected")).alias("lift"),
        )
    )


def artist_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar artists for each artist, ranked by audience overlap."""
    return find_similar_artists(read_table(spark, data_dir, "listens"))


def artist_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scene that each artist belongs to."""
    return cluster_artist_scenes(read_table(spark, data_dir, "listens"))


def similar_tracks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song pairs with Jaccard similarity of at least 0.5. Pruning never drops a match."""
    return find_similar_songs(read_table(spark, data_dir, "listens"))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four artists, for playlists and line-ups."""
    return find_frequent_artist_sets(read_table(spark, data_dir, "listens"))
