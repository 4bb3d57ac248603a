"""Exact set-similarity join: find pairs of items (artists, songs) whose audiences overlap.

A self-join on listener is quadratic in the largest listener's item count, and one shared account
can cover most of the catalogue. Prefix filtering (Chaudhuri, Ganti and Kaushik, "A Primitive
Operator for Similarity Joins in Data Cleaning", 2006) avoids that without losing a pair: an item
that needs an overlap of r listeners can move its r - 1 most active ones to its suffix and still
find every match through its prefix. Suffix listeners are then looked up only for the candidate
pairs that can still reach the threshold.

With r or more such hot listeners that is not enough, so they always go in the suffix. Items with
exactly the same hot listeners form an equivalence class (the `kind` column), and the hot-listener
overlap of two items depends only on their classes. The same join is therefore run again on one
representative per class to generate the candidate pairs that share only hot listeners. The cost of
hot listeners thus scales with the number of classes, not the number of accounts or items.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from playtally.operators.ranking import top_per_group
from playtally.operators.skew import lookup
from playtally.session import get_shuffle_partitions
from playtally.sources.workspace import materialize

# Approximate tile size. Each listener's prefix-filtered items are tiled to spread work over tasks.
TILE_ITEMS = 256

# Listeners with more items are treated as hot keys. This affects only how they are counted.
GIANT_ITEMS = 1024

_NO_LOAD_CUTOFF = 2**62
_EPSILON = 1e-9
_ENTRY_COLUMNS = ["id", "size", "cut", "held"]


class _OverlapThresholds(NamedTuple):
    min_shared: int
    min_similarity: float

    def needed(self) -> Column:
        """Return the minimum overlap an item of a given `size` needs with any match."""
        size_bound = ceil(col("size") * self.min_similarity - _EPSILON)
        return greatest(lit(self.min_shared), size_bound)

    def met_by(self, overlap: Column) -> Column:
        return (overlap >= self.min_shared) & (
            _jaccard_similarity(overlap) >= self.min_similarity
        )


def find_overlapping_pairs(
    heard: DataFrame,
    item_cols: Sequence[str],
    min_shared: int = 1,
    min_similarity: float = 0.0,
    min_audience: int = 1,
    stand_ins: int | None = None,
) -> DataFrame:
    """Return one row per qualifying pair: structs `a` < `b`, `shared` count and `similarity`.

    `heard` has one row per `listener_id` and item, and is scanned several times. Similarity is the
    Jaccard index of the two audiences. If `stand_ins` is set, pairs may be pruned as long as every
    item keeps that many of its top matches (counting itself) and, given a `min_similarity`, the
    connected components are preserved.
    """
    thresholds = _OverlapThresholds(min_shared, min_similarity)
    items = materialize(
        heard.groupBy(*item_cols)
        .agg(count("*").alias("size"))
        .filter(col("size") >= max(min_audience, min_shared))
        .select(monotonically_increasing_id().alias("id"), "size", *item_cols),
        "items",
    )
    names = items.select("id", struct(*item_cols).alias("name"))
    members = _with_listener_loads(heard.join(items, list(item_cols)))
    is_hot = col("load") > GIANT_ITEMS
    with_cutoffs = _with_prefix_cutoffs(members, thresholds, always_held=is_hot)
    tile_pairs = _tile_pairs(with_cutoffs.filter("load < cut"))
    hot_members = with_cutoffs.filter(is_hot & (col("held") >= thresholds.needed()))
    if not hot_members.isEmpty():
        tile_pairs = tile_pairs.unionByName(
            _find_hot_listener_candidates(hot_members, names, thresholds, stand_ins)
        )
    return (
        _count_pair_overlaps(tile_pairs, with_cutoffs, members, thresholds)
        .join(names.toDF("id_a", "a"), "id_a")
        .join(names.toDF("id_b", "b"), "id_b")
        .select(
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            "shared",
            _jaccard_similarity(col("shared")).alias("similarity"),
        )
    )


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (col("size_a") + col("size_b") - overlap)


def _with_listener_loads(members: DataFrame) -> DataFrame:
    members = members.select("listener_id", "id", "size")
    loads = members.groupBy("listener_id").agg(count("*").alias("load"))
    return materialize(lookup(members, loads, ["listener_id"]), "members")


def _with_prefix_cutoffs(
    members: DataFrame, thresholds: _OverlapThresholds, always_held: Column
) -> DataFrame:
    """Add the listener load at which each item's suffix starts (`cut`) and the suffix size (`held`).

    The window runs over distinct loads rather than listeners to avoid sorting a large audience.
    """
    # Without a minimum similarity no candidate can be pruned, so deferring only pays off at high load.
    suffix_eligible = (
        members
        if thresholds.min_similarity
        else members.filter(col("load") > TILE_ITEMS)
    )
    load_window = Window.partitionBy("id").orderBy(desc("load"))
    cutoffs = (
        suffix_eligible.groupBy("id", "size", "load")
        .count()
        .withColumn("held", F.sum("count").over(load_window))
        .filter((col("held") < thresholds.needed()) | always_held)
        .groupBy("id")
        .agg(F.min("load").alias("cut"), F.max("held").alias("held"))
    )
    with_cutoffs = members.join(materialize(cutoffs, "cuts"), "id", "left")
    return with_cutoffs.fillna({"cut": _NO_LOAD_CUTOFF, "held": 0})


def _count_pair_overlaps(
    pieces: DataFrame,
    with_cutoffs: DataFrame,
    members: DataFrame,
    thresholds: _OverlapThresholds,
) -> DataFrame:
    """Return the qualifying item pairs in the given tile pairs, with exact `shared` counts."""
    max_overlap = least(col("met") + col("held"), "size_b")
    candidates = _meetings(pieces, thresholds.min_similarity).filter(
        thresholds.met_by(max_overlap)
    )
    pairs = _add_suffix_overlap(
        materialize(candidates, "pairs"), with_cutoffs.filter("load >= cut"), members
    )
    return pairs.filter(thresholds.met_by(col("shared")))


def _tile_pairs(prefixes: DataFrame) -> DataFrame:
    """Build bounded work units, each a `left` and a `right` tile of one listener's items.

    Nearly all listeners have a single tile. The others' tile pairs are distributed across tasks.
    """
    tile = pmod(xxhash64("id"), col("tiles")).alias("tile")
    tiles = (
        prefixes.withColumn("tiles", ceil(col("load") / TILE_ITEMS))
        .groupBy("listener_id", "tiles", tile)
        .agg(collect_list(struct(*_ENTRY_COLUMNS)).alias("items"))
        .select(
            "listener_id", "tile", explode(sequence(lit(0), col("tiles") - 1)), "items"
        )
    )
    join_keys = ["listener_id", "row", "column"]
    left = tiles.toDF(*join_keys, "left").repartition(
        get_shuffle_partitions(prefixes.sparkSession), *join_keys
    )
    right = tiles.toDF("listener_id", "column", "row", "right")
    return left.join(right, join_keys).select(
        "left", "right", lit(1).alias("listeners")
    )


def _find_hot_listener_candidates(
    hot_members: DataFrame,
    names: DataFrame,
    thresholds: _OverlapThresholds,
    stand_ins: int | None,
) -> DataFrame:
    """Build tile pairs for candidates that qualify through hot listeners alone.

    Their overlap is counted later by the suffix lookup. Items of the same class and size have the
    same such matches, so these are selected once per group. Within a class the smallest items are
    the best matches, and the smallest of all, the representative, qualifies whenever another does.
    Also linking the representatives therefore preserves connectivity.
    """
    listener_hashes = (
        bit_xor(xxhash64("listener_id", lit(salt))) for salt in ("low", "high")
    )
    classified = (
        hot_members.groupBy(*_ENTRY_COLUMNS)
        .agg(array(*listener_hashes).alias("kind"))
        .join(names, "id")
    )
    classified = materialize(
        classified.withColumn("entry", struct(*_ENTRY_COLUMNS)), "kinds"
    )
    smallest = top_per_group(classified, ["kind"], ["size", "name"], stand_ins or 1)
    smallest = materialize(smallest, "stand-ins")
    class_pairs = materialize(
        _match_representatives(
            smallest.filter("position = 1"), hot_members, thresholds
        ),
        "kindred",
    )

    group_keys = ["kind", "size_a"]
    left_items = classified.withColumnRenamed("size", "size_a")
    tile_counts = left_items.groupBy(*group_keys).agg(
        ceil(count("*") / TILE_ITEMS).alias("tiles")
    )
    right_items = (smallest if stand_ins else classified).select(
        "kind", "size", "name", "entry"
    )
    matches = (
        tile_counts.join(class_pairs.select("kind", "other_kind", "shared"), "kind")
        .join(right_items.toDF("other_kind", "size_b", "name", "other"), "other_kind")
        .filter(thresholds.met_by(col("shared")))
    )
    if stand_ins:
        order = [_jaccard_similarity(col("shared")).desc(), desc("shared"), "name"]
        matches = top_per_group(matches, group_keys, order, stand_ins)
    tiles = (
        lookup(left_items, tile_counts, group_keys)
        .groupBy(*group_keys, pmod(xxhash64("id"), col("tiles")).alias("tile"))
        .agg(collect_list("entry").alias("left"))
    )
    tile_ids = explode(sequence(lit(0), col("tiles") - 1))
    tile_pairs = tiles.join(
        matches.withColumn("tile", tile_ids), [*group_keys, "tile"]
    ).select("left", array("other").alias("right"))
    if stand_ins and thresholds.min_similarity:
        tile_pairs = tile_pairs.union(
            class_pairs.select(array("entry"), array("other"))
        )
    return tile_pairs.union(tile_pairs.select("right", "left")).withColumn(
        "listeners", lit(0)
    )


def _match_representatives(
    representatives: DataFrame, hot_members: DataFrame, thresholds: _OverlapThresholds
) -> DataFrame:
    """Return the representative pairs that qualify by their `shared` hot listeners.

    Includes both directions of each pair, as well as self-pairs.
    """
    members = _with_listener_loads(hot_members.join(representatives, "id", "left_semi"))
    with_cutoffs = _with_prefix_cutoffs(members, thresholds, always_held=lit(False))
    pairs = _count_pair_overlaps(
        _tile_pairs(with_cutoffs.filter("load < cut")),
        with_cutoffs,
        members,
        thresholds,
    )
    entries = representatives.select("id", "kind", "entry")
    return (
        pairs.selectExpr("stack(2, id_a, id_b, id_b, id_a) AS (id, other_id)", "shared")
        .union(representatives.select("id", "id", "held"))
        .join(entries, "id")
        .join(entries.toDF("other_id", "other_kind", "other"), "other_id")
    )


def _meetings(pieces: DataFrame, min_similarity: float) -> DataFrame:
    """Count prefix co-occurrences (`met`) of similarly sized items. Item a has the lower cutoff."""
    return (
        pieces.select("*", inline("left").alias("id_a", "size_a", "cut_a", "held"))
        .select("*", inline("right").alias("id_b", "size_b", "cut_b", "held_b"))
        .filter("cut_a < cut_b OR (cut_a = cut_b AND id_a < id_b)")
        .filter(_jaccard_similarity(least("size_a", "size_b")) >= min_similarity)
        .groupBy("id_a", "id_b", "size_a", "size_b", "held")
        .agg(F.sum("listeners").alias("met"))
    )


def _add_suffix_overlap(
    candidates: DataFrame, suffixes: DataFrame, members: DataFrame
) -> DataFrame:
    """Complete the overlap counts by adding item a's suffix listeners who also heard item b."""
    suffix_matches = (
        candidates.filter("held > 0")
        .join(suffixes.select(col("id").alias("id_a"), "listener_id"), "id_a")
        .join(
            members.select(col("id").alias("id_b"), "listener_id"),
            ["id_b", "listener_id"],
        )
        .withColumn("met", lit(1))
    )
    return (
        candidates.unionByName(suffix_matches.drop("listener_id"))
        .groupBy("id_a", "id_b", "size_a", "size_b")
        .agg(F.sum("met").alias("shared"))
    )
