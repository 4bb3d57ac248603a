"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. Candidates are pairs with enough matches in their
adaptive prefixes (see `prefixes`), and every candidate is verified against the full sets.

A cluster of near duplicates has quadratically many edges, but only a few are needed to connect it.
Clustering therefore first compares each document only with the centre of each of its posting lists,
the document with the fewest rarer tokens. The full search then skips already connected pairs.
"""

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playtally.functions.columns import ColumnLike
from playtally.llm.batches import map_texts
from playtally.llm.prefixes import (
    MAX_MATCHES,
    Similarity,
    overlap_upper_bound,
    build_prefix_postings,
    signatures,
    count_skipped_tokens,
)
from playtally.llm.selection import filter_by_ids, exclude_ids
from playtally.llm.shingles import shingle_sets
from playtally.operators.graphs import connected_components
from playtally.operators.skew import lookup
from playtally.sinks.parquet import save_table
from playtally.sources.workspace import new_scratch_path, materialize, scratch_space

# Longer posting lists are split into tiles of about this size and searched by separate tasks.
TILE_POSTINGS = 512

# A document's posting lists may have different centres, so fewer matches are required per centre.
CENTRAL_MIN_MATCHES = 2

# While any posting would probe more than SMALL_TILE_COUNT tiles, try random centres before the full
# search. Stop once MAX_UNPRODUCTIVE_ATTEMPTS attempts have failed to halve the number of those.
SMALL_TILE_COUNT = 3
MAX_UNPRODUCTIVE_ATTEMPTS = 2


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `n_shingles` and `component_id` for each row (`doc_id`, `text`).

    Documents are connected if their similarity is at least `threshold`, and `component_id` is the
    smallest id in the connected component. Text that is null or has no words has no shingles and
    matches nothing. Rows with a null id are excluded from matching and have no component. Each id
    must identify one text. Duplicate rows are preserved, and empty input returns an empty result.
    """
    similarity = Similarity.of(shingle_words, threshold)
    spark = docs.sparkSession
    output_path = new_scratch_path(spark, "groups")
    # The intermediate tables are as large as the corpus, so delete them once clustering finishes.
    with scratch_space(spark):
        return save_table(_cluster_documents(docs, similarity), output_path)


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and a mapping from documents to sets.

    Each pair appears once as (`source`, `target`, `similarity`). A set is identified by its smallest
    id, which the mapping gives as the `original` of each `doc_id`. Input is handled as in
    `cluster_near_duplicates`, but unlike that function, the cost grows with the number of pairs.
    """
    similarity = Similarity.of(shingle_words, threshold)
    members, postings = _build_inverted_index(docs, similarity)
    candidates = _find_cross_group_candidates(
        _tile_multi_group_postings(postings, col("doc_id"), similarity), similarity
    )
    return _verified(candidates, docs, similarity), members.select("doc_id", "original")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one full row per cluster from `cluster_near_duplicates`, choosing the smallest id."""
    return _select_representatives(
        docs, cluster_near_duplicates(docs, **options), "component_id", ["doc_id"]
    )


def _cluster_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    members, postings = _build_inverted_index(docs, similarity)
    initial_edges = _verified(
        _central_candidates(postings, similarity, "position"), docs, similarity
    )
    components = connected_components(initial_edges)

    def merge_components(candidates: DataFrame) -> DataFrame:
        edges = _verified(candidates, docs, similarity).select("source", "target")
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )

    prev_skewed_count = math.inf
    attempts_left = MAX_UNPRODUCTIVE_ATTEMPTS
    for seed in itertools.count():
        grouped = postings.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        tiled = _tile_multi_group_postings(
            grouped, coalesce("component", "doc_id"), similarity
        )
        skewed_count = tiled.filter(col("probed_tiles") > SMALL_TILE_COUNT).count()
        attempts_left -= skewed_count > prev_skewed_count / 2
        if not skewed_count or not attempts_left:
            break
        prev_skewed_count = skewed_count
        random_order = xxhash64("doc_id", lit(seed))
        components = merge_components(
            _central_candidates(tiled, similarity, random_order)
        )
    components = merge_components(_find_cross_group_candidates(tiled, similarity))
    return members.join(
        components.withColumnRenamed("node", "original"), "original", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "original").alias("component_id"),
    )


def _build_inverted_index(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return (`doc_id`, `size`, `original`) for every row, and the postings of the originals.

    `original` is the representative id among documents with an identical shingle set.
    """
    doc_signatures = materialize(signatures(docs, similarity), "signatures")
    is_eligible = (col("size") > 0) & col("doc_id").isNotNull()
    min_ids = doc_signatures.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    original = (
        when(is_eligible, col("first")).otherwise(col("doc_id")).alias("original")
    )
    members = lookup(doc_signatures, min_ids, ["fingerprint"]).select(
        "doc_id", "size", original
    )
    members = materialize(members, "members")
    originals = _select_representatives(
        doc_signatures.filter(is_eligible), members, "original", ["fingerprint"]
    )
    return members, materialize(
        build_prefix_postings(originals, similarity), "postings"
    )


def _select_representatives(
    rows: DataFrame, members: DataFrame, representative_col: str, key: Sequence[str]
) -> DataFrame:
    """Keep each group's representative, deduplicated by `key`. Only duplicates need a shuffle."""
    is_representative = bool_or(col("doc_id") == col(representative_col)).alias("leads")
    id_stats = members.groupBy("doc_id").agg(
        is_representative, count("*").alias("rows")
    )
    flagged_ids = materialize(id_stats.filter("NOT leads OR rows > 1"), "followers")
    unique_rows = exclude_ids(rows, flagged_ids)
    duplicate_ids = flagged_ids.filter("leads")
    if duplicate_ids.isEmpty():
        return unique_rows
    return unique_rows.union(
        filter_by_ids(rows, duplicate_ids).dropDuplicates(list(key))
    )


def _posting_struct() -> Column:
    return struct("position", "doc_id", "size", "lone", "matches")


def _central_candidates(
    postings: DataFrame, similarity: Similarity, by: ColumnLike
) -> DataFrame:
    """Find likely pairs by comparing each posting only with its list's centre (lowest `by`)."""
    centre = F.min(struct(by, _posting_struct().alias("posting")))["posting"]
    centres = postings.groupBy("token").agg(centre.alias("found"))
    posting_pairs = lookup(
        postings.select("token", _posting_struct().alias("probe")), centres, ["token"]
    )
    non_self_pairs = posting_pairs.filter("probe.doc_id != found.doc_id")
    return _filter_by_prefix_matches(non_self_pairs, similarity, CENTRAL_MIN_MATCHES)


def _tile_multi_group_postings(
    postings: DataFrame, group: Column, similarity: Similarity
) -> DataFrame:
    """Return the postings of multi-group lists with their `tile` and `probed_tiles` count.

    A list's largest group is assigned non-negative tiles and all other groups negative tiles. The
    largest group probes only negative tiles, so the join never generates pairs within that group.
    A posting too late in its prefix to match any larger set gets a null `tile`.
    """
    postings = postings.withColumn("group", group)
    size = col("size")
    max_overlap = overlap_upper_bound(_posting_struct(), col("matches"))
    is_indexable = similarity.reached(max_overlap, size, size)
    group_stats = postings.groupBy("token", "group").agg(
        count_if(is_indexable).alias("entries"),
        F.min(when(is_indexable, size)).alias("smallest"),
    )
    largest = F.max(struct("entries", "group"))
    list_stats = group_stats.groupBy("token").agg(
        count("*").alias("groups"),
        F.min("smallest").alias("smallest"),
        largest["group"].alias("main_group"),
        ceil(largest["entries"] / TILE_POSTINGS).alias("main_tiles"),
        ceil((F.sum("entries") - largest["entries"]) / TILE_POSTINGS).alias(
            "other_tiles"
        ),
    )
    in_main = col("group") == col("main_group")
    salt = xxhash64("doc_id")
    tile = when(in_main, pmod(salt, "main_tiles")).otherwise(
        -1 - pmod(salt, "other_tiles")
    )
    probed_tiles = col("other_tiles") + when(in_main, 0).otherwise(col("main_tiles"))
    can_probe = similarity.reached(max_overlap, size, col("smallest"))
    tiled = (
        lookup(postings, list_stats.filter("groups > 1 AND main_tiles > 0"), ["token"])
        # Tokens unique to a document's own group cannot contribute to cross-group overlap.
        .withColumn("lone", count_skipped_tokens())
        .withColumn("tile", when(is_indexable, tile))
        .withColumn("probed_tiles", when(can_probe, probed_tiles))
    )
    return materialize(
        tiled.filter("tile IS NOT NULL OR probed_tiles > 0"), "mixed-lists"
    )


def _find_cross_group_candidates(tiled: DataFrame, similarity: Similarity) -> DataFrame:
    """Find all candidate pairs across groups, using the larger set as the probe side."""
    indexed = tiled.filter("tile IS NOT NULL").select(
        "token",
        "tile",
        col("group").alias("found_group"),
        _posting_struct().alias("found"),
    )
    first_tile = -col("other_tiles")
    tile = explode(sequence(first_tile, first_tile + col("probed_tiles") - 1)).alias(
        "tile"
    )
    probe_postings = tiled.filter("probed_tiles > 0")
    probes = probe_postings.select(
        "token", tile, "group", _posting_struct().alias("probe")
    )
    posting_pairs = probes.join(indexed, ["token", "tile"]).filter(
        "group != found_group AND (probe.size, probe.doc_id) > (found.size, found.doc_id)"
    )
    return _filter_by_prefix_matches(posting_pairs, similarity)


def _filter_by_prefix_matches(
    posting_pairs: DataFrame, similarity: Similarity, max_matches: int = MAX_MATCHES
) -> DataFrame:
    """Keep pairs whose postings (`probe`, `found`) pass the positional and match count filters."""
    probe, found = col("probe"), col("found")
    required = least(probe["matches"], found["matches"], lit(max_matches))
    max_overlap = least(
        overlap_upper_bound(probe, required), overlap_upper_bound(found, required)
    )
    ids = probe["doc_id"], found["doc_id"]
    return (
        posting_pairs.filter(
            similarity.reached(max_overlap, probe["size"], found["size"])
        )
        .groupBy(greatest(*ids).alias("source"), least(*ids).alias("target"))
        .agg((count("*") >= F.min(required)).alias("enough"))
        .filter("enough")
    )


def _verified(
    candidates: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep candidates that meet the threshold. Only their documents are reshingled and shuffled."""

    def shingle(texts: pa.Array) -> list:
        return [
            [
                hashes.view(np.int64)
                for hashes in shingle_sets(texts, similarity.shingle_words)
            ]
        ]

    candidates = materialize(candidates.select("source", "target"), "candidates")
    if candidates.isEmpty():
        return candidates.withColumn("similarity", lit(0.0))
    candidate_ids = candidates.select(
        explode(array("source", "target")).alias("doc_id")
    )
    candidate_docs = filter_by_ids(
        docs.select("doc_id", "text"), candidate_ids
    ).distinct()
    sets = materialize(
        map_texts(candidate_docs, shingle, "shingles array<bigint>"), "sets"
    )
    pairs = candidates.join(sets.toDF("source", "own"), "source")
    pairs = pairs.join(sets.toDF("target", "other"), "target")
    sizes = [F.size(array_intersect("own", "other")), F.size("own"), F.size("other")]
    # The generator prevents Spark from recomputing the intersection in the join condition.
    size_cols = inline(array(struct(*(size.cast("long") for size in sizes))))
    pair_sizes = pairs.select(
        "source", "target", size_cols.alias("shared", "own", "other")
    )
    overlap, source_size, target_size = map(col, ("shared", "own", "other"))
    edges = pair_sizes.filter(
        similarity.reached(overlap, source_size, target_size)
    ).select(
        "source",
        "target",
        (overlap / (source_size + target_size - overlap)).alias("similarity"),
    )
    return materialize(edges, "similar-pairs")
