"""Artist recommendations from an item-based neighbourhood model.

Two artists are neighbours if listeners play them consecutively. This signal needs one row per
listen, whereas matrix factorization has to score every listener against every artist. The model is
stored as two tables, so neither training nor scoring loads the catalogue onto a single machine.

No learned link is dropped. Popular artists link to most others, so scoring uses only each artist's
strongest links and computes an upper bound on the contribution of the rest. A listener's list is
accepted once the bound proves it exact; the remaining listeners are rescored with more links.

Candidates far outnumber a listener's played artists, so they are never shuffled. Each block of
listeners receives the links of its artists once, and each task outputs only shortlists.
"""

from datetime import datetime
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from playtally.defaults import RECOMMENDER_CUTOFF
from playtally.functions.columns import zero_if_null
from playtally.functions.times import instant
from playtally.models.quality import report_quality
from playtally.operators.ranking import (
    best_first,
    top_per_group,
    with_global_row_number,
)
from playtally.operators.sequences import with_running_aggregate
from playtally.plans.flows import artist_moves, timed_listens
from playtally.session import compute_block_count, run_concurrently
from playtally.sinks.parquet import save_table
from playtally.sources import files
from playtally.sources.tables import read_parquet, read_source, table_path
from playtally.sources.workspace import new_scratch_path, materialize

LIST_SIZE = 10

# Performance tuning only: these affect the work per scoring pass, not the recommendations.
FIRST_DEPTH = 96
DEPTH_GROWTH = 32
SHORTLIST_FACTOR = 3

# Per-task limits: (min, max) listener-artist interactions, and max links.
INTERACTIONS_PER_BLOCK = (5_000, 1_000_000)
LINKS_PER_BLOCK = 12_000_000
# Listeners who need more links than this are treated as skewed keys and scored across tasks.
GIANT_LINKS = 2_000_000

# Pseudo-count of listeners added to each artist's total weight to damp one-off transitions.
SHRINKAGE = 20
# Exponent that discounts an artist's overall popularity, from 0 (no discount) to 1 (full).
POPULARITY_DISCOUNT = 0.3

_RANKS_PER_ROW = 1024
_EPSILON = 1e-9
_SHORTLIST_COLUMNS = {
    "listener_id": "bigint",
    "rank": "bigint",
    "pull": "double",
    "margin": "double",
    "position": "int",
    "contends": "boolean",
}
_SHORTLIST_SCHEMA = ", ".join(map(" ".join, _SHORTLIST_COLUMNS.items()))
_MODEL_SCHEMAS = {
    "neighbours": "artist string, rank bigint, affinity double, place bigint",
    "popularity": "artist string, listeners bigint, rank bigint",
}


class TasteModel(NamedTuple):
    """Artist neighbour and popularity tables. Neighbours are identified by popularity `rank`."""

    neighbours: DataFrame
    popularity: DataFrame

    def save(self, path: str) -> None:
        """Write both tables under `path`."""
        for name, table in self._asdict().items():
            save_table(table, files.join(path, name))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TasteModel":
        """Load a saved model for use with `recommend`."""
        tables = {
            name: read_parquet(spark, files.join(path, name), schema)
            for name, schema in _MODEL_SCHEMAS.items()
        }
        return cls(**tables)


def tastes(listens: DataFrame) -> DataFrame:
    """Count listens per listener and artist."""
    return timed_listens(listens, "artist").groupBy("listener_id", "artist").count()


def train(listens: DataFrame) -> TasteModel:
    """Rank each artist's neighbours by affinity, and all artists by listener count."""
    listener_counts = (
        tastes(listens).groupBy("artist").agg(count("*").alias("listeners"))
    )
    ranked = with_global_row_number(listener_counts, best_first("listeners", "artist"))
    popularity = ranked.withColumnRenamed("position", "rank")

    pair_keys = least("source", "target"), greatest("source", "target")
    pairs = (
        artist_moves(listens, within=None)
        .groupBy(*pair_keys)
        .agg(count_distinct("listener_id"))
    )
    pairs = materialize(pairs.toDF("artist", "neighbour", "weight"), "pairs")
    links = pairs.union(pairs.select("neighbour", "artist", "weight"))
    total_weights = links.groupBy("artist").agg(F.sum("weight") + SHRINKAGE)
    total_weights = materialize(
        total_weights.join(popularity.drop("listeners"), "artist"), "evidence"
    )
    affinity = col("weight") / col("own") / F.pow("theirs", POPULARITY_DISCOUNT)
    scored = (
        links.join(total_weights.drop("rank").toDF("artist", "own"), "artist")
        .join(total_weights.toDF("neighbour", "theirs", "rank"), "neighbour")
        .select("artist", "rank", affinity.alias("affinity"))
    )
    neighbours = with_running_aggregate(
        scored, ["artist"], best_first("affinity", "rank"), {"place": lit(1)}
    )
    return TasteModel(neighbours, popularity)


def recommend(model: TasteModel, heard: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """Return the top `size` unheard artists for each listener in `heard`, the output of `tastes`.

    Lists are padded with popular artists, which get negative scores, so a list is short only if
    the listener has heard nearly every artist.
    """
    artist_ids = model.popularity.select("artist", col("rank").alias("source"))
    links = materialize(
        model.neighbours.join(artist_ids, "artist").drop("artist"), "links"
    )
    interactions = materialize(heard.join(artist_ids, "artist").drop("artist"), "liked")
    pending = interactions
    depth = FIRST_DEPTH
    results = []
    while True:
        top_artists, unresolved = _recommend_by_neighbours(links, pending, depth, size)
        results.append(top_artists.join(unresolved, "listener_id", "left_anti"))
        if unresolved.isEmpty():
            break
        pending = interactions.join(unresolved, "listener_id")
        depth = depth * DEPTH_GROWTH
    neighbour_recs = reduce(DataFrame.union, results)
    needs_fallback = heard.join(
        neighbour_recs.where(col("position") == size), "listener_id", "left_anti"
    )
    candidates = neighbour_recs.drop("position").unionByName(
        _recommend_by_popularity(model, needs_fallback, size)
    )
    deduplicated = candidates.groupBy("listener_id", "rank").agg(
        F.max("score").alias("score")
    )
    return _top_with_artist_names(model, deduplicated, size)


def _recommend_by_neighbours(
    links: DataFrame, heard: DataFrame, depth: int, size: int
) -> tuple[DataFrame, DataFrame]:
    """Recommend from each artist's top `depth` links.

    Returns the exactly scored recommendations and the listeners whose lists may be incomplete.

    An artist's `rest` is an upper bound on the affinity of its remaining links. A candidate's score
    is therefore at most the weighted sum of `rest` over the listener's artists, plus the `margin`
    by which its known links exceed those bounds. In both inputs, `source` identifies an artist by
    popularity rank.
    """
    keys = ["listener_id", "rank"]
    weight = sqrt("count")
    link_position = col("place")
    length = SHORTLIST_FACTOR * size
    tail_bounds = links.where(link_position == depth + 1).selectExpr(
        "source", "affinity AS rest"
    )
    shortlists = _build_shortlists(
        links.where(link_position <= depth), tail_bounds, heard, size, length
    )
    shortlists = materialize(shortlists, "shortlists")

    hub_interactions = heard.join(tail_bounds, "source")
    candidates = shortlists.where("contends")
    tail_links = candidates.select(*keys).join(hub_interactions, "listener_id")
    tail_links = tail_links.join(links.where(link_position > depth), ["source", "rank"])
    partial_scores = candidates.select(*keys, "pull").union(
        tail_links.select(*keys, weight * col("affinity"))
    )
    scores = partial_scores.groupBy(*keys).agg(F.sum("pull").alias("score"))
    top_artists = materialize(
        top_per_group(scores, ["listener_id"], _score_order(), size), "best"
    )

    bound_terms = (
        hub_interactions.select("listener_id", (weight * col("rest")).alias("doubt"))
        .union(
            shortlists.where(col("position") == length).select("listener_id", "margin")
        )
        .union(
            top_artists.where(col("position") == size).select(
                "listener_id", -col("score")
            )
        )
    )
    unresolved = (
        bound_terms.groupBy("listener_id")
        .agg(F.sum("doubt").alias("doubt"))
        .where("doubt > 0")
    )
    return top_artists, materialize(unresolved.select("listener_id"), "unproven")


def _build_shortlists(
    heads: DataFrame, tail_bounds: DataFrame, heard: DataFrame, size: int, length: int
) -> DataFrame:
    """Return each listener's top `length` unheard artists by `margin`.

    `pull` is the partial score from the known links. `contends` is false if the candidate's upper
    bound already excludes it from the top `size`.
    """
    adjacency = (
        heads.where(col("place") <= GIANT_LINKS + 1)
        .groupBy("source")
        .agg(
            collect_list("rank").alias("ranks"),
            collect_list("affinity").alias("affinities"),
            count("*").alias("links"),
        )
    )
    adjacency = materialize(
        adjacency.join(tail_bounds, "source", "left").fillna(0, "rest"), "heads"
    )
    link_counts = adjacency.select("source", "links")
    listener_loads = (
        heard.join(link_counts, "source")
        .groupBy("listener_id")
        .agg(F.sum("links").alias("links"))
    )
    skewed_ids = materialize(
        listener_loads.where(col("links") > GIANT_LINKS).select("listener_id"), "giants"
    )
    non_skewed = _assign_blocks(
        heard.join(skewed_ids, "listener_id", "left_anti"), link_counts
    )
    block_links = (
        non_skewed.select("block", "source").distinct().join(adjacency, "source")
    )
    block_links = block_links.withColumnsRenamed(
        {"block": "for_block", "source": "of_source"}
    )

    def score_block(interactions: pa.Table, links: pa.Table) -> pa.Table:
        return _block_shortlists(interactions, links, size, length)

    shortlists = (
        non_skewed.groupBy("block")
        .cogroup(block_links.groupBy("for_block"))
        .applyInArrow(score_block, _SHORTLIST_SCHEMA)
    )
    if skewed_ids.isEmpty():
        return shortlists
    heads = heads.join(tail_bounds, "source", "left")
    skewed = heard.join(skewed_ids, "listener_id")
    return shortlists.unionByName(_build_skewed_shortlists(heads, skewed, length))


def _assign_blocks(heard: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Hash each listener to a `block` so that no block needs more than `LINKS_PER_BLOCK` links."""
    num_blocks = compute_block_count(
        heard.sparkSession, heard.count(), *INTERACTIONS_PER_BLOCK
    )
    fits_one_block = (
        link_counts.agg(zero_if_null(F.sum("links"))).first()[0] <= LINKS_PER_BLOCK
    )
    while True:
        assigned = heard.withColumn(
            "block", pmod(xxhash64("listener_id"), lit(num_blocks))
        )
        block_artists = (
            assigned.select("block", "source").distinct().join(link_counts, "source")
        )
        block_loads = block_artists.groupBy("block").agg(F.sum("links").alias("links"))
        if (
            fits_one_block
            or block_loads.where(col("links") > LINKS_PER_BLOCK).isEmpty()
        ):
            return assigned
        num_blocks *= 2


def _block_shortlists(
    heard: pa.Table, heads: pa.Table, size: int, length: int
) -> pa.Table:
    heard = heard.sort_by([("listener_id", "ascending"), ("source", "ascending")])
    listeners, offsets = np.unique(heard["listener_id"].to_numpy(), return_index=True)
    sources = heard["source"].to_numpy()
    weights = np.sqrt(heard["count"].to_numpy())
    head_rows = (
        pc.index_in(heard["source"], heads["of_source"]).fill_null(-1).to_numpy()
    )
    ranks, affinities, link_counts, tail_bounds = (
        heads[name].to_numpy() for name in ("ranks", "affinities", "links", "rest")
    )
    shortlists = []
    for listener, listener_rows in zip(
        listeners, np.split(np.arange(len(heard)), offsets[1:])
    ):
        matched_rows = listener_rows[head_rows[listener_rows] >= 0]
        if not len(matched_rows):
            continue
        head_idx = head_rows[matched_rows]
        weight, tail_bound = np.repeat(
            weights[matched_rows], link_counts[head_idx]
        ), np.repeat(tail_bounds[head_idx], link_counts[head_idx])
        affinity = np.concatenate(affinities[head_idx])
        codes, candidates = pd.factorize(np.concatenate(ranks[head_idx]))
        partial_score, margin = (
            np.bincount(codes, weight * term)
            for term in (affinity, affinity - tail_bound)
        )
        top_idx = np.flatnonzero(
            ~np.isin(candidates, sources[listener_rows], kind="sort")
        )
        top_idx = top_idx[margin[top_idx] >= _nth_largest(margin[top_idx], length)]
        top_idx = top_idx[np.lexsort((candidates[top_idx], -margin[top_idx]))[:length]]
        upper_bound = margin[top_idx] + weights[matched_rows] @ tail_bounds[head_idx]
        is_viable = upper_bound * (1 + _EPSILON) >= _nth_largest(
            partial_score[top_idx], size
        )
        listener_ids = np.full(len(top_idx), listener, dtype=np.int64)
        positions = np.arange(1, len(top_idx) + 1, dtype=np.int32)
        shortlists.append(
            (
                listener_ids,
                candidates[top_idx],
                partial_score[top_idx],
                margin[top_idx],
                positions,
                is_viable,
            )
        )
    return pa.table(
        dict(zip(_SHORTLIST_COLUMNS, map(np.concatenate, zip(*shortlists))))
    )


def _nth_largest(values: np.ndarray, n: int) -> float:
    return np.partition(values, -n)[-n] if len(values) >= n else -np.inf


def _build_skewed_shortlists(
    heads: DataFrame, heard: DataFrame, length: int
) -> DataFrame:
    """Build shortlists with a join, so no single task needs all of a skewed listener's links."""
    keys = ["listener_id", "rank"]
    weight = sqrt("count")
    affinity = col("affinity")
    partial_score = weight * affinity
    margin = weight * (affinity - zero_if_null("rest"))
    contributions = heard.join(heads, "source").select(
        *keys, partial_score.alias("pull"), margin.alias("margin")
    )
    unheard = (
        contributions.unionByName(
            heard.withColumnRenamed("source", "rank"), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("pull", "margin", "count")))
        .where(col("count").isNull())
    )
    shortlists = top_per_group(
        unheard, ["listener_id"], best_first("margin", "rank"), length
    )
    return shortlists.drop("count").withColumn("contends", lit(True))


def _recommend_by_popularity(
    model: TasteModel, heard: DataFrame, size: int
) -> DataFrame:
    """Generate enough candidates by popularity rank to give each listener `size` unheard artists."""
    depths = heard.groupBy("listener_id").agg((count("*") + size).alias("depth"))
    chunk_start = explode(sequence(lit(1), "depth", lit(_RANKS_PER_ROW)))
    chunks = depths.withColumn("first", chunk_start).repartition("listener_id", "first")
    ranks = sequence("first", least(col("first") + _RANKS_PER_ROW - 1, "depth"))
    return (
        chunks.select("listener_id", explode(ranks).alias("rank"))
        .join(
            heard.join(model.popularity, "artist"), ["listener_id", "rank"], "left_anti"
        )
        .withColumn("score", -col("rank").cast("double"))
    )


def _top_with_artist_names(
    model: TasteModel, candidates: DataFrame, size: int
) -> DataFrame:
    top_artists = top_per_group(candidates, ["listener_id"], _score_order(), size)
    return top_artists.join(model.popularity, "rank").select(
        "listener_id", "position", "artist", "score"
    )


def _score_order() -> list[Column]:
    return best_first("score", "rank")


def hits(recommendations: DataFrame, holdout: DataFrame) -> int:
    """Count the recommended listener-artist pairs that appear in the holdout listens."""
    return recommendations.join(
        tastes(holdout), ["listener_id", "artist"], "left_semi"
    ).count()


def run_recommender(
    spark: SparkSession, source: str, output: str, cutoff: datetime
) -> DataFrame:
    """Train on listens before `cutoff`, save the model and recommend with the saved model.

    Reports hits on the holdout listens for both the model and a popularity baseline.
    """
    listens = read_source(spark, source, "listens")
    is_training = col("listened_at") < instant(cutoff)
    training = listens.where(is_training)
    holdout = listens.where(~is_training)
    train(training).save(files.join(output, "model"))
    model = TasteModel.load(spark, files.join(output, "model"))

    heard = materialize(tastes(training), "tastes")
    recommendations = save_table(
        recommend(model, heard), files.join(output, "recommendations")
    )
    baseline = _top_with_artist_names(
        model, _recommend_by_popularity(model, heard, LIST_SIZE), LIST_SIZE
    )
    model_hits, baseline_hits = run_concurrently(
        spark, lambda df: hits(df, holdout), [recommendations, baseline]
    )
    report_quality(spark, output, {"hits": model_hits, "baseline_hits": baseline_hits})
    return recommendations


def apply_recommender(spark: SparkSession, model: str, source: str) -> DataFrame:
    """Recommend artists to the listeners in `source` using a saved model, without retraining."""
    return recommend(
        TasteModel.load(spark, model), tastes(read_source(spark, source, "listens"))
    )


def artist_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECOMMENDER_CUTOFF
) -> DataFrame:
    """Recommend ten unheard artists to each listener."""
    source = table_path(data_dir, "listens")
    return run_recommender(
        spark, source, new_scratch_path(spark, "recommender"), cutoff
    )
