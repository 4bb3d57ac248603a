"""Graph algorithms on edge (`source`, `target`) and node (`node`) DataFrames.

Neighbourhoods are aggregated or joined but never collected, so high-degree nodes cost no more per
task than other nodes. Each pass is materialized in the shared workspace to truncate lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from playtally.functions.columns import zero_if_null
from playtally.operators.skew import lookup
from playtally.session import compute_block_count
from playtally.sinks.tables import AppendTable
from playtally.sources.workspace import new_scratch_path, materialize

WALK_STEPS_PER_PASS = 8

# (min, max) edges per task. The edges of high-degree nodes are salted into parts.
EDGES_PER_BLOCK = (10_000, 4_000_000)
EDGES_PER_PART = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with the minimum node in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so long chains take a logarithmic number of passes.
    """
    endpoints = [
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    ]
    links = edges.select(*endpoints).filter("high != low")
    while True:
        links = materialize(_small_star(_large_star(links)), "links")
        if _is_star_forest(links):
            break
    leaves = links.select(col("high").alias("node"), col("low").alias("component"))
    return leaves.union(links.select("low", "low").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min(edges["low"]).alias("least")
    )
    new_low = coalesce("least", "low").alias("low")
    return lookup(edges, min_neighbours, ["low"], "left").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    siblings = (
        lookup(edges, min_neighbours, ["high"])
        .filter("low != least")
        .select("low", "least")
    )
    return min_neighbours.union(siblings).toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), count_if(col("end") == "high").alias("lesser")
    )
    return degrees.filter("lesser > 0 AND degree > 1").isEmpty()


def breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each reachable `node`, its `hops` from `start_nodes` and its smallest BFS `parent`."""
    spark = edges.sparkSession
    node_type = start_nodes.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, hops int, parent {node_type}"
    visited = AppendTable(spark, new_scratch_path(spark, "hops"), schema)
    edges = materialize(edges.select("source", "target"), "edges")
    level = start_nodes.select("node", lit(None).alias("parent"))
    hops = 0
    while True:
        frontier = visited.append(f"hop-{hops}", level.withColumn("hops", lit(hops)))
        if frontier.isEmpty():
            return visited.read()
        hops += 1
        level = (
            edges.join(frontier.select(col("node").alias("source")), "source")
            .groupBy(col("target").alias("node"))
            .agg(F.min("source").alias("parent"))
            .join(visited.read(), "node", "left_anti")
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges with a `weight`. Scores sum to 1.

    Dangling nodes teleport uniformly, like any other random jump. The teleport term only scales
    the solution, so it is held fixed for several iterations, which then run as one Spark job.
    Passes stop once no score's relative change in an iteration exceeds `tolerance`.

    Edges are mapped to numeric node ids, partitioned once and cached. Each iteration shuffles only
    the scores and one partial sum per target from each edge partition.
    """
    outgoing_stats = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing"),
        ceil(count("*") / EDGES_PER_PART).alias("parts"),
    )
    nodes = nodes.join(outgoing_stats, "node", "left").fillna(0, ["outgoing", "parts"])
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()), "nodes")
    moves = materialize(_build_transitions(nodes, edges), "moves")
    blocks = compute_block_count(edges.sparkSession, moves.count(), *EDGES_PER_BLOCK)
    moves = moves.repartition(blocks, "source", "part").persist()

    # A node's inflow and outflow are usually similar, so outgoing weight is a good initial score.
    scores = nodes.withColumns({"score": col("outgoing") + 1.0, "before": lit(0.0)})
    score = col("score")
    try:
        # Populate the cache: Spark only uses a cached table's partitioning once it is materialized.
        moves.count()
        while True:
            num_nodes, total_score, dangling_score, max_change = scores.agg(
                count("*"),
                F.sum(score),
                zero_if_null(F.sum(when(col("parts") == 0, score))),
                F.max(F.abs(score - col("before")) / score),
            ).first()
            if num_nodes == 0 or max_change <= tolerance:
                normalized = scores.select(
                    "id", (score / lit(total_score)).alias("score")
                )
                return nodes.select("id", "node").join(normalized, "id").drop("id")
            jump = ((1 - damping) * total_score + damping * dangling_score) / num_nodes
            for _ in range(WALK_STEPS_PER_PASS):
                scores = _walk(scores, moves, blocks, damping, jump)
            scores = materialize(scores, "scores")
    finally:
        moves.unpersist()


def _build_transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map edges to node ids and add their transition probability (`chance`) and salt (`part`)."""
    transitions = (
        edges.select("source", "target", "weight")
        .join(
            nodes.selectExpr("node AS source", "id AS source_id", "outgoing", "parts"),
            "source",
        )
        .join(nodes.selectExpr("node AS target", "id AS target_id"), "target")
        .selectExpr(
            "source_id AS source",
            "pmod(xxhash64(target_id), parts) AS part",
            "target_id AS target",
            "weight / outgoing AS chance",
        )
    )
    # Self-loops with a null `chance` retain every node and carry its state between iterations.
    self_loops = nodes.selectExpr("id AS source", "0L AS part", "id AS target")
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _walk(
    scores: DataFrame, moves: DataFrame, blocks: int, damping: float, jump: float
) -> DataFrame:
    salt = explode(sequence(lit(0), greatest(col("parts") - 1, lit(0)))).alias("part")
    salted_scores = scores.select(col("id").alias("source"), salt, "parts", "score")
    salted_scores = salted_scores.repartition(blocks, "source", "part").hint(
        "shuffle_hash"
    )
    contributions = moves.join(salted_scores, ["source", "part"])
    is_self_loop = col("chance").isNull()
    return contributions.groupBy(col("target").alias("id")).agg(
        F.max(when(is_self_loop, col("parts"))).alias("parts"),
        (jump + damping * zero_if_null(F.sum(col("score") * col("chance")))).alias(
            "score"
        ),
        F.max(when(is_self_loop, col("score"))).alias("before"),
    )
