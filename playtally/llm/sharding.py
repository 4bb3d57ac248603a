"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets a draw from a hash of the row key and the child's name, scaled by
its weight, and the lowest is selected (Weil et al., "CRUSH", 2006, with exponential draws).
Selection probability is proportional to weight, and each draw is independent of its siblings. When
weights change, rows only enter or leave the changed subtrees and never move between two unchanged
siblings.

An idle shard stays in the tree, and rows that map to it are retried. Activating a shard only moves
rows into it, and deactivating one only moves its own rows.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    log,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from playtally.functions.columns import ColumnLike
from playtally.llm.expressions import nested_literal, let
from playtally.llm.selection import uniform
from playtally.operators.ranking import with_global_row_number

# Maximum probability that all attempts hit idle shards. The fallback is the first active shard.
MAX_FAILURE_PROBABILITY = 1e-15

_LEVEL_SCHEMA = "array<array<struct<name: string, weight: double, target: int>>>"
_DRAW_SCHEMA = "struct<wait: double, attempt: int, node: struct<name: string, weight: double, target: int>>"
_SELECTION_STATE_SCHEMA = f"struct<bids: array<{_DRAW_SCHEMA}>, shard: int>"


class Topology(NamedTuple):
    """A mapping of region name -> rack name -> shard number -> weight, plus the idle shards."""

    regions: Mapping[str, Mapping[str, Mapping[int, float]]]
    idle: Collection[int] = ()


def build_uniform_topology(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> Topology:
    """Build a topology of equally weighted shards numbered 0 to `num_shards` - 1.

    The last region is padded with idle shards to allow for growth.
    """
    regions: dict = {}
    capacity = num_shards + -num_shards % (shards_per_rack * racks_per_region)
    for shard in range(capacity):
        region, rack = divmod(shard // shards_per_rack, racks_per_region)
        regions.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[
            shard
        ] = 1.0
    return Topology(regions, range(num_shards, capacity))


def select_shard(key: ColumnLike, topology: Topology) -> Column:
    """Return the shard for a key. Null is a valid key, and zero-weight shards are never selected.

    Draws are exponential waiting times, and the shortest is selected. A region that resolves to an
    idle shard adds another waiting time, keeping each active shard's share exactly proportional to
    its weight.
    """
    active_weights = _active_shard_weights(topology)
    regions, *lower_levels = (
        nested_literal(level, _LEVEL_SCHEMA) for level in _levels(topology)
    )

    def compute_draw(
        node: Column, attempt: Column, elapsed: Column | float = 0.0
    ) -> Column:
        wait = elapsed - log(uniform(key, node["name"], attempt)) / node["weight"]
        return struct(wait, attempt, node).cast(_DRAW_SCHEMA)

    def descend(state: Column, best_draw: Column) -> Column:
        target = best_draw["node"]["target"]
        attempt = best_draw["attempt"]
        for level in lower_levels:
            draws = transform(
                get(level, target), lambda child: compute_draw(child, attempt)
            )
            target = array_min(draws)["node"]["target"]
        retry_draw = compute_draw(best_draw["node"], attempt + 1, best_draw["wait"])
        return struct(
            array_append(array_remove(state["bids"], best_draw), retry_draw), target
        )

    def attempt_selection(state: Column, _: Column) -> Column:
        next_state = let(
            array_min(state["bids"]),
            lambda draw: descend(state, draw).cast(_SELECTION_STATE_SCHEMA),
        )
        return when(state["shard"].isNull(), next_state).otherwise(state)

    idle_fraction = 1 - math.fsum(active_weights.values()) / _weight(topology.regions)
    max_attempts = (
        math.ceil(math.log(MAX_FAILURE_PROBABILITY, idle_fraction))
        if idle_fraction > 0
        else 1
    )
    initial = struct(
        transform(regions[0], lambda node: compute_draw(node, lit(0))), lit(None)
    )
    state = aggregate(
        sequence(lit(1), lit(max_attempts)),
        initial.cast(_SELECTION_STATE_SCHEMA),
        attempt_selection,
    )
    return coalesce(state["shard"], lit(min(active_weights)))


def assign_shards(
    df: DataFrame,
    topology: Topology,
    key: str = "doc_id",
    order_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard), replacing any columns with those names.

    Slots are contiguous from 0, in a pseudorandom order that depends only on `order_cols`. Rows
    with equal keys share a shard, and duplicate rows get adjacent slots. Rows are numbered by range
    partition, so no task has to hold a whole shard. Empty input returns an empty result.
    """
    assigned = df.select(
        struct(df.drop("shard", "slot")["*"]).alias("row"),
        select_shard(key, topology).alias("shard"),
        xxhash64(*order_cols).alias("draw"),
        struct(*order_cols).alias("identity"),
        # Tiebreaker that lets range partitioning split a large group of identical rows.
        spark_partition_id().alias("origin"),
    )
    numbered = with_global_row_number(
        assigned, ["draw", "identity", "origin"], rankings=["shard"]
    )
    return numbered.select("row.*", "shard", (col("position") - 1).alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with files in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _active_shard_weights(topology: Topology) -> dict[int, float]:
    racks = (rack for region in topology.regions.values() for rack in region.values())
    weights = {
        shard: _weight(weight) for rack in racks for shard, weight in rack.items()
    }
    active_weights = {
        shard: weight
        for shard, weight in weights.items()
        if weight and shard not in topology.idle
    }
    if not active_weights:
        raise ValueError("A topology needs a shard in service with a positive weight.")
    return active_weights


def _levels(topology: Topology) -> list[list[list[dict]]]:
    """Return the children of each node, grouped by tree level.

    A child's `target` is its index in the next level or, for a leaf, its shard (None if idle).
    """
    levels, nodes = [], [("", topology.regions)]
    while nodes:
        level, next_nodes = [], []
        for path, node in nodes:
            level.append([])
            for label in (label for label in node if _weight(node[label])):
                name, child = f"{path}/{label}", node[label]
                if isinstance(child, Mapping):
                    target = len(next_nodes)
                    next_nodes.append((name, child))
                else:
                    target = None if label in topology.idle else label
                level[-1].append(
                    {"name": name, "weight": _weight(child), "target": target}
                )
        levels.append(level)
        nodes = next_nodes
    return levels


def _weight(node: Mapping | float) -> float:
    if isinstance(node, Mapping):
        return math.fsum(map(_weight, node.values()))
    if not 0 <= node < math.inf:
        raise ValueError(
            f"A shard's weight must be finite and not negative, not {node}."
        )
    return float(node)
