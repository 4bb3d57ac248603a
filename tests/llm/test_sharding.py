"""Tests for shard assignment by hierarchical weighted rendezvous hashing."""

import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import xxhash

from playtally.llm.sharding import (
    Topology,
    assign_shards,
    build_uniform_topology,
    select_shard,
    write_shards,
)
from tests.llm.support import documents, make_edge_case_rows
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

SHARD_TREE = {
    "north": {"a": {0: 1, 1: 3}, "b": {2: 2, 3: 0}},
    "south": {"a": {4: 1}, "closed": {}},
    "west": {"a": {5: 2, 6: 1}},
}


def moves(spark, old_topology, new_topology) -> Counter:
    shards_df = spark.range(30_000).select(
        select_shard("id", old_topology), select_shard("id", new_topology)
    )
    return Counter(collect_rows(shards_df))


def select_expected_shard(key: int, node: dict, path: str = "") -> int:
    def sum_weights(subtree) -> float:
        return (
            sum(map(sum_weights, subtree.values()))
            if isinstance(subtree, dict)
            else subtree
        )

    def compute_score(label) -> float:
        seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42)
        seed = xxhash.xxh64_intdigest(f"{path}/{label}".encode(), seed)
        bits = xxhash.xxh64_intdigest(bytes(4), seed) >> 12
        return math.log((bits + 0.5) / 2**52) / sum_weights(node[label])

    best = max((label for label in node if sum_weights(node[label])), key=compute_score)
    return (
        select_expected_shard(key, node[best], f"{path}/{best}")
        if isinstance(node[best], dict)
        else best
    )


def test_assignments_match_reference_and_are_proportional_to_weights(spark):
    shard_by_key = dict(
        collect_rows(
            spark.range(20_000).select("id", select_shard("id", Topology(SHARD_TREE)))
        )
    )
    assert all(
        shard_by_key[key] == select_expected_shard(key, SHARD_TREE)
        for key in range(2_000)
    )
    observed_weights = {
        shard: count / 2_000 for shard, count in Counter(shard_by_key.values()).items()
    }
    assert observed_weights == pytest.approx(
        {0: 1, 1: 3, 2: 2, 4: 1, 5: 2, 6: 1}, rel=0.08
    )


def test_increasing_shard_weight_moves_rows_only_into_ancestor_subtrees(spark):
    reweighted_tree = {
        **SHARD_TREE,
        "north": {**SHARD_TREE["north"], "b": {2: 4, 3: 0}},
    }
    counts = moves(spark, Topology(SHARD_TREE), Topology(reweighted_tree))
    moved_pairs = {pair for pair in counts if pair[0] != pair[1]}
    assert {target for _, target in moved_pairs} == {0, 1, 2}
    assert {pair for pair in moved_pairs if pair[0] in (0, 1, 2)} == {(0, 2), (1, 2)}


@pytest.mark.parametrize("shards", [1, 24, 25, 31])
def test_adding_shard_moves_only_its_share_of_rows(spark, shards):
    counts = moves(
        spark, build_uniform_topology(shards), build_uniform_topology(shards + 1)
    )
    moved_counts = {pair: count for pair, count in counts.items() if pair[0] != pair[1]}
    assert moved_counts.keys() == {(source, shards) for source in range(shards)}
    assert sum(moved_counts.values()) == pytest.approx(30_000 / (shards + 1), rel=0.1)


def test_idle_shard_rows_are_redistributed_by_weight(spark):
    counts = moves(spark, Topology(SHARD_TREE), Topology(SHARD_TREE, idle=[1]))
    observed_weights = {
        pair: count * 7 / 9_000 for pair, count in counts.items() if pair[0] != pair[1]
    }
    assert observed_weights == pytest.approx(
        {(1, 0): 1, (1, 2): 2, (1, 4): 1, (1, 5): 2, (1, 6): 1}, rel=0.1
    )


def test_slots_are_contiguous_and_independent_of_partitioning(
    spark, many_partitions, tmp_path, capsys
):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, "text") for doc_id in range(100, 600)),
        *[(5_000, "copy")] * 200,
    ]
    assigned_df = assign_shards(documents(spark, rows), Topology(SHARD_TREE))
    assignments = collect_rows(assigned_df.select("doc_id", "shard", "slot"))
    shard_sizes = Counter(shard for _, shard, _ in assignments)
    expected_slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert (
        len(assignments) == len(rows)
        and sorted(row[1:] for row in assignments) == expected_slots
    )
    reassigned_df = assign_shards(
        documents(spark, rows[::-1], partitions=7), Topology(SHARD_TREE)
    )
    assert_rows_equal(reassigned_df.select("doc_id", "shard", "slot"), assignments)
    assert "Python" not in get_physical_plan(assigned_df, capsys)

    write_shards(assigned_df, str(tmp_path / "shards"))
    part_files = sorted(Path(tmp_path, "shards", "shard=1").glob("*.parquet"))
    stored_slots = [
        slot
        for path in part_files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ]
    assert stored_slots == list(range(shard_sizes[1]))


@pytest.mark.parametrize(
    "topology", [{}, {"r": {"a": {0: 0}}}, {"r": {"a": {0: 2, 1: -1}}}]
)
def test_rejects_topology_with_invalid_weights(spark, topology):
    with pytest.raises(ValueError, match="weight"):
        select_shard("id", Topology(topology))
