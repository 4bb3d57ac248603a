"""Test the generic operators against brute-force results on multi-partition inputs."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from playtally.operators import graphs, skew
from playtally.operators.graphs import (
    breadth_first_search,
    connected_components,
    page_rank,
)
from playtally.operators.itemsets import find_frequent_itemsets
from playtally.operators.overlap import find_overlapping_pairs
from playtally.operators.quantiles import exact_percentiles
from playtally.operators.ranking import best_first, with_global_row_number
from playtally.operators.sequences import (
    as_of_join,
    trailing_sums,
    with_previous_row,
    with_running_aggregate,
)
from playtally.operators.spelling import find_single_edit_edges
from tests import brute_force
from tests.support import assert_rows_equal, at, frame, collect_rows, session_settings

pytestmark = pytest.mark.usefixtures("many_partitions")

NOON = at("2026-10-26T12:00")


@pytest.fixture
def dice() -> random.Random:
    return random.Random(11)


def test_global_row_numbers_are_consecutive_across_partitions(spark, dice):
    rows = [
        (dice.choice("aab"), f"name {n}", dice.choice([1, 1, 2, 9])) for n in range(300)
    ]
    expected = [
        (*row, position)
        for ranking in "ab"
        for position, row in enumerate(
            sorted(
                (row for row in rows if row[0] == ranking),
                key=lambda row: (-row[2], row[1]),
            ),
            1,
        )
    ]
    df = frame(spark, "ranking string, name string, plays int", rows)
    assert_rows_equal(
        with_global_row_number(df, best_first("plays", "name"), ["ranking"]), expected
    )


def test_running_sums_reset_per_key_including_null(spark, dice):
    rows = [
        (dice.choice(["hot", "hot", "b", None]), n, dice.randint(-5, 5))
        for n in range(200)
    ]
    expected = []
    for key in ("hot", "b", None):
        key_rows = [row for row in rows if row[0] == key]
        expected += [
            (*row, total)
            for row, total in zip(key_rows, accumulate(row[2] for row in key_rows))
        ]
    df = frame(spark, "key string, step int, value int", rows)
    assert_rows_equal(
        with_running_aggregate(df, ["key"], ["step"], {"total": col("value")}), expected
    )


def test_hot_keys_must_meet_row_count_and_share_thresholds(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    keys = [1] * 400 + [2] * 12 + list(range(3, 800))
    assert skew.find_hot_keys(
        frame(spark, "key int", [(key,) for key in keys]), "key"
    ) == [1]
    assert skew.find_hot_keys(frame(spark, "key int", [(1,)] * 9), "key") == []


@pytest.mark.parametrize("min_hot_rows", [50, 5_000])
def test_previous_rows_are_the_same_for_hot_and_regular_keys(
    spark, dice, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    rows = [
        (dice.choice([0, dice.randint(1, 40)]), dice.randint(0, 99)) for _ in range(400)
    ]
    expected = [
        (*row, prev_row[1:] if prev_row[0] == row[0] else None)
        for prev_row, row in pairwise([(None,), *sorted(set(rows))])
    ]
    assert_rows_equal(
        with_previous_row(frame(spark, "key int, step int", rows), "key", ["step"]),
        expected,
    )


def test_as_of_join_matches_latest_prior_row_regardless_of_age(spark, dice):
    times = [NOON + timedelta(days=day) for day in range(40)]
    right_rows = [(times[3], 1), (times[3], 2), (times[4], 0), (times[35], 7)]
    left_rows = [
        (n, dice.choice([None, times[3], dice.choice(times)])) for n in range(200)
    ]
    expected = [
        (
            n,
            time,
            max(
                (row for row in right_rows if time and row[0] <= time),
                default=(0, None),
            )[1],
        )
        for n, time in left_rows
    ]
    left_df = frame(spark, "id int, time timestamp", left_rows)
    right_df = frame(spark, "time timestamp, mark int", right_rows)
    assert_rows_equal(as_of_join(left_df, "id", "time", right_df, "mark"), expected)


def test_trailing_sums_include_both_window_bounds(spark, dice):
    window = timedelta(minutes=15)
    times = [
        NOON + timedelta(minutes=5 * n, microseconds=us)
        for n in range(12)
        for us in (0, 1)
    ]
    rows = [
        (dice.choice("ab"), dice.choice(times), dice.randint(-9, 9)) for _ in range(60)
    ]
    expected = set()
    for key, time, _ in rows:
        window_values = [
            value
            for row_key, row_time, value in rows
            if row_key == key and time - window <= row_time <= time
        ]
        expected.add((key, time, sum(window_values), len(window_values)))
    df = frame(spark, "key string, time timestamp, value bigint", rows)
    assert_rows_equal(trailing_sums(df, ["key"], "time", "value", window), expected)


def test_exact_percentiles_use_nearest_rank(spark, dice):
    groups = {
        "close": [1000 + dice.random() for _ in range(201)],
        "wide": [dice.choice([-1e300, -2.5, 0.0, 0.0, 7.0, 1e300]) for _ in range(50)],
        None: [4.0],
    }
    percentiles = {"low": 1, "median": 50, "high": 100}
    expected = []
    for key, values in groups.items():
        ranks = [
            math.ceil(percentile * len(values) / 100)
            for percentile in percentiles.values()
        ]
        expected.append(
            (key, len(values), *(sorted(values)[rank - 1] for rank in ranks))
        )
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = frame(spark, "key string, value double", rows)
    assert_rows_equal(exact_percentiles(df, ["key"], "value", percentiles), expected)


def test_connected_components_handles_long_chains_and_hubs(spark, dice):
    chain = list(pairwise(dice.sample(range(70), 70)))
    hub = [(150, leaf) for leaf in range(100, 200) if leaf != 150]
    edges = [*chain, *hub, (300, 301), (301, 300), (300, 300)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(frame(spark, "source int, target int", edges))
    assert_rows_equal(components_df, expected.items())


def test_breadth_first_search_respects_edge_direction(spark, dice):
    edges = {(dice.randint(0, 30), dice.randint(0, 30)) for _ in range(70)} | {
        (0, 1),
        (99, 0),
    }
    expected = [
        (node, *hop_info) for node, hop_info in brute_force.hops(0, edges).items()
    ]
    edges_df = frame(spark, "source int, target int", list(edges))
    assert_rows_equal(
        breadth_first_search(edges_df, frame(spark, "node int", [(0,)])), expected
    )


def test_page_rank_handles_spider_traps_dangling_and_isolated_nodes(spark):
    weights = {(0, 1): 900, (1, 0): 900, (1, 2): 40, (2, 3): 1, (3, 2): 1, (0, 4): 7}
    nodes_df = frame(spark, "node int", [(node,) for node in range(6)])
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = frame(spark, "source int, target int, weight int", rows)
    scores = dict(collect_rows(page_rank(nodes_df, edges_df)))
    assert scores == pytest.approx(brute_force.page_rank(range(6), weights), rel=1e-3)


def test_page_rank_splits_hub_across_partitions_without_reshuffling_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_PER_BLOCK", (10, 100))
    monkeypatch.setattr(graphs, "EDGES_PER_PART", 10)
    original_walk, captured_steps = graphs._walk, []

    def spy_walk(scores, transitions_df, *args):
        result_df = original_walk(scores, transitions_df, *args)
        if not captured_steps:
            partition_sizes_df = transitions_df.groupBy(spark_partition_id()).count()
            plan = result_df._jdf.queryExecution().executedPlan().toString()
            captured_steps.append(
                (
                    plan,
                    dict(transitions_df.dtypes),
                    partition_sizes_df.agg(F.max("count")).first()[0],
                )
            )
        return result_df

    monkeypatch.setattr(graphs, "_walk", spy_walk)
    names = [f"artist {number}" for number in range(200)]
    weights = {(names[0], name): len(name) for name in names[1:]} | {
        (names[1], names[0]): 1
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = frame(spark, "source string, target string, weight int", rows)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores = dict(
            collect_rows(
                page_rank(frame(spark, "node string", list(zip(names))), edges_df)
            )
        )
    assert scores == pytest.approx(brute_force.page_rank(names, weights), rel=1e-3)
    [(plan, dtypes, max_partition_rows)] = captured_steps
    assert "Exchange" not in plan[plan.index("Join") : plan.index("InMemoryTableScan")]
    assert "string" not in dtypes.values() and max_partition_rows < len(names) - 1


@pytest.mark.parametrize("min_shared, min_similarity", [(3, 0.0), (1, 0.5), (3, 0.25)])
def test_overlap_finds_all_pairs_when_a_listener_has_every_item(
    spark, dice, monkeypatch, min_shared, min_similarity
):
    monkeypatch.setattr("playtally.operators.overlap.TILE_ITEMS", 8)
    audiences = {
        item: {
            0,
            *dice.sample(range(1, 4), 2),
            *dice.sample(range(4, 25), dice.randint(0, 7)),
        }
        for item in range(40)
    }
    expected = []
    for (a, audience_a), (b, audience_b) in combinations(audiences.items(), 2):
        shared = len(audience_a & audience_b)
        similarity = len(audience_a & audience_b) / len(audience_a | audience_b)
        if shared >= min_shared and similarity >= min_similarity:
            expected.append(((a,), (b,), shared, similarity))
    rows = [
        (listener, item)
        for item, audience in audiences.items()
        for listener in audience
    ]
    df = frame(spark, "listener_id bigint, item int", rows)
    assert_rows_equal(
        find_overlapping_pairs(df, ["item"], min_shared, min_similarity), expected
    )


def test_frequent_itemsets_respect_max_size(spark, dice):
    baskets = [sorted(dice.sample(range(9), dice.randint(0, 7))) for _ in range(60)]
    baskets += [list(range(9))] * 2
    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(basket, size)
    )
    df = frame(spark, "items array<bigint>", [(basket,) for basket in baskets])
    assert_rows_equal(
        find_frequent_itemsets(df, 8, 4), [row for row in counts.items() if row[1] >= 8]
    )


def test_single_edit_edges_yield_same_components_as_brute_force(spark, dice):
    alphabet = "ab\U0001f3b8 "
    texts = sorted(
        {"".join(dice.choices(alphabet, k=dice.randint(4, 6))) for _ in range(150)}
    )
    ids = range(len(texts))
    expected_edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if brute_force.is_one_edit_apart(texts[a], texts[b])
    ]
    edges = collect_rows(
        find_single_edit_edges(
            frame(spark, "id bigint, text string", list(enumerate(texts)))
        )
    )
    assert brute_force.components(ids, edges) == brute_force.components(
        ids, expected_edges
    )
