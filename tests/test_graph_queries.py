"""Compare iterative graph queries with brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from playtally.plans.spellings import artist_spelling_clusters
from tests import brute_force
from tests.support import assert_rows_equal, read_table_rows


def test_spelling_clusters_match_brute_force(spark, any_dir):
    counts = Counter(
        row["artist"] for row in read_table_rows(any_dir, "listens") if row["artist"]
    )
    normalized = {name: brute_force.normalize_name(name) for name in counts}

    def is_fuzzy_match(left: str, right: str) -> bool:
        meets_min_length = min(len(left), len(right)) >= 8
        return left == right or (
            meets_min_length and brute_force.is_one_edit_apart(left, right)
        )

    edges = [
        (a, b)
        for a, b in combinations(counts, 2)
        if is_fuzzy_match(normalized[a], normalized[b])
    ]
    clusters = defaultdict(list)
    for name, cluster in brute_force.components(counts, edges).items():
        clusters[cluster].append(name)
    expected = []
    for names in clusters.values():
        canonical = min(names, key=lambda name: (-counts[name], name))
        total = sum(counts[name] for name in names)
        expected += [(name, counts[name], canonical, total) for name in names]
    assert_rows_equal(artist_spelling_clusters(spark, any_dir), expected)
