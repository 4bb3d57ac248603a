"""Check that skew handling for accounts covering most of the catalogue preserves results."""

import random

import pytest
from pyspark.sql.functions import array, col, explode, lit

from playtally.commands import named_queries
from playtally.operators import overlap
from playtally.restated import load_restated_queries
from tests.support import assert_matches_sql

SKEWED_ACCOUNT_LOADS = {
    "3": [190, 150, 70],
    "9 equal": [120] * 9,
    "30": [200] * 4 + list(range(41, 93, 2)),
}


@pytest.mark.parametrize(
    "name", ["artist_co_listening", "artist_scenes", "similar_tracks_approx"]
)
@pytest.mark.parametrize("giants", SKEWED_ACCOUNT_LOADS)
def test_skew_handling_matches_all_pairs_sql(spark, data, monkeypatch, name, giants):
    for limit_name, value in {"TILE_ITEMS": 16, "GIANT_ITEMS": 40}.items():
        monkeypatch.setattr(overlap, limit_name, value)
    rng = random.Random(4)
    artist_counts = [
        *SKEWED_ACCOUNT_LOADS[giants],
        *(rng.randint(1, 12) for _ in range(170)),
    ]
    listens = [
        {"listener_id": listener_id, "artist": f"artist {artist_id}", "track": "hit"}
        for listener_id, artist_count in enumerate(artist_counts)
        for artist_id in rng.sample(range(200), artist_count)
    ]
    data.add("listens", listens)
    sql = load_restated_queries("playtally.plans")[name]
    assert_matches_sql(named_queries()[name](spark, data.root), sql, data.root)


@pytest.mark.parametrize(
    "giants, own_listeners, rule, pairs",
    [
        (9, 0, {"min_shared": 3, "stand_ins": 1}, 4_999),
        (30, 0, {"min_shared": 3, "min_similarity": 0.25, "stand_ins": 1}, 4_999),
        (3, 2, {"min_similarity": 0.5, "min_audience": 5}, 0),
    ],
)
def test_candidate_pairs_scale_linearly_with_catalogue_size(
    spark, monkeypatch, giants, own_listeners, rule, pairs
):
    catalogue_size = 5_000
    candidate_counts = []
    generate_candidates = overlap._meetings

    def spy_on_candidates(*args):
        candidate_counts.append(generate_candidates(*args).count())
        return generate_candidates(*args)

    monkeypatch.setattr(overlap, "_meetings", spy_on_candidates)
    exclusive_listeners = (100 + 2 * col("id") + i for i in range(own_listeners))
    listeners = explode(array(*map(lit, range(giants)), *exclusive_listeners))
    listens_df = spark.range(catalogue_size).select(
        col("id").alias("item"), listeners.alias("listener_id")
    )
    assert overlap.find_overlapping_pairs(listens_df, ["item"], **rule).count() == pairs
    assert sum(candidate_counts) <= catalogue_size
