"""Test the models on held-out data."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from playtally.defaults import (
    AS_OF,
    FORECAST_FIRST_DAY,
    RECOMMENDER_CUTOFF,
)
from playtally.functions.times import utc_date
from playtally.models import forecast, recommender, segments, skips
from playtally.sources.tables import read_table, table_path
from tests.support import assert_rows_equal, at, collect_rows, read_table_rows


def test_neighbour_pruning_does_not_change_recommendations(
    spark, sample_dir, data, monkeypatch
):
    listens_df = read_table(spark, sample_dir, "listens")
    recommender.train(listens_df).save(data.root)
    model = recommender.TasteModel.load(spark, data.root)
    interactions_df = recommender.tastes(listens_df)
    artist_by_rank = dict(collect_rows(model.popularity.select("rank", "artist")))
    neighbours = defaultdict(list)
    for artist, rank, affinity, _ in collect_rows(model.neighbours):
        neighbours[artist].append((artist_by_rank[rank], affinity))
    scores = defaultdict(Counter)
    for listener_id, artist, count in collect_rows(interactions_df):
        scores[listener_id][artist] = -math.inf
        for neighbour, affinity in neighbours[artist]:
            scores[listener_id][neighbour] += math.sqrt(count) * affinity

    monkeypatch.setattr(recommender, "FIRST_DEPTH", 20)
    for listener_id, position, artist, score in collect_rows(
        recommender.recommend(model, interactions_df)
    ):
        expected_score = max(scores[listener_id].most_common(position)[-1][1], 0)
        assert (
            max(score, 0)
            == pytest.approx(expected_score)
            == scores[listener_id][artist]
        )


def test_block_scoring_respects_size_limits_and_matches_sql_join(
    spark, data, monkeypatch
):
    rng = random.Random(8)
    listens = [
        {
            "listener_id": listener_id,
            "listened_at": AS_OF + timedelta(minutes=step),
            "artist": f"artist {rng.randrange(150)}",
        }
        for listener_id, listen_count in enumerate([200, *[6] * 80])
        for step in range(listen_count)
    ]
    listens = data.frame("listens", listens)
    recommender.train(listens).save(data.path("model"))
    model = recommender.TasteModel.load(spark, data.path("model"))
    interactions_df = recommender.tastes(listens)
    score_block = recommender._block_shortlists

    def score_block_and_check_limits(
        interactions, top_neighbours, size, max_candidates
    ):
        candidates = score_block(interactions, top_neighbours, size, max_candidates)
        assert sum(top_neighbours["links"].to_pylist()) <= 600
        assert len(candidates) <= max_candidates * len(
            interactions["listener_id"].unique()
        )
        return candidates

    overrides = {
        "LINKS_PER_BLOCK": 600,
        "GIANT_LINKS": 200,
        "_block_shortlists": score_block_and_check_limits,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(recommender, name, value)
    expected = spark.sql(
        """
        SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY score DESC, rank)
            AS position, score
        FROM (
            SELECT listener_id, rank, sum(sqrt(count) * affinity) AS score
            FROM {heard} JOIN {neighbours} USING (artist) GROUP BY ALL
        ) JOIN {popularity} USING (rank) ANTI JOIN {heard} USING (listener_id, artist)
        """,
        heard=interactions_df,
        **model._asdict(),
    )
    result = recommender.recommend(model, interactions_df).drop("artist")
    assert_rows_equal(result, collect_rows(expected.filter("position <= 10")))


def test_saved_recommender_returns_only_unheard_artists_from_training_data(spark, data):
    before = RECOMMENDER_CUTOFF - timedelta(days=1)
    after = RECOMMENDER_CUTOFF
    listens = [(1, "a", before), (1, "b", before), (1, "c", before), (2, "a", before)]
    listens += [
        (2, "", before),
        (None, "d", before),
        (2, "late", after),
        (2, "untimed", None),
    ]
    columns = ("listener_id", "artist", "listened_at")
    source = data.add("listens", [dict(zip(columns, row)) for row in listens])

    result = recommender.run_recommender(
        spark, source, data.path("run"), RECOMMENDER_CUTOFF
    )
    assert_rows_equal(result.drop("score"), [(2, 1, "b"), (2, 2, "c")])
    reloaded_result = recommender.apply_recommender(
        spark, data.path("run/model"), source
    )
    assert_rows_equal(reloaded_result, collect_rows(result))


def test_skip_model_scores_events_with_missing_and_invalid_values(spark, awkward_dir):
    result = collect_rows(skips.skip_prediction(spark, awkward_dir))
    assert result and all(0 <= probability <= 1 for *_, probability in result)


def test_segmentation_produces_compact_clusters_and_saves_centroids(
    spark, sample_dir, data
):
    daypart_counts = defaultdict(lambda: np.zeros(4))
    for row in read_table_rows(sample_dir, "listens"):
        if row["listener_id"] is not None and row["listened_at"]:
            daypart_counts[row["listener_id"]][row["listened_at"].hour // 6] += 1

    result = collect_rows(
        segments.run_segmentation(spark, table_path(sample_dir, "listens"), data.root)
    )
    shares = np.array([row[1:5] for row in result])
    labels = np.array([row[5] for row in result])
    assert len(result) == len(daypart_counts) and set(labels) == {0, 1, 2, 3}
    assert np.allclose(
        shares,
        [daypart_counts[row[0]] / daypart_counts[row[0]].sum() for row in result],
    )

    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    sq_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(result)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= ((shares - shares.mean(axis=0)) ** 2).sum() / 2
    )
    expected = [(n, int((labels == n).sum()), *centroids[n].tolist()) for n in range(4)]
    assert_rows_equal(spark.read.parquet(data.path("centres")), expected)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    listens = read_table_rows(sample_dir, "listens")
    daily_counts = Counter(
        (row["artist"], row["listened_at"].date())
        for row in listens
        if row["artist"] and row["listened_at"]
    )
    training_counts = Counter(
        artist for artist, day in daily_counts.elements() if day < FORECAST_FIRST_DAY
    )

    result = collect_rows(forecast.artist_listens_forecast(spark, sample_dir))
    assert len(result) == 7 * sum(count >= 20 for count in training_counts.values())
    model_error = naive_error = 0
    for artist, day, predicted, actual, last_week in result:
        assert (actual, last_week) == (
            daily_counts[artist, day],
            daily_counts[artist, day - timedelta(days=7)],
        )
        assert 0 <= predicted < math.inf
        model_error += (predicted - actual) ** 2
        naive_error += (last_week - actual) ** 2
    assert model_error <= 0.9 * naive_error


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    listens_df = read_table(spark, sample_dir, "listens")
    history_df = listens_df.filter(utc_date("listened_at") < FORECAST_FIRST_DAY)
    full_data_forecast, history_only_forecast = (
        forecast.weekly_forecast(df, FORECAST_FIRST_DAY).drop("actual_listens")
        for df in (listens_df, history_df)
    )
    assert_rows_equal(full_data_forecast, collect_rows(history_only_forecast))


@pytest.mark.parametrize(
    "query, rows",
    [
        (segments.listener_segments, 1),
        (forecast.artist_listens_forecast, 7),
        (recommender.artist_recommendations, 0),
    ],
)
def test_models_handle_single_listener_with_two_tracks(spark, data, query, rows):
    listen = {"listener_id": 1, "listened_at": at("2026-10-01"), "artist": "a"}
    data.add("listens", [{**listen, "track": track} for track in "xy" * 10])
    assert len(query(spark, data.root).dropna().collect()) == rows


def test_skip_model_predicts_zero_when_training_data_has_no_skips(spark, data):
    days = {"early": "2026-10-25", "late": "2026-10-26"}
    events = [
        {"event_id": key, "processed_at": days[key], "event_type": "Like"}
        for key in days
    ]
    data.add("music_events", events)
    assert_rows_equal(skips.skip_prediction(spark, data.root), [("late", False, 0.0)])
