"""Check that approximate results stay within their stated error bounds."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, date, timedelta
from math import isfinite

from playtally.plans.latency import approx_latency_quantiles
from playtally.plans.reach import (
    METRICS,
    approx_unique_counts,
    artist_reach_approx,
    summarize_exports,
)
from playtally.sources.records import parse_stream_songs
from playtally.sources.tables import read_table
from playtally.streaming import heavy_hitters
from tests.support import (
    assert_rows_equal,
    run_stream_to_completion,
    collect_rows,
    read_table_rows,
)


def is_within_tolerance(
    estimate: int, exact: int, rel_tol: float, abs_tol: int
) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_approx_unique_counts_are_within_tolerance(spark, any_dir):
    rows_by_export_day = defaultdict(list)
    for row in read_table_rows(any_dir, "listens"):
        rows_by_export_day[row["export_day"]].append(row)
        rows_by_export_day[None].append(row)

    result = collect_rows(approx_unique_counts(spark, any_dir))
    assert len(result) == len(rows_by_export_day) * len(METRICS)
    for day, metric, estimate, total_rows in result:
        distinct_values = {row[METRICS[metric]] for row in rows_by_export_day[day]} - {
            None,
            "",
        }
        assert is_within_tolerance(estimate, len(distinct_values), 0.05, 2)
        assert total_rows == len(rows_by_export_day[day])


def test_stored_sketches_merge_new_exports_idempotently(spark, data):
    first_day = date(2026, 10, 1)
    second_day = date(2026, 10, 2)
    source_dir = data.add(
        "listens", [{"artist": name, "export_day": first_day} for name in "ab"]
    )
    data.add("listens", [{"artist": name, "export_day": second_day} for name in "bcd"])
    for part in (0, 1, 1):
        result = summarize_exports(
            spark, f"{source_dir}/part-{part}.parquet", data.path("sketches")
        )
    artists_df = result.filter("metric = 'artists'").drop("metric")
    assert_rows_equal(artists_df, [(first_day, 2, 2), (second_day, 3, 3), (None, 4, 5)])
    assert result.filter("metric != 'artists' AND estimate != 0").isEmpty()


def test_rolling_artist_reach_is_within_tolerance(spark, any_dir):
    daily_listeners = defaultdict(list)
    for row in read_table_rows(any_dir, "listens"):
        if row["artist"] and row["listened_at"] and row["listener_id"] is not None:
            day = row["listened_at"].astimezone(UTC).date()
            daily_listeners[row["artist"], day].append(row["listener_id"])

    result = collect_rows(artist_reach_approx(spark, any_dir))
    assert len(result) == len(daily_listeners)
    for artist, day, listen_count, estimate in result:
        window_days = [day - timedelta(days=offset) for offset in range(28)]
        listeners = {
            listener
            for d in window_days
            for listener in daily_listeners.get((artist, d), ())
        }
        assert listen_count == len(daily_listeners[artist, day])
        assert is_within_tolerance(estimate, len(listeners), 0.05, 2)


def test_latency_quantiles_are_within_rank_error(spark, any_dir):
    groups = defaultdict(list)
    for row in read_table_rows(any_dir, "stream_performance"):
        if row["latency_ms"] is not None and isfinite(row["latency_ms"]):
            groups["shard", row["shard_id"]].append(row["latency_ms"])
            groups["all", None].append(row["latency_ms"])

    result = collect_rows(approx_latency_quantiles(spark, any_dir))
    assert len(result) == 4 * len(groups)
    for scope, shard, percentile, sample_count, estimate in result:
        latencies = sorted(groups[scope, shard])
        assert sample_count == len(latencies) and estimate in latencies
        assert (
            bisect_left(latencies, estimate)
            <= (percentile / 100 + 0.005) * sample_count + 1
        )
        assert (
            bisect_right(latencies, estimate)
            >= (percentile / 100 - 0.005) * sample_count - 1
        )


def test_heavy_hitters_are_within_error_bounds(spark, any_dir):
    songs_df = parse_stream_songs(read_table(spark, any_dir, "stream_records"))
    counts = Counter(collect_rows(songs_df.select("artist", "track")))
    shares = {song: count / counts.total() for song, count in counts.items()}

    result = collect_rows(heavy_hitters.heavy_tracks_stream(spark, any_dir))
    assert {row[:2] for row in result} >= {
        song for song in shares if shares[song] >= 0.005
    }
    for artist, track, estimate, total in result:
        assert total == counts.total() and shares[artist, track] >= 0.003
        assert abs(estimate - counts[artist, track]) <= 0.001 * total


def test_heavy_hitters_are_retained_when_cardinality_exceeds_max_counters(spark, data):
    counts = Counter()
    for batch in range(3):
        tracks = [f"rare {batch} {i}" for i in range(heavy_hitters.MAX_COUNTERS + 500)]
        tracks += ["steady"] * 20 + ["too light"] * 7 + [f"burst {batch}"] * 300
        counts.update(tracks)
        events = [json.dumps({"artist": "Someone", "track": track}) for track in tracks]
        source = data.add(
            "stream_records", [{"payload": event.encode()} for event in events]
        )
        run_stream_to_completion(
            heavy_hitters.start_heavy_songs, data, source, data.path("summary")
        )

    counters_df = heavy_hitters.read_heavy_hitters(spark, data.path("summary"), share=0)
    assert counters_df.count() <= heavy_hitters.MAX_COUNTERS
    result = collect_rows(heavy_hitters.read_heavy_hitters(spark, data.path("summary")))
    assert {track for _, track, *_ in result} == {
        "steady",
        "burst 0",
        "burst 1",
        "burst 2",
    }
    for _, track, estimate, total in result:
        assert total == counts.total()
        assert abs(estimate - counts[track]) <= 0.001 * total
