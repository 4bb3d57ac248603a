"""Test serving layer requests, with a focus on source failures."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from playtally.defaults import AS_OF
from playtally.plans import sql_requests
from playtally.plans.rankings import write_rankings
from playtally.plans.serving import start_snapshots, write_snapshot
from playtally.plans.trending import trending
from playtally.sinks.event_store import read_events
from playtally.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def store(data) -> str:
    plays = [("A", "Song A", 10, 1), ("A", "Song A", 15, 2), ("B", "Song B", 7, 10)]
    events = [
        {
            "event_id": str(minutes_ago),
            "artist": artist,
            "track": track,
            "playcount": playcount,
            "event_timestamp": (AS_OF - timedelta(minutes=minutes_ago)).isoformat(),
        }
        for artist, track, playcount, minutes_ago in plays
    ]
    return data.add("music_events", events)


@pytest.fixture
def results(data) -> str:
    listens_df = data.frame(
        "listens", [{"artist": "Old Hand", "track": "t", "album": "x"}] * 2
    )
    write_rankings(listens_df, data.path("results"))
    return data.path("results")


def test_trending_window_is_configurable(spark, store):
    events_df = read_events(spark, store)
    now = "2026-10-26T21:00:00+00:00"
    assert_rows_equal(
        trending(events_df, AS_OF, minutes=5),
        [(1, "A", "Song A", 25, "5_minutes", now)],
    )
    assert_rows_equal(
        trending(events_df, AS_OF).select("position", "play_count"), [(1, 25), (2, 7)]
    )


def test_source_failure_affects_only_its_snapshot_section(spark, data, store, results):
    output = data.path("snapshot.json")
    write_snapshot(spark, results, store, data.path("no-samples"), output, AS_OF)
    snapshot = json.loads(Path(output).read_text())
    assert list(snapshot) == ["system", "batch_layer", "speed_layer", "performance"]
    assert "no-samples" in snapshot["performance"]["stream_latency"]["error"]
    assert snapshot["performance"]["batch_run"]["seconds"] > 0
    assert snapshot["batch_layer"]["top_artists"][0]["name"] == "Old Hand"
    assert [song["play_count"] for song in snapshot["speed_layer"]["trending_now"]] == [
        25,
        7,
    ]


def test_snapshot_refresh_uses_current_time_and_replaces_file_atomically(
    spark, data, store, results
):
    output = Path(data.file("out/snapshot.json", "old"))
    started_at = datetime.now(UTC)
    with output.open() as existing_reader:
        paths = data.path("no-samples"), str(output), data.path("state")
        start_snapshots(spark, results, store, *paths, AVAILABLE_NOW_TRIGGER)
        assert existing_reader.read() == "old"
    assert (
        datetime.fromisoformat(json.loads(output.read_text())["system"]["updated"])
        >= started_at
    )
    assert list(output.parent.iterdir()) == [output]


def test_top_artists_falls_back_to_batch_ranking_only_when_store_fails(
    spark, data, store, results, caplog
):
    top_artists_df = sql_requests.serve_top_artists(spark, store, results)
    assert_rows_equal(top_artists_df, [("sql", 1, "A", 25), ("sql", 2, "B", 7)])
    assert "batch ranking" not in caplog.text
    for invalid_store in (
        data.path("absent"),
        data.file("damaged.parquet", "made-up junk"),
    ):
        top_artists_df = sql_requests.serve_top_artists(spark, invalid_store, results)
        assert_rows_equal(top_artists_df, [("batch", 1, "Old Hand", 2)])
    assert caplog.text.count("Serving the batch ranking") == 2


def test_query_result_is_saved_with_header_and_returned_as_strings(
    spark, data, store, results
):
    sql = "SELECT name, (SELECT sum(playcount) FROM music_events) plays, NULL gap FROM top_artists;"
    result_df = sql_requests.ask(spark, sql, store, results, data.path("answer"))
    assert_rows_equal(result_df, [("Old Hand", "32", "")])
    (csv_file,) = Path(data.path("answer")).glob("*/*.csv")
    assert csv_file.read_text().startswith("name,plays,gap\n")


def test_multi_file_query_result_preserves_row_order(spark, data, many_partitions):
    sql = "SELECT id, repeat('x', 3000 - id) FROM range(3000) ORDER BY id DESC"
    result_df = sql_requests.run_request(spark, sql, data.path("answer"))
    assert len(list(Path(data.path("answer")).glob("*/*.csv"))) > 1
    assert [int(row.id) for row in result_df.collect()] == list(reversed(range(3000)))


@pytest.mark.parametrize(
    "sql",
    [
        "SELEC 1",
        "SELECT raise_error(artist) FROM music_events",
        "DROP VIEW music_events",
    ],
)
def test_failed_or_destructive_request_returns_no_rows(spark, data, store, sql):
    sql_requests.register_event_view(read_events(spark, store))
    assert sql_requests.run_request(spark, sql, data.path("answer")).isEmpty()
    assert spark.table("music_events").count() == 3


def test_predefined_queries_can_read_events_and_rankings(spark, data, store, results):
    result_rows = collect_rows(sql_requests.adhoc_event_sql(spark, data.root))
    assert sorted((name, *json.loads(row).values()) for name, row in result_rows) == [
        ("activity_by_country", "Global", "play", "3"),
        ("live_against_history", "A", "2", "0"),
        ("live_against_history", "B", "1", "0"),
        ("titles_gone_quiet", "t", "2"),
    ]
