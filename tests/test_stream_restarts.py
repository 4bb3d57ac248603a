"""Test that streams match batch results given chunked, out-of-order input, restarts and replays."""

from datetime import timedelta
from pathlib import Path

import pytest

from playtally.defaults import AS_OF
from playtally.restated import load_restated_queries
from playtally.sinks import tables
from playtally.sinks.archive import read_archive
from playtally.streaming import (
    consumer,
    dedup,
    delivery_lag,
    event_path,
    feed,
    producer,
    sessions,
    standings,
    totals,
    trends,
)
from playtally.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tests.awkward import awkward_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    run_stream_to_completion,
    payload,
)

STREAMING_SQL = load_restated_queries("playtally.streaming")
NUM_INPUT_CHUNKS = 3

SIMPLE_JOBS = {
    "chart_producer_job": (
        "chart_polls",
        producer.start_producer,
        producer.read_published,
    ),
    "current_chart_stream": (
        "chart_polls",
        standings.start_standings,
        standings.read_standings,
    ),
    "trending_now_stream": (
        "stream_records",
        trends.start_trend_table,
        trends.read_trend_table,
    ),
    "latest_events_stream": ("stream_records", feed.start_feed, feed.read_feed),
    "listening_sessions_stream": (
        "listens",
        sessions.start_sessions,
        sessions.read_sessions,
    ),
    "artist_totals_stream": (
        "stream_records",
        totals.start_artist_totals,
        totals.read_artist_totals,
    ),
    "metric_history_stream": (
        "stream_performance",
        totals.start_metric_history,
        totals.read_metric_history,
    ),
    "trending_sliding_stream": (
        "music_events",
        trends.start_sliding_trends,
        trends.read_sliding_trends,
    ),
}


@pytest.fixture(autouse=True)
def early_compaction(monkeypatch):
    monkeypatch.setattr(tables, "FAN_IN", 2)


def run_with_restarts(data, start_job, source_tables: list[str], *paths: str) -> None:
    """Restart the job for each input chunk, replaying one to simulate a crash before commit."""
    checkpoint = data.path("checkpoint")
    for chunk_index in range(NUM_INPUT_CHUNKS):
        sources = [
            data.add(table, awkward_tables()[table][chunk_index::NUM_INPUT_CHUNKS])
            for table in source_tables
        ]
        for attempt in range(2 if chunk_index == 1 else 1):
            if attempt:
                for commit in Path(checkpoint).glob(f"**/commits/*{chunk_index}*"):
                    commit.unlink()
            queries = start_job(
                data.spark, *sources, *paths, checkpoint, AVAILABLE_NOW_TRIGGER
            )
            for query in queries if isinstance(queries, list) else [queries]:
                query.awaitTermination()


@pytest.mark.parametrize("name", SIMPLE_JOBS)
def test_single_source_job_matches_sql_after_restarts(spark, data, name):
    table, start_job, read_output = SIMPLE_JOBS[name]
    run_with_restarts(data, start_job, [table], data.path("output"))
    assert_matches_sql(
        read_output(spark, data.path("output")), STREAMING_SQL[name], data.root
    )


def test_consumer_matches_sql_after_restarts(spark, data):
    store = data.path("store")
    archive = data.path("archive")
    run_with_restarts(data, consumer.start_consumer, ["deliveries"], store, archive)
    assert_matches_sql(
        consumer.read_ingested_events(spark, store),
        STREAMING_SQL["event_ingest_job"],
        data.root,
    )

    progress_rows = consumer.read_progress(spark, store).collect()
    delivered_count = sum(
        len(row["records"] or []) for row in awkward_tables()["deliveries"]
    )
    assert sorted(row.batch_id for row in progress_rows) == list(
        range(NUM_INPUT_CHUNKS)
    )
    assert sum(row.records for row in progress_rows) == delivered_count
    assert (
        sum(row.stored for row in progress_rows) == read_archive(spark, archive).count()
    )


def test_event_path_matches_sql_after_restarts(spark, data):
    paths = [data.path(name) for name in ("messages", "store", "archive")]
    run_with_restarts(data, event_path.start_event_path, ["chart_polls"], *paths)
    songs_df = event_path.compute_song_activity(spark, data.path("store"), AS_OF)
    assert_matches_sql(songs_df, STREAMING_SQL["chart_to_trending_job"], data.root)
    published_df = producer.read_topic(spark, data.path("messages"))
    assert read_archive(spark, data.path("archive")).count() == published_df.count()


def test_event_path_processes_new_polls_while_running(spark, data):
    paths = [data.path(name) for name in ("messages", "store", "archive", "checkpoint")]
    source = data.add("chart_polls", [])
    polls = awkward_tables()["chart_polls"]
    queries = event_path.start_event_path(
        spark, source, *paths, {"processingTime": "1 second"}
    )
    try:
        for chunk in (polls[::2], polls[1::2]):
            data.add("chart_polls", chunk)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    songs_df = event_path.compute_song_activity(spark, data.path("store"), AS_OF)
    assert_matches_sql(songs_df, STREAMING_SQL["chart_to_trending_job"], data.root)


def test_late_listen_merges_sessions_without_double_counting_artists(spark, data):
    def ingest_listens(*listens: tuple[str, str]) -> None:
        rows = [
            {
                "listener_id": 1,
                "listened_at": at(f"2026-10-01T{time}"),
                "artist": artist,
            }
            for time, artist in listens
        ]
        run_stream_to_completion(
            sessions.start_sessions,
            data,
            data.add("listens", rows),
            data.path("output"),
        )

    ingest_listens(("10:00", "a"), ("11:00", "a"), ("11:05", "b"))
    assert sessions.read_sessions(spark, data.path("output")).count() == 2
    ingest_listens(("10:30", ""))
    ingest_listens(("09:30", "c"))
    ingest_listens(("11:35", "b"))
    expected = (1, at("2026-10-01T09:30"), at("2026-10-01T11:35"), 6, 3)
    assert_rows_equal(sessions.read_sessions(spark, data.path("output")), [expected])


def test_bigint_sum_overflow_returns_null_without_failing_streams(spark, data):
    def ingest_events(minute: int, playcount: int) -> str:
        time = AS_OF + timedelta(minutes=minute)
        event = payload(
            timestamp=time.isoformat(), artist="a", track="t", playcount=playcount
        )
        source = data.add(
            "stream_records", [{"arrived_at": time, "payload": event}] * 2
        )
        run_stream_to_completion(
            trends.start_trend_table, data, source, data.path("trends")
        )
        return source

    source = ingest_events(0, 2**63 - 1)
    assert_rows_equal(
        trends.read_trend_table(spark, data.path("trends")),
        [("a", "t", None, 1, AS_OF)],
    )
    paths = data.path("totals"), data.path("state")
    totals.start_artist_totals(
        spark, source, *paths, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert_rows_equal(
        totals.read_artist_totals(spark, paths[0]), [("a", 2, None, AS_OF, "t")]
    )

    ingest_events(10, 1)
    ingest_events(16, 2)
    assert trends.read_trend_table(spark, data.path("trends")).first().play_count == 6


def test_live_tracks_match_sql_after_restarts(spark, data, monkeypatch):
    monkeypatch.setattr("playtally.operators.lookups.ROWS_PER_BUCKET", 30)
    history = data.add("listens", awkward_tables()["listens"])
    output = data.path("output")
    run_with_restarts(
        data, totals.start_live_tracks, ["stream_records"], history, output
    )
    result_df = totals.read_live_tracks(spark, output)
    assert_matches_sql(
        result_df, STREAMING_SQL["live_tracks_with_history_stream"], data.root
    )


def test_delivery_lag_matches_sql_after_restarts(spark, data):
    output = data.path("output")
    run_with_restarts(
        data, delivery_lag.start_delivery_lag, ["stream_records", "deliveries"], output
    )
    result_df = delivery_lag.read_delivery_lag(spark, output).drop("due_at")
    assert_matches_sql(result_df, STREAMING_SQL["record_delivery_stream"], data.root)


def test_dedup_matches_sql_after_restarts(spark, data):
    run_with_restarts(data, dedup.start_dedup, ["stream_records"], data.path("output"))
    events_df = dedup.read_deduplicated(spark, data.path("output")).drop("sequence_no")
    sql_without_sequence_no = (
        f"SELECT * EXCLUDE (sequence_no) FROM ({STREAMING_SQL['event_dedup_stream']})"
    )
    assert_matches_sql(events_df, sql_without_sequence_no, data.root)
