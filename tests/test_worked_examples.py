"""Test reports against hand-calculated results on small synthetic datasets."""

import json
from datetime import date, timedelta

import pytest

from playtally.defaults import AS_OF
from playtally.plans import (
    backlog,
    charts,
    deliveries,
    latency,
    listen_charts,
    stream_log,
)
from tests.support import assert_rows_equal, at, payload, record


def clock(time_of_day: str):
    return at(f"2026-10-24T{time_of_day}")


@pytest.fixture
def polls(data):
    """Build polls for two charts.

    Chart 1 returns tracks x and y, fails twice, returns only y, then returns both the next day.
    Chart 2 returns x and y, then fails with an empty track list.
    """
    responses = [
        (1, clock("10:00"), 200, {"x": 100, "y": 50}),
        (1, clock("11:00"), None, {}),
        (1, clock("12:00"), 503, {"x": 999}),
        (1, clock("13:00"), 200, {"y": 70}),
        (1, at("2026-10-25T09:00"), 200, {"x": 130, "y": 60}),
        (2, clock("10:30"), 200, {"x": 5, "y": 4}),
        (2, clock("11:30"), 200, {}),
    ]
    rows = []
    for poll_id, (chart_id, polled_at, status, playcounts) in enumerate(responses, 1):
        tracks = [
            {"name": t, "artist": {"name": "a"}, "playcount": n}
            for t, n in playcounts.items()
        ]
        poll = {"poll_id": poll_id, "chart_id": chart_id, "polled_at": polled_at}
        body = json.dumps({"tracks": {"track": tracks}})
        rows.append({**poll, "http_status": status, "body": body})
    return data.frame("chart_polls", rows)


def test_chart_run_ends_on_missing_track_but_not_on_failed_poll(polls):
    expected = [
        (1, "a", "x", 1, clock("10:00"), clock("13:00"), 1, 1),
        (1, "a", "x", 2, at("2026-10-25T09:00"), None, 1, 1),
        (1, "a", "y", 1, clock("10:00"), None, 3, 1),
        (2, "a", "x", 1, clock("10:30"), None, 1, 1),
        (2, "a", "y", 1, clock("10:30"), None, 1, 2),
    ]
    assert_rows_equal(charts.find_chart_runs(polls), expected)


def test_outage_lasts_until_next_valid_poll(polls):
    expected = [
        (2, 1, clock("11:00"), clock("13:00"), 2, 1),
        (7, 2, clock("11:30"), None, 1, 0),
    ]
    assert_rows_equal(charts.find_outages(polls), expected)


def test_daily_growth_ignores_playcount_decreases(polls):
    growth_df = (
        charts.compute_daily_growth(polls)
        .filter("chart_id = 1")
        .drop("chart_id", "artist")
    )
    first_day = date(2026, 10, 24)
    second_day = date(2026, 10, 25)
    expected = [("x", first_day, 1, 100, 0), ("x", second_day, 1, 130, 30)]
    assert_rows_equal(
        growth_df, [*expected, ("y", first_day, 2, 70, 20), ("y", second_day, 1, 70, 0)]
    )


def test_consensus_uses_last_valid_daily_poll_per_chart(polls):
    consensus_df = (
        charts.build_consensus_chart(polls)
        .filter("poll_day = '2026-10-24'")
        .drop("poll_day", "artist")
    )
    assert_rows_equal(consensus_df, [(1, "y", 10 + 9, 2, 1), (2, "x", 10, 1, 1)])


def test_weekly_chart_rolls_over_at_local_midnight_and_flags_reentries(data):
    # 23:30 UTC on Sunday the 11th is Monday in Dublin.
    artists_by_time = {
        "2026-10-05T12:00": "aab",
        "2026-10-11T23:30": "b",
        "2026-10-19T12:00": "aab",
    }
    rows = [
        {"artist": name, "listened_at": at(time)}
        for time in artists_by_time
        for name in artists_by_time[time]
    ]
    expected = [
        (date(2026, 10, 5), 1, "a", 2, None, 1, 1, "new"),
        (date(2026, 10, 5), 2, "b", 1, None, 2, 1, "new"),
        (date(2026, 10, 12), 1, "b", 1, 2, 1, 2, "up"),
        (date(2026, 10, 19), 1, "a", 2, None, 1, 2, "return"),
        (date(2026, 10, 19), 2, "b", 1, 1, 1, 3, "down"),
    ]
    assert_rows_equal(
        listen_charts.build_weekly_chart(data.frame("listens", rows)), expected
    )


def test_adjacent_high_latency_windows_merge_into_one_incident(data):
    window = latency.INCIDENT_SLOT
    start = clock("10:00")
    latencies = [
        10,
        10,
        500,
        900,
        10,
        10 * latency.INCIDENT_THRESHOLD_FACTOR,
        10,
        700,
        10,
    ]
    rows = [
        {
            "shard_id": "s",
            "measured_at": start + index * window,
            "latency_ms": latency_ms,
        }
        for index, latency_ms in enumerate(latencies)
    ]
    expected = [
        ("s", start + 2 * window, start + 4 * window, 2, 900.0, 10.0),
        ("s", start + 7 * window, start + 8 * window, 1, 700.0, 10.0),
    ]
    assert_rows_equal(
        latency.detect_incidents(data.frame("stream_performance", rows)), expected
    )


def test_feed_reads_earliest_records_in_lookback_window_with_fallback_for_idle_shards(
    data,
):
    def make_stream_record(sequence_no: int, shard_id: str, seconds_ago: int) -> dict:
        record_key = {"sequence_no": str(sequence_no), "shard_id": shard_id}
        event = payload(timestamp=f"{sequence_no:02}") if sequence_no != 20 else b"junk"
        return {
            **record_key,
            "arrived_at": AS_OF - timedelta(seconds=seconds_ago),
            "payload": event,
        }

    busy_records = [
        make_stream_record(sequence_no, "busy", 301 - sequence_no)
        for sequence_no in range(25)
    ]
    idle_records = [
        make_stream_record(50, "quiet", 9_000),
        make_stream_record(60, "quiet", -1),
    ]
    feed_df = stream_log.get_latest_feed(
        data.frame("stream_records", busy_records + idle_records), AS_OF
    )
    expected = enumerate(map(str, [50, *range(19, 0, -1)]), 1)
    assert_rows_equal(feed_df.select("position", "sequence_no"), expected)


@pytest.fixture
def stream_and_calls(data):
    """Build stream records and their deliveries.

    Record 1 is delivered twice, record 2 is delivered late and corrupted, and record 3 is never
    delivered. Record 4 is malformed and is delivered before its arrival time.
    """
    arrivals = {"1": "10:00:10", "2": "10:00:30", "3": "10:01:00", "4": "10:01:20"}
    records = [
        {
            "sequence_no": key,
            "shard_id": "s",
            "arrived_at": clock(time),
            "payload": b"{}",
        }
        for key, time in arrivals.items()
    ]
    records[-1]["payload"] = b"junk"
    delivered_by_time = {
        "10:00:50": [record("4", b"junk")],
        "10:01:00": [record("1", b"{}")],
        "10:03:59": [record("1", b"{}"), record("2", "?!x"), record("unknown", b"{}")],
    }
    delivery_rows = [
        {
            "delivery_id": delivery_id,
            "received_at": clock(time),
            "records": delivered_by_time[time],
        }
        for delivery_id, time in enumerate(delivered_by_time)
    ]
    return data.frame("stream_records", records), data.frame(
        "deliveries", delivery_rows
    )


def test_funnel_assigns_one_outcome_per_valid_record(stream_and_calls):
    assert_rows_equal(
        deliveries.compute_hourly_funnel(*stream_and_calls),
        [(clock("10:00"), 4, 3, 1, 1, 1, 1, 2 / 3)],
    )


def test_backlog_counts_pending_records_at_end_of_each_minute(stream_and_calls):
    expected = [
        ("s", clock("10:00"), 2, 0, 0, 2, 50_000.0),
        ("s", clock("10:01"), 2, 2, 1, 1, 90_000.0),
        ("s", clock("10:02"), 0, 0, 0, 1, 150_000.0),
        ("s", clock("10:03"), 0, 1, 0, 0, 0.0),
    ]
    assert_rows_equal(backlog.backlog(*stream_and_calls), expected)
