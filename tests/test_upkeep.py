"""Test day close, event expiry and song catalog updates using synthetic events."""

import json
from datetime import date
from pathlib import Path

import pytest

from playtally.plans import day_close, expiry, lake, songs
from playtally.plans.sql_requests import ask_lake
from playtally.sinks.archive import read_latest_archived_events, read_archive
from playtally.sinks.event_store import read_events
from playtally.sinks.tables import KeyedTable, list_superseded
from playtally.sources import files
from playtally.streaming.consumer import start_consumer
from tests.support import (
    assert_rows_equal,
    at,
    run_stream_to_completion,
    payload,
    record,
    collect_rows,
)

LAST_DAY = date(2026, 10, 25)


class SimulatedCrash(Exception):
    """Raised to simulate a job failing partway through a run."""


@pytest.fixture
def places(data) -> tuple[str, str]:
    return data.path("store"), data.path("archive")


@pytest.fixture
def consume(data, places):
    def consume_delivery(delivery_id: int, day: int, **playcounts: int) -> None:
        events = {
            key: payload(artist="a", playcount=n, mood="calm")
            for key, n in playcounts.items()
        }
        delivery = {
            "delivery_id": delivery_id,
            "received_at": at(f"2026-10-{day}T12:00"),
        }
        delivery["records"] = [record(key, event) for key, event in events.items()]
        run_stream_to_completion(
            start_consumer, data, data.add("deliveries", [delivery]), *places
        )

    consume_delivery(1, 24, once=1, twice=2, moved=4)
    consume_delivery(2, 24, twice=20)
    consume_delivery(3, 25, moved=40, late=8)
    return consume_delivery


def assert_totals(spark, places, expected: dict[int, tuple]) -> None:
    rows = [(date(2026, 10, day), "a", *totals) for day, totals in expected.items()]
    expected_rows = [(source, *row) for source in ("archive", "store") for row in rows]
    assert_rows_equal(day_close.compute_daily_totals(spark, *places), expected_rows)


def list_data_files(root: str) -> set[Path]:
    return {
        path
        for name in ("store", "archive")
        for path in Path(root, name).rglob("part-*")
    }


def test_day_close_deduplicates_events_and_skips_open_days(
    spark, data, places, consume
):
    consume(4, 26, late=80)
    consume(5, 26, late=80)
    result_df = ask_lake(
        spark, "SELECT sum(playcount) FROM lake_events", places[1], data.path("sql")
    )
    assert_rows_equal(result_df, [("141",)])
    open_day_files = {
        path for path in list_data_files(data.root) if "day=26" in path.parts
    }

    report = day_close.close_days(spark, *places, LAST_DAY)
    assert report["before"] == dict.fromkeys(
        ["store", "archive"], {"files": 5, "rows": 8}
    )
    assert report["after"] == {
        "store": {"files": 1, "rows": 4},
        "archive": {"files": 4, "rows": 5},
    }
    assert report["differing_days"] == report["reclaimable"] == []
    assert_totals(spark, places, {24: (2, 21), 25: (1, 40), 26: (1, 80)})
    assert_rows_equal(
        read_latest_archived_events(spark, places[1]).select("extra"),
        [('{"mood":"calm"}',)] * 4,
    )

    files_after_close = list_data_files(data.root)
    day_close.close_days(spark, *places, LAST_DAY)
    assert open_day_files <= files_after_close == list_data_files(data.root)


def test_interrupted_day_close_can_be_retried_and_consumer_resumes(
    spark, data, places, consume, monkeypatch, new_run
):
    write_text = files.write_text

    def crash_on_second_day(session, path, text):
        if "day=25" in path:
            raise SimulatedCrash
        write_text(session, path, text)

    original_files = list_data_files(data.root)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_text", crash_on_second_day)
        day_close.close_days(spark, *places, LAST_DAY)
    assert_totals(spark, places, {24: (2, 21), 25: (2, 48)})

    new_run()
    assert day_close.close_days(spark, *places, LAST_DAY)["reclaimable"]
    assert original_files <= list_data_files(data.root)
    for commit in Path(data.path("checkpoint/commits")).glob("*2*"):
        commit.unlink()
    consume(4, 26, once=10)
    assert_totals(spark, places, {24: (1, 20), 25: (2, 48), 26: (1, 10)})

    unarchived_source = data.add(
        "music_events", [{"event_id": "x", "processed_at": "2026-10-23"}]
    )
    lake.load_store(spark, unarchived_source, places[0])
    report = day_close.close_days(spark, *places, date(2026, 10, 26))
    assert report["differing_days"] == ["2026-10-23"]
    assert read_archive(spark, places[1]).count() == 4


def test_consumer_closes_previous_day_on_date_rollover(spark, data, places, capsys):
    for day in (24, 25, 26):
        records = [
            record(key, payload(artist="a", playcount=1))
            for key in ("moving", str(day))
        ]
        delivery = {
            "delivery_id": day,
            "received_at": at(f"2026-10-{day}"),
            "records": records,
        }
        run_stream_to_completion(
            day_close.start_closing_consumer,
            data,
            data.add("deliveries", [delivery]),
            *places,
        )
    assert_totals(spark, places, {24: (1, 1), 25: (1, 1), 26: (2, 2)})
    assert (
        len(list_data_files(data.root) - set(Path(places[0], "progress").rglob("*")))
        == 3 + 1
    )
    list_superseded(spark, places[0])
    assert not capsys.readouterr().out


def test_expiry_archives_missing_events_exactly_once_after_crash(
    spark, data, places, monkeypatch
):
    times = dict.fromkeys(["same", "changed", "missing"], "2026-10-24") | {
        "new": "2026-10-25"
    }
    events = [
        {"event_id": key, "processed_at": time, "playcount": 5, "country": "Veldoria"}
        for key, time in {**times, "untimed": "soon"}.items()
    ]
    lake.load_store(spark, data.add("music_events", events), places[0])
    archived_files = {
        Path(data.file(f"archive/2026/10/24/{key}.json", text)): text
        for key, count in {"same": 5, "changed": 6}.items()
        if (text := json.dumps({"event_id": key, "playcount": count}))
    }

    def simulate_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "upsert", simulate_crash)
        expiry.expire_events(spark, *places, at("2026-10-25"))
    assert read_events(spark, places[0]).count() == 5

    outcomes_df = expiry.expire_events(spark, *places, at("2026-10-25"))
    expected = [("dropped", 5)] * 3 + [("kept", 5)] * 2
    assert_rows_equal(outcomes_df.select("outcome", "playcount"), expected)
    assert_rows_equal(
        read_events(spark, places[0]).select("event_id"), [("new",), ("untimed",)]
    )
    newly_archived_df = read_archive(spark, places[1]).select(
        "event_id", "folder", "country"
    )
    assert_rows_equal(
        newly_archived_df,
        [(key, "2026/10/24", "Veldoria") for key in ("changed", "missing")],
    )
    assert {path: path.read_text() for path in archived_files} == archived_files


def test_catalog_rerun_upserts_songs_with_stable_ids(spark, data):
    def run_catalog_update(*listens: tuple) -> dict:
        rows = [dict(zip(("artist", "track", "album"), listen)) for listen in listens]
        sources = data.add("listens", rows), data.add("music_events", []), polls
        catalog_df = songs.update_catalog(spark, *sources, data.path("catalog"))
        return {row[:2]: row[2:] for row in collect_rows(catalog_df)}

    entries = [
        {"name": "c", "artist": {"name": "ab"}, "duration": duration}
        for duration in ("201", 7)
    ]
    poll = {
        "poll_id": 1,
        "chart_id": 1,
        "polled_at": at("2026-10-24"),
        "http_status": 200,
    }
    polls = data.add(
        "chart_polls", [{**poll, "body": json.dumps({"tracks": {"track": entries}})}]
    )
    first = run_catalog_update(("ab", "c", "Z"), ("ab", "c", "Y"), ("ab", "", "X"))
    second = run_catalog_update(("a", "bc", ""), ("ab", "c", "Z"))
    song_id = first["ab", "c"][0]
    assert first == {("ab", "c"): (song_id, "Y", 201, None, 2, 0, 1)}
    assert second["ab", "c"] == (song_id, "Z", 201, None, 3, 0, 1)
    assert second["a", "bc"][0] != song_id and second["a", "bc"][1:] == (
        None,
        None,
        None,
        1,
        0,
        0,
    )
