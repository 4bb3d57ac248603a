"""Test the consumer and store/archive maintenance with synthetic valid and malformed events."""

import base64
import json
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from playtally.defaults import AS_OF
from playtally.plans import lake
from playtally.plans.deliveries import backfill
from playtally.plans.events import clean_store
from playtally.plans.repairs import replay_quarantine
from playtally.plans.sql_requests import ask_lake
from playtally.plans.trending import trending_in_store
from playtally.sinks.archive import read_archive
from playtally.sinks.event_store import event_store, quarantine_table, read_events
from playtally.sources.tables import SCHEMAS
from playtally.streaming import consumer
from tests.support import assert_rows_equal, run_stream_to_completion, payload, record

EVENT = payload(artist="Marble Foxes", track="One", playcount="600", venue={"hall": 2})


def add_delivery(
    data, delivery_id: int, records: list | None, minutes_ago: int = 0
) -> str:
    received_at = AS_OF - timedelta(minutes=minutes_ago)
    delivery = {
        "delivery_id": delivery_id,
        "received_at": received_at,
        "records": records,
    }
    return data.add("deliveries", [delivery])


def consume(data, source) -> None:
    run_stream_to_completion(
        consumer.start_consumer, data, source, data.path("store"), data.path("archive")
    )


def test_consumer_writes_valid_records_to_both_sinks_and_quarantines_invalid(
    spark, data
):
    consume(
        data,
        add_delivery(data, 1, [record("8", "not-valid-base64"), record("9", EVENT)]),
    )

    columns = ["event_id", "processed_at", "playcount", "latency_ms", "extra"]
    expected = [("seq-9", "2026-10-26T21:00:00", 600, None, '{"venue":{"hall":2}}')]
    assert_rows_equal(read_events(spark, data.path("store")).select(columns), expected)
    assert_rows_equal(
        read_archive(spark, data.path("archive")).select(columns), expected
    )
    assert Path(data.path("archive/year=2026/month=10/day=26")).is_dir()
    quarantine = quarantine_table(
        spark, data.path(f"store/{consumer.QUARANTINE_FOLDER}")
    )
    assert_rows_equal(
        quarantine.read(), [(1, 1, "8", "bad_base64", "not-valid-base64", AS_OF)]
    )


def test_empty_deliveries_write_nothing(data):
    add_delivery(data, 1, [])
    consume(data, add_delivery(data, 2, None))
    assert (
        not Path(data.path("store")).exists()
        and not Path(data.path("archive")).exists()
    )


def test_consumer_recovers_from_failure_between_store_and_archive_writes(
    spark, data, monkeypatch
):
    def fail_archive_write(*_):
        raise ConnectionError("The archive is down.")

    source = add_delivery(data, 1, [record("9", EVENT)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(consumer, "add_to_archive", fail_archive_write)
        consume(data, source)
    assert read_events(spark, data.path("store")).count() == 1

    consume(data, source)
    assert event_store(spark, data.path("store")).versions().count() == 1
    assert read_archive(spark, data.path("archive")).count() == 1


def test_consumer_accepts_streaming_dataframe_and_logs_progress(spark, data):
    payloads = [payload(sent_time=AS_OF.timestamp() - seconds) for seconds in (1, 2)]
    source_dir = add_delivery(
        data, 1, [record("1", payloads[0]), record("2", payloads[1]), None]
    )
    consume(data, spark.readStream.schema(SCHEMAS["deliveries"]).parquet(source_dir))
    (stats,) = consumer.read_progress(spark, data.path("store")).collect()
    assert (stats.records, stats.stored, stats.quarantined, stats.mean_latency_ms) == (
        3,
        2,
        1,
        1500,
    )
    assert stats.records_per_second == pytest.approx(3 / stats.seconds)


def test_trending_uses_only_latest_event_version(spark, data):
    def make_play_record(track: str) -> dict:
        return record(track, payload(artist="a", track=track, playcount=1))

    consume(
        data,
        add_delivery(
            data,
            1,
            [make_play_record("too old"), make_play_record("moved in")],
            minutes_ago=60,
        ),
    )
    recent_records = [
        make_play_record("moved in"),
        make_play_record("moved out"),
        make_play_record("stayed"),
    ]
    consume(data, add_delivery(data, 2, recent_records, minutes_ago=5))
    consume(
        data, add_delivery(data, 3, [make_play_record("moved out")], minutes_ago=-5)
    )

    store_path = data.path("store")
    assert_rows_equal(
        trending_in_store(spark, store_path, AS_OF).select("track"),
        zip(["moved in", "stayed"]),
    )
    assert trending_in_store(spark, store_path, AS_OF + timedelta(days=9)).isEmpty()


def test_repeated_backfill_and_late_delivery_do_not_duplicate_events(spark, data):
    stream_record = {
        "sequence_no": "9",
        "shard_id": "s",
        "arrived_at": AS_OF,
        "payload": EVENT,
    }
    log_path = data.add("stream_records", [stream_record])
    deliveries_path = add_delivery(data, 1, [])
    for _ in range(2):
        assert (
            backfill(spark, log_path, deliveries_path, data.path("store")).first().cause
            == "undelivered"
        )
    consume(data, add_delivery(data, 2, [record("9", EVENT)]))
    assert read_events(spark, data.path("store")).count() == 1


def test_quarantine_replay_recovers_only_repairable_payloads(spark, data):
    event = {"artist": "Café Lantern", "track": "One", "playcount": 7}
    text = json.dumps(event, ensure_ascii=False)
    repairable = {
        ("padding",): base64.b64encode(text.encode()).decode().rstrip("="),
        ("encoding",): text.encode("latin-1"),
        ("quotes",): repr(event).encode(),
        ("encoding", "quotes", "wrapping"): repr([event]).encode("latin-1"),
    }
    unrepairable = [
        None,
        "?",
        text[:-1].encode(),
        f"{text} junk".encode(),
        b"[{}, {}]",
        b"[null]",
    ]
    payloads = [*repairable.values(), *unrepairable]
    consume(
        data,
        add_delivery(
            data, 1, [record(str(n), body) for n, body in enumerate(payloads, 1)]
        ),
    )

    quarantine_path = data.path(f"store/{consumer.QUARANTINE_FOLDER}")
    for _ in range(2):
        replayed_df = replay_quarantine(spark, quarantine_path, data.path("store"))
    expected = [
        (1, n, f"seq-{n}", repairs, *event.values())
        for n, repairs in enumerate(repairable, 1)
    ]
    assert_rows_equal(replayed_df, expected)
    assert read_events(spark, data.path("store")).count() == len(repairable)


def test_streamed_and_exported_partitions_are_queryable_as_one_table(spark, data):
    consume(data, add_delivery(data, 1, [record("9", EVENT)]))
    old_events_path = data.add(
        "music_events", [{"event_id": "old", "processed_at": "2026-01-02"}]
    )
    lake.export_store(spark, old_events_path, data.path("archive"))
    sql = "SELECT lake_day, event_id FROM lake_events"
    result = ask_lake(spark, sql, data.path("archive"), data.path("answer"))
    assert_rows_equal(result, [("2026-01-02", "old"), ("2026-10-26", "seq-9")])


def test_clean_store_maps_duplicates_to_retained_event_and_is_idempotent(spark, data):
    timestamps = {
        "b": "2026-10-26T10:00:00+02:00",
        "a": "2026-10-26T09:00:00",
        "c": "soon",
    }
    duplicates = [
        {"event_id": key, "processed_at": timestamps[key], "sent_time": 1}
        for key in timestamps
    ]
    store_path = data.add(
        "music_events", [*duplicates, {"event_id": "x"}, {"event_id": "y"}]
    )

    cleaned_df = clean_store(
        spark, store_path, data.path("cleaned"), data.path("removed")
    )
    assert_rows_equal(
        cleaned_df.select("event_id", "copies"), [("b", 3), ("x", 1), ("y", 1)]
    )
    assert_rows_equal(
        spark.read.parquet(data.path("removed")), [("a", "b"), ("c", "b")]
    )
    clean_store(
        spark, data.path("cleaned"), data.path("again"), data.path("removed-again")
    )
    assert spark.read.parquet(data.path("removed-again")).isEmpty()


def test_clean_store_does_not_overwrite_existing_path(spark, data):
    store_path = data.add("music_events", [{"event_id": "a"}])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        clean_store(spark, store_path, data.root, data.path("removed"))
    assert read_events(spark, store_path).count() == 1


def test_export_overwrites_only_partitions_present_in_input(spark, data):
    def make_event(event_id: str, day: str | None) -> dict:
        return {"event_id": event_id, "processed_at": day}

    initial_events = [
        make_event("kept", "2026-01-02"),
        make_event("gone", "2026-01-03"),
        make_event("untimed", None),
    ]
    source_dir = data.add("music_events", initial_events)
    lake.export_store(spark, source_dir, data.path("archive"))
    data.add("music_events", [make_event("new", "2026-01-03")])
    archived_df = lake.export_store(
        spark, f"{source_dir}/part-1.parquet", data.path("archive")
    )
    expected = [("kept", "2026/01/02"), ("new", "2026/01/03"), ("untimed", "undated")]
    assert_rows_equal(archived_df.select("event_id", "folder"), expected)


@pytest.fixture
def lake_folder(data) -> str:
    event = {"event_id": "a", "artist": "Marble Foxes", "playcount": 5, "mood": "calm"}
    data.file("lake/2026/10/01/a.json", json.dumps(event, indent=4))
    data.file("lake/2026/10/02/anonymous.json", '{"playcount": "many"}')
    data.file("lake/2026/10/02/cut.json", '{"event_id": "c')
    return data.path("lake")


def test_compact_lake_writes_one_file_per_day_partition(spark, data, lake_folder):
    for _ in range(2):
        compacted_df = lake.compact_lake(
            spark, lake_folder, data.path("table"), data.path("rejects")
        )
    expected = [
        (date(2026, 10, 1), 5, '{"mood":"calm"}'),
        (date(2026, 10, 2), None, None),
    ]
    assert_rows_equal(compacted_df.select("lake_day", "playcount", "extra"), expected)
    assert len(list(Path(data.path("table")).glob("lake_day=*/*.parquet"))) == 2
    (rejected,) = (
        lake.rejected_files_table(spark, data.path("rejects")).read().collect()
    )
    assert rejected.object_path.endswith("cut.json") and rejected.reason == "unreadable"


def test_report_does_not_read_files_outside_date_range(spark, lake_folder):
    day = date(2026, 10, 1)
    report_df = lake.report_days(spark, lake_folder, day, day)
    Path(lake_folder, "2026/10/02/anonymous.json").unlink()
    assert_rows_equal(report_df, [(day, "Marble Foxes", 1, 0, 5)])


def test_merge_lake_and_load_store_are_order_independent(spark, data, lake_folder):
    export_path = data.add(
        "music_events", [{"event_id": "a", "track": "lost"}, {"event_id": "b"}]
    )
    for _ in range(2):
        lake.merge_lake(spark, lake_folder, data.path("store"), data.path("rejects"))
        lake.load_store(spark, export_path, data.path("store"))
    events_df = read_events(spark, data.path("store")).select(
        "event_id", "artist", "track"
    )
    assert_rows_equal(events_df, [("a", "Marble Foxes", None), ("b", None, None)])
    reasons_df = (
        lake.rejected_files_table(spark, data.path("rejects")).read().select("reason")
    )
    assert_rows_equal(reasons_df, [("no_event_id",), ("unreadable",)])
