"""End-to-end tests from JSON ingestion to the dashboard, on synthetic valid and malformed data."""

import json
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

from playtally.defaults import AS_OF
from playtally.plans.rankings import write_rankings
from playtally.plans.store_totals import StoreTotals
from playtally.sinks.event_store import quarantine_table
from playtally.streaming import consumer, dashboard, event_path, producer
from playtally.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tests.support import assert_rows_equal, run_stream_to_completion, payload, record


def chart(*tracks: str) -> dict:
    entry = {"artist": {"name": "a"}, "listeners": "1", "playcount": 2}
    return {"tracks": {"track": [{"name": track, **entry} for track in tracks]}}


def envelope(track: str, **metadata: str) -> dict:
    data = record(None, payload(artist="a", track=track))["kinesis"]["data"]
    return {"Records": [{"kinesis": {"data": data, **metadata}}]}


def test_mixed_json_files_are_ingested_exactly_once_across_replay(spark, data):
    def run_ingestion() -> None:
        paths = [
            data.path(name)
            for name in ("calls", "polls", "store", "archive", "checkpoint")
        ]
        sink = f"json={data.path('messages')}"
        queries = event_path.start_json_intake(
            spark, *paths[:2], sink, *paths[2:], AVAILABLE_NOW_TRIGGER
        )
        for query in queries:
            query.awaitTermination()

    unsequenced = json.dumps(envelope("bare"))
    sequenced = json.dumps(envelope("once", sequenceNumber="7"))
    data.file(
        "calls/a.jsonl",
        "\n".join(
            [unsequenced, unsequenced, "", "{cut", '{"Records": [null]}', sequenced]
        ),
    )
    data.file("calls/b.json", json.dumps(envelope("indented"), indent=2))
    data.file("polls/a.json", f"{json.dumps(chart('first', 'second'))}\r\n<html>\r\n")
    run_ingestion()
    for commit in Path(data.path("checkpoint")).glob("*/commits/*0*"):
        commit.unlink()
    data.file("calls/later/c.json", f'{sequenced}\n{{"Records": null}}')
    poll_prefix = "7\t2026-10-26T20:00:00\t"
    malformed = json.dumps(chart("never")) + "\njunk"
    data.file(
        "polls/b.json",
        f"{poll_prefix}{json.dumps(chart('third'), indent=2)}\n1{poll_prefix}{malformed}",
    )
    run_ingestion()

    stored_df = event_path.read_events_with_lineage(spark, data.path("store")).select(
        "source", "position", "track"
    )
    expected_envelope_rows = [
        ("envelope", 1, track) for track in ("bare", "bare", "once", "indented")
    ]
    expected_chart_rows = [
        ("chart", 1, "first"),
        ("chart", 2, "second"),
        ("chart", 1, "third"),
    ]
    assert_rows_equal(stored_df, expected_envelope_rows + expected_chart_rows)
    quarantined_df = quarantine_table(
        spark, data.path(f"store/{consumer.QUARANTINE_FOLDER}")
    ).read()
    expected_quarantined = [
        ("bad_envelope", "{cut"),
        ("no_data", None),
        ("no_records", '{"Records": null}'),
    ]
    assert_rows_equal(quarantined_df.select("reason", "raw_data"), expected_quarantined)
    problems_df = producer.read_topic(
        spark, f"json={data.path('messages')}", producer.PROBLEM_TOPIC
    )
    assert_rows_equal(problems_df.select("key"), [("no_tracks",)] * 2)


def test_producer_publishes_to_custom_sink(spark, data):
    class MemorySink:
        def writer(self, messages):
            return messages.writeStream.format("memory").queryName("published")

    poll = {"poll_id": 1, "polled_at": datetime.now(UTC), "http_status": 200}
    source = data.add("chart_polls", [{**poll, "body": json.dumps(chart("first"))}])
    run_stream_to_completion(producer.start_producer, data, source, MemorySink())
    assert_rows_equal(
        spark.table("published").select("topic", "key"), [(producer.EVENT_TOPIC, "a")]
    )


def test_dashboard_shows_current_data_and_refreshes_without_new_records(spark, data):
    timestamp = datetime.now(UTC) - timedelta(seconds=1)
    output_path = Path(data.path("dashboard.json"))
    event = payload(artist="a", track="t", playcount=3, event_type="Playlist Skip")
    delivery = {
        "delivery_id": 1,
        "received_at": timestamp,
        "records": [record("1", event)],
    }
    stream_record = {
        "sequence_no": "1",
        "shard_id": "s",
        "arrived_at": timestamp,
        "payload": event,
    }
    sources = data.add("deliveries", [delivery]), data.add(
        "stream_records", [stream_record]
    )
    paths = map(
        data.path, ("store", "archive", "no-rankings", output_path.name, "state")
    )

    snapshots, deadline = {}, time.monotonic() + 120
    queries = dashboard.start_dashboard(
        spark, *sources, *paths, {"processingTime": "1 second"}
    )
    try:
        while len(snapshots) < 2 and time.monotonic() < deadline:
            document = (
                json.loads(output_path.read_text()) if output_path.exists() else None
            )
            if document and document["sections"]["trending"][0]["amount"]:
                snapshots[document["updated"]] = document["sections"]
            time.sleep(0.01)
    finally:
        for query in queries:
            query.stop()

    _, sections = snapshots.values()
    assert [bar["label"] for bar in sections["trending"]] == [
        "t (a)",
        "-",
        "-",
        "-",
        "-",
    ]
    assert sections["artists"] == [
        {"position": 1, "label": "a", "amount": 3, "source": "sql"}
    ]
    (feed_entry,) = sections["feed"]
    assert (feed_entry["country"], feed_entry["event_class"]) == ("Global", "skip")
    assert "no-rankings" in sections["albums"]["error"]


def test_dashboard_falls_back_to_saved_rankings_when_store_is_missing(spark, data):
    listens_df = data.frame(
        "listens", [{"artist": "Old Hand", "track": "Tune (Live)"}] * 2
    )
    write_rankings(listens_df, data.path("rankings"))
    paths = [
        data.path(name) for name in ("no-log", "no-store", "rankings", "dashboard.json")
    ]
    dashboard.Dashboard(spark, *paths).publish()
    result = dashboard.read_dashboard(spark, paths[-1]).select(
        "section", "label", "amount"
    )
    assert_rows_equal(
        result, [("artists", "Old Hand", 2), ("tracks", "Tune", 2), ("albums", None, 2)]
    )


def test_feed_reflects_added_and_deleted_log_files(spark, data):
    def add_stream_record(shard: str) -> str:
        metadata = {
            "sequence_no": shard,
            "shard_id": shard,
            "arrived_at": AS_OF - timedelta(hours=1),
        }
        return data.add(
            "stream_records", [{**metadata, "payload": payload(track=shard)}]
        )

    def publish_and_read_feed() -> list[str]:
        publisher.publish(AS_OF)
        return [
            row["track"]
            for row in json.loads(Path(output_path).read_text())["sections"]["feed"]
        ]

    log_path = add_stream_record("a")
    output_path = data.path("dashboard.json")
    publisher = dashboard.Dashboard(
        spark, log_path, data.path("no-store"), data.path("none"), output_path
    )
    assert publish_and_read_feed() == ["a"]
    add_stream_record("b")
    assert publish_and_read_feed() == ["a", "b"]
    Path(log_path, "part-0.parquet").unlink()
    assert publish_and_read_feed() == ["b"]


def test_store_totals_stay_consistent_across_redeliveries(spark, data):
    def ingest_delivery(delivery_id: int, offset_minutes: int, *events: tuple) -> None:
        records = [
            record(key, payload(artist=artist, playcount=count))
            for key, artist, count in events
        ]
        delivery = {
            "delivery_id": delivery_id,
            "received_at": AS_OF + timedelta(minutes=offset_minutes),
        }
        source = data.add("deliveries", [{**delivery, "records": records}])
        run_stream_to_completion(
            consumer.start_consumer,
            data,
            source,
            data.path("store"),
            data.path("archive"),
        )

    totals = StoreTotals(spark, data.path("store"))
    ingest_delivery(1, 0, ("1", "a", 5), ("2", "b", 7), ("3", "b", None), ("4", "c", 1))
    assert_rows_equal(totals.current(), [("a", 1, 5), ("b", 2, 7), ("c", 1, 1)])
    ingest_delivery(2, 1, ("2", "a", 2**63 - 1), ("4", None, 3), (None, None, 3))
    ingest_delivery(3, -1, ("1", "overtaken", 9))
    for _ in range(2):
        assert_rows_equal(
            totals.current(), [("a", 2, 2**63 + 4), ("b", 1, None), (None, 2, 6)]
        )
