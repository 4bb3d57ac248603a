"""Small tables of edge cases that stress-test the queries.

All content, including the corrupted text, is synthetic. Values are drawn from short lists and
timestamps from coarse intervals, so ties and range boundary values are common. Each table is
skewed: one hot key holds about a third of the rows.
"""

import base64
import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone
from functools import cache

from playtally.defaults import AS_OF
from tests.support import at, record

ARTISTS = [
    *(
        None,
        "",
        " ",
        "Unknown",
        "NA",
        "null",
        "0417",
        "a,b",
        'say "hi"',
        "back\\slash\\",
    ),
    *(
        "two\nlines",
        "\U0001f3b8 Band",
        "Ａ wide",
        "Café Lantern",
        "cafe\u0301  LANTERN ",
    ),
    *("Marble Foxes", "Marble Foxs", "Marble Boxs", "Short", "Shorts"),
]
TRACKS = [
    None,
    "",
    "One",
    "one",
    "Two (Live) (Edit)",
    "A title that runs on (Mix)",
    "x\r\ny",
]
HOT_ARTIST = "Big Star"
COUNTS = [None, 0, -3, 1, 7, 7, 40, 2**33]
JSON_COUNTS = [
    *COUNTS,
    "12",
    "-5.9",
    1200.75,
    "",
    "many",
    " 4",
    True,
    [1],
    10**20,
    "9" * 20,
]
EVENT_TYPES = [
    None,
    "",
    " ",
    "Stream Play",
    "Skip",
    "skip",
    "Playlist Skip",
    "Unlike",
    "Purchase",
]
LATENCIES = [
    None,
    float("nan"),
    float("inf"),
    -2.5,
    0.0,
    10.0,
    10.0,
    10.01,
    10.02,
    31.0,
    900.0,
]
MALFORMED_JSON = [
    "",
    "null",
    "17",
    '"text"',
    "[{}]",
    "{'a': 1}",
    '{"artist": "cut',
    '{"a": 1} tail',
]


@cache
def awkward_tables() -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(7)
    records = _generate_stream_records(rng)
    return {
        "listens": _generate_listens(rng),
        "listen_files": _generate_listen_files(rng),
        "chart_polls": _generate_chart_polls(rng),
        "stream_records": records,
        "deliveries": _generate_deliveries(rng, records),
        "music_events": _generate_music_events(rng),
        "lake_objects": _generate_lake_objects(rng),
        "stream_performance": _generate_stream_performance(rng),
    }


class _RandomDataGenerator(random.Random):
    def skewed(self, hot_value, other_values):
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def artist(self):
        return self.skewed(HOT_ARTIST, ARTISTS)

    def recent(self) -> datetime:
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1, 120_000]))
        return AS_OF - timedelta(minutes=5 * self.randint(-1, 8)) + jitter

    def time_text(self) -> str | None:
        near_dst_change = at("2026-10-25T00:00") + timedelta(
            minutes=30 * self.randint(-3, 4)
        )
        ts = self.skewed(near_dst_change, [self.recent()])
        offset_ts = ts.astimezone(timezone(timedelta(hours=13, minutes=45)))
        naive_ts = ts.replace(tzinfo=None)
        parseable = [
            naive_ts.isoformat(),
            f"{naive_ts}Z",
            ts.isoformat(),
            offset_ts.isoformat(),
        ]
        return self.choice(
            parseable * 4 + [None, "", "soon", "2026-02-30", "2026-10-26", "2026"]
        )

    def event(self) -> dict:
        fields = {
            "timestamp": self.time_text(),
            "artist": self.choice([self.artist()] * 9 + [311]),
            "track": self.choice(TRACKS),
            "listeners": self.choice(JSON_COUNTS),
            "playcount": self.choice(JSON_COUNTS),
            "sent_time": self.choice(
                [1793048100, 1793048100.000005, "1793048400.5", "soon", None]
            ),
            "country": self.choice([None, "", "Veldoria"]),
            "event_type": self.choice(EVENT_TYPES),
            "Artist": {"track": "nested"},
        }
        return {name: value for name, value in fields.items() if self.random() < 0.85}

    def document(self, fields: dict) -> str:
        if self.random() < 0.12:
            return self.choice([*MALFORMED_JSON, "{}"])
        return json.dumps(
            fields, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )


def _generate_listens(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for _ in range(260):
        listener_id = rng.skewed(1, [None, *range(2, 40)])
        listened_at = rng.choice([at("1970-01-01")] + [at("2026-10-25T22:30")] * 20)
        listened_at -= timedelta(days=rng.choice([0, 1, 2, 3, 7, 15, 16, 30]))
        for _ in range(rng.randint(1, 6)):
            listened_at += timedelta(
                seconds=rng.choice([0, 60, 1800, 1800, 1801, 3600])
            )
            row = {
                "listener_id": listener_id,
                "listened_at": listened_at if rng.random() < 0.95 else None,
                "artist": rng.artist(),
                "track": rng.choice(TRACKS),
                "album": rng.choice(
                    [None, "", "First", "The Rather Long Album Title (Deluxe)"]
                ),
                "export_day": AS_OF.date() - timedelta(days=rng.randint(0, 5)),
            }
            rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_listen_files(rng: _RandomDataGenerator) -> list[dict]:
    values_by_column = {
        "Listener": ["17", "-4", "007", "guest", " 5", "9" * 20, ""],
        "Time": [
            "2026-10-01",
            "2026-10-01 08:00:00.5+02:00",
            "2026-10-01T25:00:00",
            "",
        ],
        "Rating": ["1", "2.5", ""],
        "Loved": ["TRUE", "false"],
    }
    headers = [
        ["Listener", "Artist", "Track", "Album", "Time"],
        ["Album", "Rating", "Track", "Artist", "Loved", "Artist"],
        ["artist", "Track", " Album"],
        [],
    ]
    rows = []
    for i in range(24):
        header, buffer = rng.choice(headers), io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerows([[], header] if i % 5 == 0 else [header])
        for _ in range(rng.choice([0, 1, 3, 25]) if header else 0):
            fields = [
                rng.choice(values_by_column.get(name, ARTISTS)) for name in header
            ]
            writer.writerow(rng.choice([fields] * 5 + [fields[:2], [*fields, ""], []]))
        rows.append(
            {
                "file_path": f"uploads/{i}" + rng.choice([".csv"] * 6 + [".csv.tmp"]),
                "landed_at": AS_OF,
                "body": rng.choice(["", "\ufeff"]) + buffer.getvalue(),
            }
        )
    return rows


def _generate_chart_polls(rng: _RandomDataGenerator) -> list[dict]:
    def generate_entry():
        valid_entry = {
            "name": rng.choice(["One", "one", "", "Two"]),
            "artist": {"name": rng.skewed(HOT_ARTIST, ["", "a,b"])},
            "listeners": rng.choice(["4", 5]),
            "playcount": rng.choice([str(rng.randint(0, 900)), rng.randint(-5, 900)]),
            "url": "https://charts.example/1",
        }
        invalid_fields = [
            {"name": 7},
            {"name": None},
            {"artist": "flat"},
            {"listeners": "-4"},
        ]
        invalid_fields += [{"playcount": value} for value in ("", "12,408", 12.0)]
        return rng.choice(
            [valid_entry] * 12 + [None, {**valid_entry, **rng.choice(invalid_fields)}]
        )

    def generate_body():
        chart = json.dumps(
            {"tracks": {"track": [generate_entry() for _ in range(rng.randint(0, 6))]}}
        )
        return rng.choice(
            [chart] * 12 + [None, chart[:-1], '{"tracks": {"track": {}}}', "<html>"]
        )

    return [
        {
            "poll_id": poll_id,
            "chart_id": rng.skewed(1, [2, 3, 4]),
            "polled_at": rng.recent() - timedelta(hours=rng.choice([0, 0, 1, 5, 44])),
            "http_status": rng.choice([200] * 6 + [399, 400, None]),
            "body": generate_body(),
        }
        for poll_id in range(150)
    ]


def _generate_stream_records(rng: _RandomDataGenerator) -> list[dict]:
    hot_track = {"artist": HOT_ARTIST, "track": "One"}
    duplicate_event = {"timestamp": "2026-10-26T21:00:00Z", **hot_track, "playcount": 2}
    rows = []
    for sequence_no in rng.sample(range(1000), 400):
        shard_id = rng.skewed("hot", ["quiet", "second", "third"])
        payload = rng.document(rng.skewed(duplicate_event, [rng.event()]))
        rows.append(
            {
                "sequence_no": str(sequence_no),
                "shard_id": shard_id,
                "arrived_at": rng.recent() - timedelta(hours=2 * (shard_id == "quiet")),
                "partition_key": rng.artist() or "",
                "payload": rng.choice(
                    [payload.encode()] * 25 + [b'{"venue": "Caf\xe9"}']
                ),
            }
        )
    return rows


def _generate_deliveries(rng: _RandomDataGenerator, records: list[dict]) -> list[dict]:
    def generate_record():
        source = rng.skewed(records[0], records)
        encoded = base64.b64encode(source["payload"]).decode()
        data = rng.choice(
            [encoded] * 9 + [None, encoded[:-1], f"{encoded[:5]}\n*{encoded[5:]}"]
        )
        sequence_no = rng.choice([source["sequence_no"]] * 9 + [None, "stranger"])
        return rng.choice([record(sequence_no, data)] * 15 + [None, {"kinesis": None}])

    return [
        {
            "delivery_id": delivery_id,
            "received_at": rng.recent(),
            "records": (
                [generate_record() for _ in range(rng.randint(0, 9))]
                if delivery_id % 20
                else None
            ),
        }
        for delivery_id in rng.sample(range(120), 120)
    ]


def _generate_music_events(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for i in range(400):
        new_event = {
            "event_timestamp": rng.time_text(),
            "artist": rng.artist(),
            "track": rng.choice(TRACKS),
            "listeners": rng.choice(COUNTS),
            "playcount": rng.choice(COUNTS),
            "sent_time": rng.choice([None, 1.5, 2.5]),
            "country": rng.choice([None, "", "Global", "Veldoria", "veldoria"]),
            "event_type": rng.choice([*EVENT_TYPES, "Like", "Add to Playlist"]),
        }
        metadata = {
            "event_id": f"id-{i}",
            "processed_at": rng.time_text(),
            "latency_ms": rng.choice(LATENCIES),
        }
        rows.append(
            {**rng.skewed(rng.choice(rows[:6] or [new_event]), [new_event]), **metadata}
        )
    return rows


def _generate_lake_objects(rng: _RandomDataGenerator) -> list[dict]:
    partitions = [
        "2026/10/16",
        "2026/10/17",
        "2026/10/23",
        "2026/10/24",
        "2026/02/30",
        "loose",
    ]
    rows = []
    for i in range(200):
        metadata = {
            "event_id": rng.skewed(
                "id-399", [None, "", *(f"id-{n}" for n in range(370, 430))]
            ),
            "processed_at": rng.time_text(),
            "latency_ms": rng.choice([None, 4, 12.25, "-3.5", "slow"]),
        }
        suffix = rng.choice([".json"] * 15 + [".json.tmp"])
        rows.append(
            {
                "object_path": f"lake/{rng.choice(partitions)}/{i}{suffix}",
                "modified_at": AS_OF - timedelta(days=rng.randint(0, 2)),
                "body": rng.document({**rng.event(), **metadata}),
            }
        )
    return rows


def _generate_stream_performance(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for sample_id in range(500):
        measured_at = rng.skewed(
            AS_OF, [rng.recent() - timedelta(seconds=rng.choice([0, 5, 3600]))]
        )
        rows.append(
            {
                "sample_id": sample_id,
                "measured_at": measured_at if rng.random() < 0.95 else None,
                "shard_id": rng.skewed("hot", [None, "", "second", "third"]),
                "latency_ms": rng.choice(LATENCIES),
            }
        )
    constant_load_samples = [("one load", AS_OF, 1.0), ("one load", AS_OF, 2.0)]
    constant_latency_samples = [
        ("flat", AS_OF, 0.1),
        ("flat", AS_OF - timedelta(days=1), 0.1),
    ]
    for shard_id, measured_at, latency in (
        constant_load_samples + constant_latency_samples
    ):
        sample = {
            "measured_at": measured_at,
            "shard_id": shard_id,
            "latency_ms": latency,
        }
        rows.append({"sample_id": len(rows), **sample})
    return rows
