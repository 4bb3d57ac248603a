"""Unit tests for column expressions. All inputs, including malformed ones, are synthetic."""

import base64
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, lit, parse_json, timestamp_seconds, transform

from playtally.functions import documents, events, text, times
from playtally.functions.csv_text import parse_csv_fields, csv_records
from tests.support import at, frame, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that checks a single-column expression against {input: expected} cases."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        input_df = frame(spark, f"value {data_type}", [(value,) for value in cases])
        results = [
            row[0] for row in collect_rows(input_df.select(expression(col("value"))))
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_iso_time_parses_supported_formats_and_defaults_to_utc(check):
    cases = {
        "2026-10-26": at("2026-10-26T00:00"),
        "2026-10-26 08:15:00": at("2026-10-26T08:15"),
        "2026-10-26T08:15:00.5Z": at("2026-10-26T08:15:00.500"),
        "2026-10-26T01:00:00.000001+05:30": at("2026-10-25T19:30:00.000001"),
        "2026-10-26T23:00:00-02:00": at("2026-10-27T01:00"),
    }
    check(times.iso_time, cases)


def test_iso_time_is_stricter_than_timestamp_cast(check):
    malformed = [
        "2026",
        "2026-10",
        "now",
        " 2026-10-26",
        "2026-10-26\n",
        "2026-10-26T08:15",
    ]
    out_of_range = ["2026-02-30", "2026-10-26T24:00:00", "2026-10-26T08:15:00.1234567"]
    check(times.iso_time, dict.fromkeys([None, "", *malformed, *out_of_range]))


def test_local_iso_matches_python_across_dst_transition(check):
    step = timedelta(minutes=30, microseconds=250_000)
    timestamps = [at("2026-10-24T23:00") + i * step for i in range(8)]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC))
    zone = ZoneInfo("Europe/Dublin")
    cases = {ts: ts.astimezone(zone).isoformat() for ts in timestamps}
    check(times.local_iso, cases, "timestamp")


def test_time_bucket_start_floors_pre_epoch_timestamps(check):
    epoch = at("1970-01-01")
    cases = {at("1969-12-31T23:59:59.5"): at("1969-12-31T23:00"), epoch: epoch}
    check(lambda ts: times.time_bucket_start(ts, times.HOUR), cases, "timestamp")


def test_base64_ignores_non_alphabet_characters_and_rejects_bad_padding(check):
    large_payload = bytes(range(256)) * 400
    line_wrapped = base64.encodebytes(large_payload).decode()
    valid_cases = {
        "": b"",
        "e30=": b"{}",
        "e3\r\n*0é=": b"{}",
        line_wrapped: large_payload,
    }
    invalid_cases = dict.fromkeys(
        [None, "e30", "e30==", "e===", "e30=e30=", "not-valid-base64"]
    )
    check(documents.base64_bytes, valid_cases | invalid_cases)


def test_documents_accepts_only_a_single_valid_json_object(spark):
    valid = [
        "{}",
        ' {"a": 1}\n',
        '{"a": {"b": [null]}, "corrupt": 1}',
        '{"a": 1, "a": 2}',
    ]
    invalid = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1} x',
        "{},{}",
        '{"a',
    ]
    input_df = frame(spark, "text string", [(value,) for value in valid + invalid])
    parsed_df = documents.documents(input_df, "text", ["a"])
    assert [row[0] for row in collect_rows(parsed_df.select("text"))] == valid


def test_json_parsing_rejects_injection_into_wrapper(spark, check):
    injections = [
        '{"a":1}],"k":[1',
        '{"a":1}],"ended":true} junk',
        '1],"items":[{"a":1}',
        '{"a":1}]}',
    ]
    injections += [
        '1],"items":[{"_mark":"x"},{"a":1},{"_mark":"x"}]}',
        '{"a":1},{"_mark":"x"}]}',
    ]
    valid_cases = dict.fromkeys(['{"_mark": [1]}', "null"], True)
    check(documents.is_json, dict.fromkeys(injections, False) | valid_cases)
    input_df = frame(spark, "text string", list(zip([*injections, '{"_mark": [1]}'])))
    parsed_df = documents.documents(input_df, "text", ["a"])
    assert collect_rows(parsed_df.select("text")) == [('{"_mark": [1]}',)]


def test_local_iso_round_trips_historical_timestamp(check):
    timestamp = at("1900-01-01")
    check(
        lambda ts: times.iso_time(times.local_iso(ts)),
        {timestamp: timestamp},
        "timestamp",
    )


def test_json_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    input_df = frame(
        spark, "text string", [('{"a": "first", "a": "last", "A": "other"}',)]
    )
    parsed_df = documents.documents(input_df, "text", ["a"])
    assert collect_rows(parsed_df.select(documents.as_text("doc.a"))) == [("last",)]


def test_as_count_truncates_numbers_and_numeric_strings(check):
    valid_cases = {
        "12": 12,
        '"12"': 12,
        "1200.75": 1200,
        '"-5.9"': -5,
        "1e3": 1000,
        '"007"': 7,
    }
    boundary_cases = {str(2**63 - 1): 2**63 - 1, str(2**63): None, f'"{2**63}"': None}
    invalid_cases = dict.fromkeys(
        ["null", "true", '""', '" 4"', '"1e3"', '"many"', "[1]"]
    )
    check(
        lambda value: documents.as_count(parse_json(value)),
        valid_cases | boundary_cases | invalid_cases,
    )


def test_as_integer_accepts_only_integers_and_digit_strings(check):
    invalid_cases = dict.fromkeys(['"-3"', "12.0", '"12,408"', '""', "null"])
    cases = {"12": 12, "-3": -3, '"0012"': 12, **invalid_cases}
    check(lambda value: documents.as_integer(parse_json(value)), cases)


def test_latency_rounds_halves_away_from_zero(check):
    received_at = timestamp_seconds(lit(100))
    cases = {
        "99.5": 500.0,
        '"99.999995"': 0.01,
        "100.000005": -0.01,
        '"soon"': None,
        "null": None,
    }
    check(
        lambda sent_time: events.latency_ms(received_at, parse_json(sent_time)), cases
    )


def test_event_class_uses_first_matching_keyword(check):
    keyword_cases = {
        "Playlist Skip": "skip",
        "Like": "like",
        "Add to Playlist": "playlist",
    }
    default_cases = dict.fromkeys([None, "", "skip", "Unlike", "Stream Play"], "play")
    check(
        events.event_class, {**keyword_cases, "Purchase": "purchase", **default_cases}
    )


def test_folded_normalizes_only_case_whitespace_and_unicode_form(check):
    cases = {
        " CAFE\u0301 \t\nLantern ": "café lantern",
        "A.B!": "a.b!",
        " ": "",
        None: None,
    }
    check(text.folded, cases)


def test_shorten_title_strips_parenthetical_suffix_and_truncates_by_code_point(check):
    emoji = "\U0001f3b8"
    cases = {
        "Two (Live) (Edit)": "Two",
        emoji * 15: emoji * 15,
        emoji * 16: emoji * 13 + "...",
    }
    check(lambda title: text.shorten_title(title, 15, 13), {**cases, None: None})


def test_csv_parsing_follows_standard_quoting_and_delimiter_rules(check):
    long_value = 'a,"b\n' * 20_000
    cases = {
        "": (),
        "\ufeffa,b\r\n\r\n\n1,\n": (("a", "b"), ("1", "")),
        '"x,y","say ""hi""", back\\slash\\': (("x,y", 'say "hi"', " back\\slash\\"),),
        '"two\r\n\nlines",""\nnext': (("two\r\n\nlines", ""), ("next",)),
        '"' + long_value.replace('"', '""') + '"': ((long_value,),),
    }
    check(
        lambda body: transform(csv_records(body), lambda line: parse_csv_fields(line)),
        cases,
    )
