"""Tests for the command-line interface."""

import pytest

from playtally.cli import build_parser, main
from playtally.commands import JOBS, named_queries
from playtally.streaming.totals import read_artist_totals
from tests.support import assert_rows_equal, payload


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for subcommand, names in (("job", JOBS), ("query", named_queries())):
        for name in names:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([subcommand, name, "--help"])
            assert f"playtally {subcommand} {name}" in capsys.readouterr().out


def test_job_requires_all_path_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["job", "rank-listens", "--source", "history.csv"])
    assert "--results" in capsys.readouterr().err


def test_failed_request_exits_with_error(spark, data):
    with pytest.raises(SystemExit, match="holds no CSV file"):
        main(["job", "top", "--results", data.root, "--folder", "top-artists"], spark)
    path_args = [
        "--lake",
        data.add("lake_objects", []),
        "--output",
        data.path("answers"),
    ]
    with pytest.raises(SystemExit, match="request failed"):
        main(
            ["job", "lake-sql", "--sql", "SELECT nothing FROM lake_events", *path_args],
            spark,
        )


def test_query_accepts_parameters_and_saves_result(spark, data):
    event = {"event_id": "a", "processed_at": "2026-06-01T11:58:00", "playcount": 4}
    data.add("music_events", [event])
    options = [
        "--as-of",
        "2026-06-01T12:00",
        "--minutes",
        "2",
        "--save-to",
        data.path("out"),
    ]
    main(["query", "trending_now", "--data-dir", data.root, *options], spark)
    expected = (1, "Unknown", "Unknown", 4, "2_minutes", "2026-06-01T13:00:00+01:00")
    assert_rows_equal(spark.read.parquet(data.path("out")), [expected])


def test_catch_up_flag_stops_stream_after_processing_available_data(spark, data):
    source = data.add(
        "stream_records", [{"payload": payload(artist="a", playcount=3)}] * 2
    )
    path_args = [
        "--source",
        source,
        "--output",
        data.path("out"),
        "--checkpoint",
        data.path("state"),
    ]
    main(["job", "artist-totals", *path_args, "--catch-up"], spark)
    assert_rows_equal(
        read_artist_totals(spark, data.path("out")), [("a", 2, 6, None, None)]
    )
