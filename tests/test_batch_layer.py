"""Batch layer tests, from CSV to stored rankings. All files, valid or malformed, are synthetic."""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pytest

from playtally.plans import incremental, rankings, uploads
from playtally.plans.listen_charts import publish_daily_charts, refresh_daily_charts
from playtally.plans.sql_requests import SOURCE_ERRORS
from playtally.restated import load_restated_queries
from playtally.sinks.results import NoResultError
from playtally.sinks.tables import AppendTable
from playtally.sources.listen_csv import (
    REQUIRED_COLUMNS,
    MissingColumnsError,
    read_listen_csv,
)
from tests.awkward import ARTISTS, awkward_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    collect_rows,
    session_settings,
)

HISTORY_CSV = (
    "\ufeffListener,Album,Artist,Track,artist\r\n"
    '1,First,"Say ""hi"", Bo",0417,decoy\r\n'
    '2,First,"Say ""hi"", Bo",NA,decoy\r\n'
    "\r\n"
    '3,,"two\nlines", back\\slash\\,decoy\r\n'
    '4,"",,NA,decoy\r\n'
)


def read_stored_lines(folder: str) -> list[list[str]]:
    rows = []
    for part_file in sorted(Path(folder).glob("*.csv")):
        with part_file.open(newline="") as csv_file:
            rows += list(csv.reader(csv_file))[bool(rows) :]
    return rows


def test_rankings_are_stored_in_order_as_standard_csv(spark, data, capsys):
    source = data.file("history.csv", HISTORY_CSV)
    for _ in range(2):
        assert rankings.rank_listens(spark, source, data.path("results")) > 0

    assert read_stored_lines(data.path("results/top-artists")) == [
        ["Artist", "listen_count"],
        ['Say "hi", Bo', "2"],
        ["two\nlines", "1"],
        ["", "1"],
    ]
    tracks_df = rankings.stored_top(spark, data.path("results"), "top-tracks")
    assert_rows_equal(
        tracks_df, [(1, "NA", 2), (2, " back\\slash\\", 1), (3, "0417", 1)]
    )
    albums_df = rankings.stored_top(spark, data.path("results"), "top-albums")
    assert_rows_equal(albums_df, [(1, "First", 2), (2, None, 2)])
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ["Artist: string", "decoy", *rankings.RANKINGS]
    )
    assert "Ranked" in stdout


def test_missing_column_fails_job_before_writing(spark, data):
    source = data.file("history.csv", "artist,Track,Album\na,b,c\n")
    with pytest.raises(
        MissingColumnsError, match=r"\['Artist'\].*\['artist', 'Track', 'Album'\]"
    ):
        rankings.rank_listens(spark, source, data.path("results"))
    assert not Path(data.path("results")).exists()


def test_empty_file_raises_missing_columns_error(spark, data):
    with pytest.raises(MissingColumnsError, match=r"found \[\]"):
        read_listen_csv(spark, data.file("history.csv", ""))


def test_rejects_mismatched_headers(spark, data):
    data.file("history/a.csv", "Artist,Track,Album\na,b,c\n")
    data.file("history/b.csv", "Track,Artist,Album\nb,a,c\n")
    with pytest.raises(SOURCE_ERRORS):
        read_listen_csv(spark, data.path("history")).collect()


def override_split_size(spark, split_bytes: int):
    """Temporarily set the split size and shrink Arrow batches so each split spans several."""
    configs = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    return session_settings(spark, configs)


@pytest.mark.parametrize("split_bytes", [1_500, 2**27])
def test_line_endings_and_quotes_parse_consistently_across_split_sizes(
    spark, data, split_bytes
):
    rng = random.Random(2)
    names = [
        *filter(None, ARTISTS),
        "\n",
        '",\n"',
        "x\r\ny",
        "x\ny",
        "long\n\n" * 600,
        "Artist",
    ]
    records = [rng.choices(names, k=3) for _ in range(60)]
    for name, line_ending in {"lf": "\n", "crlf": "\r\n"}.items():
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_ending).writerows(
            [[*REQUIRED_COLUMNS], *records]
        )
        header, _, body = buffer.getvalue().partition(line_ending)
        parts = ["\ufeff", header, 'inch,7",mark', body, 'stray,Mix 12",last']
        data.file(f"history/{name}.csv", line_ending.join(parts))
    data.file("history/small.csv", "Artist,Track,Album\na,b,c\n")

    unescaped_quote_records = [("inch", '7"', "mark"), ("stray", 'Mix 12"', "last")]
    with override_split_size(spark, split_bytes):
        listens_df = read_listen_csv(spark, data.path("history"))
        assert_rows_equal(
            listens_df, [*(records + unescaped_quote_records) * 2, ("a", "b", "c")]
        )


def test_header_can_follow_blank_splits_and_span_multiple_splits(spark, data):
    header = '"long' + "\n" * 12 + 'note",Artist,Track,Album'
    text = "\n" * 30 + header + '\n,a,b,c\n,d,e,"open\nend'
    with override_split_size(spark, 9):
        listens_df = read_listen_csv(spark, data.file("history.csv", text))
        assert_rows_equal(
            listens_df, [(None, "a", "b", "c"), (None, "d", "e", '"open\nend')]
        )


@pytest.mark.parametrize("split_bytes", [300, 2**27])
def test_unmatched_quote_exceeds_record_limit_only_at_field_start(
    spark, data, monkeypatch, split_bytes
):
    monkeypatch.setattr("playtally.sources.csv_records.MAX_RECORD_BYTES", 500)
    valid_lines = "a,b,c\n" * 200
    mid_field_quote_path = data.file(
        "stray.csv", f'Artist,Track,Album\na,Mix 12",c\n{valid_lines}'
    )
    unclosed_quote_path = data.file(
        "unclosed.csv", f'Artist,Track,Album\na,"Mix 12,c\n{valid_lines}'
    )
    with override_split_size(spark, split_bytes):
        assert read_listen_csv(spark, mid_field_quote_path).count() == 201
        with pytest.raises(SOURCE_ERRORS, match="quote left open"):
            read_listen_csv(spark, unclosed_quote_path).collect()


def test_rejects_mismatched_headers_in_split_files(spark, data):
    data.file("history/a.csv", "Artist,Track,Album\n" + "a,b,c\n" * 50)
    data.file("history/b.csv", "Track,Artist,Album\n" + "b,a,c\n" * 50)
    with override_split_size(spark, 100), pytest.raises(
        SOURCE_ERRORS, match="Expected the header"
    ):
        read_listen_csv(spark, data.path("history")).collect()


def test_serving_reads_all_csv_files_and_skips_rows_with_extra_fields(spark, data):
    data.file(
        "top/z.csv", "Artist,listen_count\nbest,9\nlong,99,extra\nempty extra,98,\n"
    )
    data.file("top/a.csv", "Artist,listen_count\nsecond,5\nshort\n")
    data.file("top/notes.txt", "Artist,listen_count\nstray,100\n")
    expected = [(1, "best", 9), (2, "second", 5), (3, "short", None)]
    assert_rows_equal(rankings.stored_top(spark, data.root, "top"), expected)


@pytest.mark.parametrize("folder", ["absent", "other-files"])
def test_missing_csv_error_includes_folder_name(spark, data, folder):
    data.file("other-files/_SUCCESS", "")
    with pytest.raises(NoResultError, match=folder):
        rankings.stored_top(spark, data.root, folder)


def test_merge_export_is_idempotent_after_interrupted_run(spark, data):
    first_day = date(2026, 10, 1)
    second_day = date(2026, 10, 2)
    days = [first_day, second_day, second_day]
    source = data.add(
        "listens", [{"artist": "a", "track": "", "export_day": day} for day in days]
    )
    counts_path = data.path("counts")
    incremental.merge_history(spark, source, counts_path, before=second_day)

    assert incremental.merge_export(spark, source, counts_path, second_day)
    max(Path(counts_path).glob("*/_SUCCESS")).unlink()
    assert incremental.list_merged_exports(spark, counts_path) == [first_day]
    assert incremental.merge_export(spark, source, counts_path, second_day)
    assert not incremental.merge_export(spark, source, counts_path, second_day)

    name_by_ranking = {"top-artists": "a", "top-tracks": None, "top-albums": None}
    expected = [(*key, 3, first_day, second_day) for key in name_by_ranking.items()]
    assert_rows_equal(incremental.read_stored_counts(spark, counts_path), expected)


def test_uploads_are_loaded_once_and_rejection_reasons_are_recorded(spark, data):
    data.file(
        "in/1/good.csv",
        "Album,Artist,Track,Listener\nx,a,t,7\nx,a,t,guest,surplus\nx\n",
    )
    data.file("in/1/unfit.csv", "artist,Track\na,t\nb,u\n")
    data.file("in/1/pending.csv.tmp", "Artist,Track,Album\na,t,x\n")
    paths = [data.path(name) for name in ("in", "listens", "rejects")]
    uploads.load_uploads(spark, *paths)
    data.file("in/2/later.csv", "Artist,Track,Album,Time\nb,u,y,2026-10-02\n")
    loaded_df = uploads.load_uploads(spark, *paths)

    assert_rows_equal(
        loaded_df.drop("file_path"),
        [
            (7, None, "a", "t", "x"),
            (None, None, None, None, "x"),
            (None, at("2026-10-02"), "b", "u", "y"),
        ],
    )
    rejected_df = AppendTable(
        spark, data.path("rejects"), uploads.REJECTED_SCHEMA
    ).read()
    assert_rows_equal(
        rejected_df.drop("file_path"),
        [
            (2, "too_many_fields", "x,a,t,guest,surplus"),
            (None, "missing_columns", "artist,Track"),
            (None, "ignored", ""),
        ],
    )


def test_incremental_chart_refresh_matches_full_recompute(spark, data):
    source = data.add("listens", awkward_tables()["listens"])
    publish_daily_charts(spark, source, data.path("charts"))
    original_files = set(Path(data.path("charts")).glob("*/*.parquet"))

    export_day = date(2026, 11, 1)
    late_listen = {
        "artist": "a",
        "track": "t",
        "listened_at": at("2026-10-24T23:00"),
        "export_day": export_day,
    }
    data.add("listens", [late_listen] * 9)
    charts_df = refresh_daily_charts(spark, source, data.path("charts"), export_day)
    assert_matches_sql(
        charts_df,
        load_restated_queries("playtally.plans")["daily_track_chart"],
        data.root,
    )
    overwritten_partitions = {
        path.parent.name for path in original_files if not path.exists()
    }
    assert overwritten_partitions == {"chart_day=2026-10-25"}


def test_republishing_daily_charts_overwrites_only_affected_partitions(spark, data):
    def make_listen(track: str, day: int) -> dict:
        return {
            "artist": "a",
            "track": track,
            "listened_at": at(f"2026-10-{day}T12:00"),
        }

    source = data.add("listens", [make_listen("old", 10), make_listen("early", 11)])
    publish_daily_charts(spark, source, data.path("charts"))
    data.add(
        "listens",
        [make_listen("early", 11), make_listen("late", 11), make_listen("late", 11)],
    )
    charts_df = publish_daily_charts(
        spark, f"{source}/part-1.parquet", data.path("charts")
    )
    chart_entries = {
        (day.day, position): track
        for day, position, _, track, *_ in collect_rows(charts_df)
    }
    assert chart_entries == {(10, 1): "old", (11, 1): "late", (11, 2): "early"}
    assert charts_df.count() == 3
