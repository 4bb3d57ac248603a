"""Readers for the event archive: one JSON document per file, partitioned by year, month and day."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, translate, when

from playtally.functions.documents import documents, with_parsed_json
from playtally.functions.events import event_columns, get_json_field_names
from playtally.functions.times import DAY
from playtally.sources import files
from playtally.sources.whole_files import is_table, read_files, read_folders

# Prefix of the object paths in a table of archive files.
TABLE_ROOT = "lake/"

_DAY_FOLDER_PATTERN = r"(?:^|/)((?!0000)\d{4}/\d\d/\d\d)/"


def read_documents(
    spark: SparkSession, lake_path: str, day_range: tuple[date, date] | None = None
) -> DataFrame:
    """Read an archive folder, or a table of archive files, with the `lake_objects` schema.

    If an inclusive `day_range` is given, partitions outside it are neither listed nor read. Files
    outside the partition layout are kept, and the caller can derive their date with `lake_day`.
    """
    if is_table(lake_path):
        objects = read_files(spark, lake_path, "lake_objects")
        return (
            objects.filter(~_is_outside_day_range(*day_range)) if day_range else objects
        )
    if not files.exists(spark, lake_path):
        return read_files(spark, lake_path, "lake_objects")
    # Skip the `year=...` partitions, which contain JSON Lines and are read by `sinks.archive`.
    names = [
        name
        for name in files.list_names(spark, lake_path)
        if not name.startswith(("year=", *"._"))
    ]
    paths = [
        files.join(lake_path, name)
        for name in names
        if not (day_range and re.match(r"\d{4}$", name))
    ]
    if day_range:
        first_day, last_day = day_range
        days = (
            first_day + offset * DAY
            for offset in range((last_day - first_day).days + 1)
        )
        day_paths = (files.join(lake_path, _format_day_path(day)) for day in days)
        paths += [path for path in day_paths if files.exists(spark, path)]
    return read_folders(spark, paths, "lake_objects")


def lake_day() -> Column:
    """Return the partition date in `object_path`, or null if there is none."""
    day_path = regexp_extract("object_path", _DAY_FOLDER_PATTERN, 1)
    return translate(day_path, "/", "-").try_cast("date")


def lake_events(objects: DataFrame, *columns: str) -> DataFrame:
    """Keep the .json files that contain a JSON object and add the given event columns."""
    parsed = documents(
        objects.filter(_is_json_file()), "body", get_json_field_names(*columns)
    )
    return parsed.withColumns(event_columns(*columns))


def inspect_lake(objects: DataFrame, *columns: str) -> DataFrame:
    """Add the given event columns to every file, with a rejection `reason` if it has no event."""
    parsed = with_parsed_json(
        objects, when(_is_json_file(), col("body")), get_json_field_names(*columns)
    )
    reason = when(~_is_json_file(), "not_json_file").when(
        col("doc").isNull(), "unreadable"
    )
    return parsed.withColumns({**event_columns(*columns), "reason": reason}).drop("doc")


def _is_outside_day_range(first_day: date, last_day: date) -> Column:
    """Build a predicate matching object paths dated before `first_day` or after `last_day`.

    Uses two string ranges so Parquet statistics can skip the data. The colon serves as an upper
    bound because it sorts immediately after the digits.
    """
    path = col("object_path")
    low, start, end, high = (
        TABLE_ROOT + suffix
        for suffix in (
            "0",
            _format_day_path(first_day),
            f"{_format_day_path(last_day)}:",
            ":",
        )
    )
    return ((path >= low) & (path < start)) | ((path >= end) & (path < high))


def _format_day_path(day: date) -> str:
    return day.isoformat().replace("-", "/")


def _is_json_file() -> Column:
    return col("object_path").endswith(".json")
