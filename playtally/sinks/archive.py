"""JSON event archive, partitioned by `year=/month=/day=`.

Each task writes one JSON Lines file rather than one file per event, so the file count scales with
data volume instead of event count. Streaming writes add a subdirectory per batch, recording every
delivery. Closing a day compacts and deduplicates its partition, then writes a small manifest
describing its contents and the subdirectories it supersedes. Readers rely on that manifest.
"""

import json
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    get,
    lit,
    split,
    substring_index,
    to_json,
    translate,
    try_parse_json,
    when,
    xxhash64,
)

from playtally.functions.columns import ColumnLike, once
from playtally.functions.events import EVENT_FIELDS, event_time
from playtally.functions.times import utc_date
from playtally.operators.ranking import top_per_group
from playtally.sources import files
from playtally.sources.tables import SCHEMAS

UNDATED = "undated"

# Columns that order an event's versions, where the writer provides them. The highest is the latest.
VERSION_ORDER = ("archived_at", "processed_at", "delivery_id", "record_no")

_PARTITION_COLUMNS = ("year", "month", "day")
_SCHEMA = (
    SCHEMAS["music_events"].replace("event_timestamp", "timestamp")
    + ", extra variant, archived_at timestamp, delivery_id bigint, record_no int"
)
_CLOSED_BATCH = "closed"
_CLOSE_MANIFEST_FILE = "_closed.json"


class Contents(NamedTuple):
    """Summary statistics for a set of events. `id_ranges` holds the min and max ID per prefix."""

    rows: int
    checksum: int
    id_ranges: dict[str, list[str]]

    def may_share_an_id(self, other: "Contents") -> bool:
        """Return whether any ID ranges overlap. False guarantees that no event is in both sets."""
        common_prefixes = self.id_ranges.keys() & other.id_ranges.keys()
        range_pairs = (
            (self.id_ranges[prefix], other.id_ranges[prefix])
            for prefix in common_prefixes
        )
        return any(
            left[0] <= right[1] and right[0] <= left[1] for left, right in range_pairs
        )


EMPTY_CONTENTS = Contents(0, 0, {})


class ArchiveDay(NamedTuple):
    """A day partition's paths: compacted (`closed`), appended since (`open`) and `superseded`."""

    path: str
    closed: list[str]
    open: list[str]
    superseded: list[str]
    closed_contents: Contents

    @property
    def folder(self) -> str:
        """Return 'YYYY/MM/DD' or 'undated', matching the `folder` column."""
        parts = [part.partition("=")[2] for part in self.path.split("/")[-3:]]
        return UNDATED if UNDATED in parts else "/".join(parts)


def day_folder(timestamp: ColumnLike) -> Column:
    """Return the `folder` value of the day partition for a timestamp."""
    return coalesce(
        translate(utc_date(timestamp).cast("string"), "-", "/"), lit(UNDATED)
    )


def folder_date() -> Column:
    """Parse `folder` into a `lake_day` date, or null if it is not a date."""
    return translate("folder", "/", "-").try_cast("date").alias("lake_day")


def write_archive(events: DataFrame, path: str) -> None:
    """Overwrite the day partitions for these events. Unknown fields go into an `extra` object."""
    _write(
        _to_archive_rows(events).hint("rebalance", *_PARTITION_COLUMNS),
        path,
        _PARTITION_COLUMNS,
    )


def add_to_archive(
    events: DataFrame,
    path: str,
    batch: str,
    folders: Iterable[str] = (),
    regroup: bool = False,
) -> None:
    """Write events to a batch subdirectory in each day partition. A retry overwrites the batch.

    Passing those days' `folders` allows this run to delete the subdirectories once superseded.
    `regroup` rebalances by day to avoid many small files when events are not ordered by time.
    """
    for folder in folders:
        files.register_owned_folder(
            events.sparkSession, _batch_path(path, folder, batch)
        )
    documents = _to_archive_rows(events).withColumn("batch", lit(batch))
    documents = (
        documents.hint("rebalance", *_PARTITION_COLUMNS) if regroup else documents
    )
    _write(documents, path, (*_PARTITION_COLUMNS, "batch"))


def close_archive_days(spark: SparkSession, path: str, days: list[ArchiveDay]) -> None:
    """Compact the given day partitions, keeping only events whose latest version they contain.

    Days are committed one at a time, oldest first, so a failure between commits neither loses
    events nor duplicates them across closed days. Batches that a stream adds meanwhile stay open.
    """
    folders = [day.folder for day in days]
    batch = f"{_CLOSED_BATCH}-{uuid.uuid4().hex}"
    other_days = [
        day for day in list_archive_days(spark, path) if day.folder not in folders
    ]
    later_days = [day for day in other_days if day.folder > min(folders)]
    events = _current(spark, days + later_days).filter(col("folder").isin(folders))
    add_to_archive(events, path, batch, folders, regroup=True)
    batch_paths = (_batch_path(path, folder, batch) for folder in folders)
    existing_paths = [
        batch_path for batch_path in batch_paths if files.exists(spark, batch_path)
    ]
    stats_by_day = summarize_contents_by_day(read_archive_paths(spark, existing_paths))
    for day in sorted(days):
        names = [
            data_path.rpartition("/")[2]
            for data_path in day.closed + day.open + day.superseded
        ]
        superseded = sorted(
            {*names, *_read_close_manifest(spark, day.path)["superseded"]}
        )
        manifest = {
            "closed": f"batch={batch}",
            "contents": stats_by_day.get(day.folder, EMPTY_CONTENTS),
            "superseded": superseded,
        }
        files.write_text(
            spark, files.join(day.path, _CLOSE_MANIFEST_FILE), json.dumps(manifest)
        )


def summarize_contents_by_day(events: DataFrame) -> dict[str, Contents]:
    """Compute statistics per `folder`. The checksum covers ID, artist, track and play count."""
    prefix_stats = events.groupBy("folder", F.left("event_id", lit(2))).agg(
        count("*"),
        bit_xor(xxhash64("event_id", "artist", "track", "playcount")),
        array(F.min("event_id"), F.max("event_id")),
    )
    stats_by_day: dict[str, Contents] = {}
    for folder, prefix, row_count, checksum, id_range in prefix_stats.collect():
        stats = stats_by_day.get(folder, EMPTY_CONTENTS)
        id_ranges = stats.id_ranges | ({} if prefix is None else {prefix: id_range})
        stats_by_day[folder] = Contents(
            stats.rows + row_count, stats.checksum ^ checksum, id_ranges
        )
    return stats_by_day


def is_archive(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains the `year=` partitions that this module writes."""
    return any(name.startswith("year=") for name in files.list_names(spark, path))


def list_archive_days(spark: SparkSession, path: str) -> list[ArchiveDay]:
    """Return the sorted day partitions, or an empty list if the archive does not exist."""
    paths = [path]
    for column in _PARTITION_COLUMNS:
        children = (
            (parent, name)
            for parent in paths
            for name in files.list_names(spark, parent)
        )
        paths = [
            files.join(parent, name)
            for parent, name in children
            if name.startswith(f"{column}=")
        ]
    return [_inspect_day(spark, day_path) for day_path in sorted(paths)]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived versions of every event, each with its partition's `folder`."""
    days = list_archive_days(spark, path)
    return read_archive_paths(
        spark, [data_path for day in days for data_path in day.closed + day.open]
    )


def read_latest_archived_events(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_archive`, but deduplicated to the latest version of each `event_id`."""
    return _current(spark, list_archive_days(spark, path))


def read_archive_paths(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read events from the given archive paths. Filtering on `folder` prunes other days' files."""
    events = spark.read.schema(_SCHEMA).json(paths, recursiveFileLookup=True)
    year, month, day = (
        substring_index(substring_index("_metadata.file_path", f"/{name}=", -1), "/", 1)
        for name in _PARTITION_COLUMNS
    )
    folder = when(year == UNDATED, UNDATED).otherwise(concat_ws("/", year, month, day))
    events_with_folder = events.withColumns(
        {"extra": to_json("extra"), "folder": folder}
    )
    return events_with_folder.withColumnRenamed("timestamp", "event_timestamp")


def _current(spark: SparkSession, days: list[ArchiveDay]) -> DataFrame:
    """Return the latest version of each event in the given days.

    Closed days are already deduplicated, so only IDs that appear in an open batch are compared.
    """
    closed_events = read_archive_paths(
        spark, [data_path for day in days for data_path in day.closed]
    )
    if not (open_paths := [data_path for day in days for data_path in day.open]):
        return closed_events
    open_events = read_archive_paths(spark, open_paths)
    open_ids = open_events.select("event_id").distinct()
    versions = open_events.unionByName(
        closed_events.join(open_ids, "event_id", "left_semi")
    )
    latest_versions = top_per_group(
        versions, ["event_id"], [desc(name) for name in VERSION_ORDER], 1
    )
    return closed_events.join(open_ids, "event_id", "left_anti").unionByName(
        latest_versions.drop("position")
    )


def _inspect_day(spark: SparkSession, path: str) -> ArchiveDay:
    manifest = _read_close_manifest(spark, path)
    day = ArchiveDay(path, [], [], [], EMPTY_CONTENTS)
    superseded = set(manifest["superseded"])
    for name in files.list_names(spark, path):
        if name == manifest["closed"]:
            day.closed.append(files.join(path, name))
            day = day._replace(closed_contents=Contents(*manifest["contents"]))
        elif name in superseded or name.startswith(f"batch={_CLOSED_BATCH}-"):
            day.superseded.append(files.join(path, name))
        elif not name.startswith(("_", ".")):
            day.open.append(files.join(path, name))
    return day


def _read_close_manifest(spark: SparkSession, day_path: str) -> dict:
    path = files.join(day_path, _CLOSE_MANIFEST_FILE)
    if not files.exists(spark, path):
        return {"closed": None, "superseded": []}
    return json.loads(files.read_text(spark, path))


def _batch_path(path: str, folder: str, batch: str) -> str:
    values = (
        [UNDATED] * len(_PARTITION_COLUMNS) if folder == UNDATED else folder.split("/")
    )
    return files.join(
        path, *map("=".join, zip(_PARTITION_COLUMNS, values)), f"batch={batch}"
    )


def _to_archive_rows(events: DataFrame) -> DataFrame:
    fields = [col(name).alias(field) for name, (field, _) in EVENT_FIELDS.items()]
    if "extra" in events.columns:
        fields.append(try_parse_json("extra").alias("extra"))
    fields += [
        name
        for name in VERSION_ORDER
        if name in set(events.columns) - set(EVENT_FIELDS)
    ]
    events_with_date = events.withColumn(
        "date", once(split(day_folder(event_time()), "/"))
    )
    partition_columns = (
        coalesce(get("date", index), lit(UNDATED)).alias(name)
        for index, name in enumerate(_PARTITION_COLUMNS)
    )
    return events_with_date.select(*fields, *partition_columns)


def _write(documents: DataFrame, path: str, folders: Iterable[str]) -> None:
    writer = documents.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*folders).json(path)
