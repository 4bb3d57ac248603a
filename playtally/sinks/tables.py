"""Parquet tables with idempotent writes, so job restarts neither lose nor duplicate rows.

Plain Parquet supports neither MERGE nor transactions, and the cost of rewriting a keyed table on
every micro-batch would grow with the table. Instead, each write is a *commit*: a new folder that
contains only the written rows and becomes visible once Spark creates its `_SUCCESS` marker. Commits
are named, and a name that already exists is skipped, which makes batch replays idempotent.

Every `FAN_IN` segments at the same level are compacted into one, so both read and write
amplification are logarithmic. Only one writer is supported at a time; if two commits overlap, the
one that finishes later fails. A run deletes only the folders it created; use `list_superseded` to
find those left by other runs.
"""

import re
import time
import uuid
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.types import StructType

from playtally.sources import files

FAN_IN = 16
READER_GRACE = timedelta(minutes=30)

_COMMIT_FOLDER_PATTERN = re.compile(r"(\d{10})-(\d{10})-(\w{8})-(.+)")
_COMPACTED = "compacted"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits concurrently. The write had no effect and can be retried."""


def generate_commit_name(label: str) -> str:
    """Generate a unique commit name for a write that is inherently idempotent."""
    return f"{label}-{uuid.uuid4().hex}"


class _Segment(NamedTuple):
    """A folder covering table versions `first` through `last`."""

    first: int
    last: int
    attempt: str
    commit: str

    @classmethod
    def new(cls, first: int, last: int, commit: str) -> "_Segment":
        """Create a segment with a unique attempt ID to isolate it from failed attempts' files."""
        return cls(first, last, uuid.uuid4().hex[:8], commit)

    def covers(self, other: "_Segment") -> bool:
        return self.first <= other.first and other.last <= self.last


class _CommitTable:
    """A table stored as commit folders. Compaction sorts by `order_by` to enable data skipping."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._order_by = order_by
        self._superseded_at: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self._live())

    def has(self, commit: str) -> bool:
        """Return whether the named commit has completed."""
        return self._find(commit) is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._scan(self._live())

    def folders(self) -> list[str]:
        """List all completed segment folders, including superseded ones."""
        return [
            self._folder(segment)
            for segment in self._listed()
            if self._is_complete(segment)
        ]

    def superseded(self) -> list[str]:
        """List the superseded folders, which new reads no longer scan."""
        live = self._live()
        covered = (
            s for s in self._listed() if any(active.covers(s) for active in live)
        )
        return [self._folder(segment) for segment in covered if segment not in live]

    def reclaim(self) -> list[str]:
        """Delete this run's superseded folders immediately and return those left by other runs."""
        return [
            path
            for path in self.superseded()
            if not files.delete_if_owned(self.spark, path)
        ]

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self.spark.read.schema(self._schema).parquet(
            *map(self._folder, segments)
        )

    def _folder(self, segment: _Segment) -> str:
        return files.join(self.path, "{:010d}-{:010d}-{}-{}".format(*segment))

    def _listed(self) -> list[_Segment]:
        matches = map(
            _COMMIT_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return [_Segment(int(m[1]), int(m[2]), m[3], m[4]) for m in matches if m]

    def _is_complete(self, segment: _Segment) -> bool:
        return files.exists(self.spark, files.join(self._folder(segment), "_SUCCESS"))

    def _find(self, commit: str) -> _Segment | None:
        attempts = (segment for segment in self._listed() if segment.commit == commit)
        return next(filter(self._is_complete, attempts), None)

    def _live(self) -> list[_Segment]:
        """Return the completed segments not covered by a wider segment, oldest first."""
        live: list[_Segment] = []
        for segment in sorted(self._listed(), key=lambda s: (-s.last, s.first)):
            if (not live or segment.last < live[-1].first) and self._is_complete(
                segment
            ):
                live.append(segment)
        return live[::-1]

    def _next_version(self) -> int:
        live = self._live()
        return live[-1].last + 1 if live else 0

    def _write(
        self, segment: _Segment, rows: DataFrame, replaces: Sequence[_Segment] = ()
    ) -> None:
        folder = self._folder(segment)
        files.register_owned_folder(self.spark, folder)
        typed = rows.select(
            [col(field.name).cast(field.dataType) for field in self._schema]
        )
        typed.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(folder)
        if segment.commit != _COMPACTED and self._was_overtaken(segment):
            files.delete_if_owned(self.spark, folder)
            raise ConcurrentWriteError(f"Another job is writing to {self.path}.")
        self._retire(replaces)

    def _was_overtaken(self, segment: _Segment) -> bool:
        conflicts = (
            s for s in self._listed() if s != segment and s.last >= segment.last
        )
        return any(map(self._is_complete, conflicts))

    def _retire(self, segments: Sequence[_Segment]) -> None:
        """Track this run's superseded folders and delete those past the reader grace period."""
        now = time.monotonic()
        folders = filter(files.is_own, map(self._folder, segments))
        self._superseded_at.update(dict.fromkeys(folders, now))
        for folder, superseded_at in list(self._superseded_at.items()):
            if now - superseded_at > READER_GRACE.total_seconds():
                files.delete_if_owned(self.spark, folder)
                del self._superseded_at[folder]

    def _due_for_compaction(self) -> list[_Segment]:
        tail = self._live()[-FAN_IN:]
        spans = {segment.last - segment.first for segment in tail}
        return tail if len(tail) == FAN_IN and len(spans) == 1 else []

    def _compact(self, segments: Sequence[_Segment], rows: DataFrame) -> None:
        ordered = rows.orderBy(*self._order_by) if self._order_by else rows
        merged = _Segment.new(segments[0].first, segments[-1].last, _COMPACTED)
        self._write(merged, ordered, segments)


class SnapshotTable(_CommitTable):
    """A table that each commit overwrites atomically, so readers never see a partial update."""

    def replace(self, commit: str, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from its current contents."""
        if not self.has(commit):
            self._write(
                _Segment.new(0, self._next_version(), commit), rows, self._live()
            )


class AppendTable(_CommitTable):
    """A table that each commit appends rows to."""

    def append(
        self, commit: str, rows: DataFrame, retain: Column | None = None
    ) -> DataFrame:
        """Append the rows and read them back. Compaction may drop rows not matching `retain`."""
        segment = self._find(commit)
        if not segment:
            while to_compact := self._due_for_compaction():
                stored = self._scan(to_compact)
                self._compact(
                    to_compact, stored if retain is None else stored.filter(retain)
                )
            version = self._next_version()
            segment = _Segment.new(version, version, commit)
            self._write(segment, rows)
        return self._scan([segment])


class TableState(NamedTuple):
    """A point-in-time snapshot of a keyed table.

    Holds the latest `version`, the base segment's folder (`settled`), the current `rows` and all
    stored row `versions`.
    """

    version: int
    settled: str
    rows: DataFrame
    versions: DataFrame


class KeyedTable(_CommitTable):
    """A merge-on-read table that keeps the latest row for each key.

    Rows are ranked by the `newest_by` columns, then by commit version. All rows tied for latest
    are kept, so a key can map to a small group of rows that is replaced as a unit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ):
        if order_by:
            # Break ties by key to avoid skew: a sort sends all tied rows, such as an entire bulk
            # load, to a single task.
            order_by = [*order_by, *(name for name in key if name not in order_by)]
        super().__init__(
            spark, path, f"{schema}, _version bigint, _deleted boolean", order_by
        )
        self._key = key
        self._newest_by = newest_by

    def read(self, narrow: Column | None = None) -> DataFrame:
        """Read the current rows. Filters on the result push down to the base (oldest) segment.

        The `narrow` predicate is applied at scan time, before deduplication. If it matches an
        older version of a key, it must also match the latest version.
        """
        return self._current(self._live(), lit(True) if narrow is None else narrow)

    def state(self) -> TableState:
        """Return a consistent snapshot of `read` and `versions`. Requires at least one commit."""
        live = self._live()
        rows = self._current(live, lit(True))
        return TableState(live[-1].last, self._folder(live[0]), rows, self._scan(live))

    def versions(self) -> DataFrame:
        """Read all stored rows, including superseded ones. Unlike `read`, this needs no shuffle."""
        return super().read()

    def upsert(
        self, commit: str, rows: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Atomically upsert `rows` and delete the keys in `deletes`. The keys must not overlap."""
        if self.has(commit):
            return
        while to_compact := self._due_for_compaction():
            # Fully compact whenever the commit count doubles, to keep most rows in the base segment.
            live = self._live()
            self._merge(live if live[-1].last > 2 * live[0].last else to_compact)
        changes = rows.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.withColumn("_deleted", lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        version = self._next_version()
        changes = changes.withColumn("_version", lit(version))
        if self._newest_by:
            changes = self._newest(changes)
        self._write(_Segment.new(version, version, commit), changes)

    def settle(self) -> None:
        """Compact all commits into one deduplicated segment, so reads become a plain scan."""
        if len(live := self._live()) > 1:
            self._merge(live)

    def _current(self, live: Sequence[_Segment], predicate: Column) -> DataFrame:
        rows = self._scan(live[:1]).filter(predicate)
        if len(live) > 1:
            rows = self._overlaid(rows, self._scan(live[1:]).filter(predicate))
        return rows.filter(~col("_deleted")).drop("_version", "_deleted")

    def _merge(self, segments: Sequence[_Segment]) -> None:
        rows = self._newest(self._scan(segments))
        self._compact(
            segments, rows if segments[0].first else rows.filter(~col("_deleted"))
        )

    def _overlaid(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge `changes` into `base`, keeping the latest rows. Only changed keys are ranked."""
        changed_keys = changes.select(struct(*self._key).alias("_key"))
        join_condition = struct(*self._key) == col("_key")
        unchanged = base.join(changed_keys, join_condition, "left_anti")
        if self._newest_by:
            # Base rows older than every change cannot be the latest, so prune them from the scan.
            order_column = col(self._newest_by[0])
            oldest = (
                changes.select(order_column)
                .orderBy(order_column)
                .limit(1)
                .toArrow()[0]
                .to_pylist()
            )
            candidates = (
                base
                if oldest == [None]
                else base.filter(order_column >= next(iter(oldest), None))
            )
            changes = changes.union(
                candidates.join(changed_keys, join_condition, "left_semi")
            )
        return unchanged.union(self._newest(changes))

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Return the latest rows for each key, including ties.

        Spark also applies the rank limit before the shuffle, so hot keys do not cause skew.
        """
        order = [desc(name) for name in (*self._newest_by, "_version")]
        rank = F.rank().over(Window.partitionBy(*self._key).orderBy(*order))
        return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def list_superseded(spark: SparkSession, table: str) -> None:
    """Print the superseded folders of any commit-based table for manual cleanup."""
    for folder in _CommitTable(spark, table, "unread string").superseded():
        print(folder)
