"""Incrementally maintained per-artist totals for a live event store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from playtally.functions.columns import WIDE_COUNT_TYPE
from playtally.sinks.event_store import event_store, read_events
from playtally.sinks.tables import SnapshotTable, TableState, generate_commit_name
from playtally.sources.workspace import new_scratch_path

_SCHEMA = f"artist string, events bigint, playcount {WIDE_COUNT_TYPE}, counted bigint"


class StoreTotals:
    """Per-artist totals, updated incrementally from new commits and recomputed after compaction."""

    def __init__(self, spark: SparkSession, store: str):
        self._store = event_store(spark, store)
        self._totals = SnapshotTable(
            spark, new_scratch_path(spark, "store-totals"), _SCHEMA
        )
        self._seen: TableState | None = None

    def current(self) -> DataFrame:
        """Return the `events` count and total `playcount` (null if all are null) per `artist`."""
        if not self._store.exists():
            exported_events = read_events(self._store.spark, self._store.path)
            return _sum_deltas(_to_signed_deltas(exported_events, 1)).drop("counted")
        # Clear the last seen state first, so a failed update forces a full recompute next time.
        previous_state, state, self._seen = self._seen, self._store.state(), None
        if not previous_state or previous_state.settled != state.settled:
            self._totals.replace(
                generate_commit_name("count"),
                _sum_deltas(_to_signed_deltas(state.rows, 1)),
            )
        elif previous_state.version != state.version:
            new_versions = state.versions.filter(
                col("_version") > previous_state.version
            )
            scan_filter = _candidate_version_filter(new_versions)
            deltas = self._totals.read()
            for sign, rows in ((-1, previous_state.rows), (1, state.rows)):
                affected_rows = rows.filter(scan_filter).join(
                    new_versions, "event_id", "left_semi"
                )
                deltas = deltas.union(_to_signed_deltas(affected_rows, sign))
            self._totals.replace(generate_commit_name("update"), _sum_deltas(deltas))
        self._seen = state
        return self._totals.read().drop("counted")


def _candidate_version_filter(new_versions: DataFrame) -> Column:
    """Build a pruning predicate. Versions of an event share a `sequence_no` or `delivery_id`."""
    sequence_no = col("sequence_no")
    delivery_id = col("delivery_id")
    min_sequence_no, min_delivery_id, has_external_rows = new_versions.agg(
        F.min(sequence_no),
        F.min(when(sequence_no.isNull(), delivery_id)),
        bool_or(sequence_no.isNull() & delivery_id.isNull()),
    ).first()
    is_candidate = (
        (sequence_no >= min_sequence_no)
        | (delivery_id >= min_delivery_id)
        | (sequence_no.isNull() & delivery_id.isNull())
    )
    return lit(True) if has_external_rows else is_candidate


def _to_signed_deltas(events: DataFrame, sign: int) -> DataFrame:
    playcount = col("playcount")
    return events.select(
        "artist",
        lit(sign).alias("events"),
        (playcount.cast("decimal(19,0)") * sign).alias("playcount"),
        (playcount.isNotNull().cast("int") * sign).alias("counted"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    total_playcount = when(F.sum("counted") > 0, F.sum("playcount")).alias("playcount")
    aggregates = (
        F.sum("events").alias("events"),
        total_playcount,
        F.sum("counted").alias("counted"),
    )
    return deltas.groupBy("artist").agg(*aggregates).filter("events > 0")
