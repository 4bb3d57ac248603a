"""Streaming job that maintains the current standings of every chart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from playtally.operators.ranking import top_per_group
from playtally.sinks.tables import KeyedTable
from playtally.sources.charts import explode_entries, filter_usable_polls
from playtally.sources.tables import StreamSource, stream_source
from playtally.streaming.runtime import (
    LIVE_TRIGGER,
    Trigger,
    run_backfill,
    for_each_batch,
)

_SCHEMA = (
    "chart_id bigint, position int, poll_id bigint, polled_at timestamp, artist string, "
    "track string, playcount bigint"
)
_RECENCY_COLUMNS = ["polled_at", "poll_id"]


def start_standings(
    spark: SparkSession,
    source: StreamSource,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Start a stream that replaces a chart's rows whenever a newer usable poll arrives.

    The table is keyed by chart, so a poll with fewer entries leaves no stale positions, and a
    late-arriving older poll has no effect.
    """
    table = _standings_table(spark, output)

    def process_batch(commit_id: str, polls: DataFrame) -> None:
        latest_first = [desc(name) for name in _RECENCY_COLUMNS]
        latest_polls = top_per_group(
            filter_usable_polls(polls), ["chart_id"], latest_first, 1
        ).drop("position")
        table.upsert(commit_id, explode_entries(latest_polls))

    polls = stream_source(spark, source, "chart_polls")
    return for_each_batch(polls, checkpoint, trigger, process_batch)


def read_standings(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by `start_standings`."""
    return _standings_table(spark, output).read()


def current_chart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from all saved polls and return each chart's current standings."""
    return read_standings(
        spark, run_backfill(start_standings, spark, data_dir, "chart_polls")
    )


def _standings_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, output, _SCHEMA, key=["chart_id"], newest_by=_RECENCY_COLUMNS
    )
