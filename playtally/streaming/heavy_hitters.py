"""Approximate the most frequent songs in the stream with a fixed-size summary.

Uses a Misra-Gries summary, merged per micro-batch as in Agarwal et al., "Mergeable Summaries"
(2012). Regardless of batching or order, it undercounts a song by at most 1 / MAX_COUNTERS of the
total event count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.columns import zero_if_null
from playtally.operators.ranking import best_first
from playtally.sinks.tables import SnapshotTable
from playtally.sources.records import parse_stream_songs
from playtally.sources.tables import StreamSource, stream_source
from playtally.sources.workspace import materialize
from playtally.streaming.runtime import (
    LIVE_TRIGGER,
    Trigger,
    run_backfill,
    for_each_batch,
)

MAX_COUNTERS = 2000
HEAVY_HITTER_THRESHOLD = 0.005

_SCHEMA = "artist string, track string, estimated_events bigint, total_events bigint"


def start_heavy_songs(
    spark: SparkSession,
    source: StreamSource,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Merge each micro-batch's song counts into a summary of at most `MAX_COUNTERS` rows."""
    summary_table = SnapshotTable(spark, output, _SCHEMA)

    def process_batch(commit_id: str, songs: DataFrame) -> None:
        summary_table.replace(
            commit_id, _merge_into_summary(summary_table.read(), songs)
        )

    songs = parse_stream_songs(stream_source(spark, source, "stream_records"))
    return for_each_batch(
        songs.select("artist", "track"), checkpoint, trigger, process_batch
    )


def read_heavy_hitters(
    spark: SparkSession, output: str, share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return every song that accounts for at least `share` of all events.

    May include false positives that are within the summary's error bound of the threshold.
    """
    min_events = col("total_events") * (share - 1 / MAX_COUNTERS)
    return (
        SnapshotTable(spark, output, _SCHEMA)
        .read()
        .filter(col("estimated_events") >= min_events)
    )


def heavy_tracks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from all stream records and return the heavy hitters at a 0.5% threshold."""
    return read_heavy_hitters(
        spark, run_backfill(start_heavy_songs, spark, data_dir, "stream_records")
    )


def _merge_into_summary(summary: DataFrame, songs: DataFrame) -> DataFrame:
    """Merge song counts, keep the top counters and, at capacity, subtract the minimum from each."""
    is_new_event = col("estimated_events").isNull()
    merged = (
        summary.unionByName(songs, allowMissingColumns=True)
        .groupBy("artist", "track")
        .agg(
            F.sum(coalesce("estimated_events", lit(1))).alias("weight"),
            count_if(is_new_event).alias("fresh"),
            F.max("total_events").alias("earlier"),
        )
    )
    merged = materialize(merged, "counters")
    top_counters = merged.orderBy(*best_first("weight", "artist", "track")).limit(
        MAX_COUNTERS
    )
    decrement = top_counters.agg(
        when(count("*") == MAX_COUNTERS, F.min("weight")).otherwise(0)
    )
    total_events = merged.agg(zero_if_null(F.max("earlier")) + F.sum("fresh"))
    return top_counters.withColumns(
        {
            "estimated_events": col("weight") - decrement.scalar(),
            "total_events": total_events.scalar(),
        }
    )
