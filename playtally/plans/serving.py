"""The serving layer: dashboard views that combine the batch layer and the speed layer."""

import json
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_number,
    lit,
    parse_json,
    substring_index,
    try_variant_get,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from playtally.defaults import AS_OF, BATCH_CUTOFF
from playtally.functions.events import PLAY_CLASS, event_class
from playtally.functions.text import is_non_empty, shorten_title
from playtally.functions.times import instant, format_local_iso, utc_or_now
from playtally.operators.ranking import (
    best_first,
    top_per_group,
    with_global_row_number,
)
from playtally.plans.latency import compute_mean_latency
from playtally.plans.rankings import (
    RANKINGS,
    listen_count_order,
    count_listens_by_name,
    read_run_metadata,
    write_rankings,
    stored_top,
)
from playtally.plans.sql_requests import SOURCE_ERRORS, summarize_error
from playtally.plans.trending import PANEL_MINUTES, get_recent_plays, trending_in_store
from playtally.session import run_concurrently
from playtally.sources import files
from playtally.sources.events import filter_events_between
from playtally.sources.tables import read_source, read_table, table_path
from playtally.sources.workspace import new_scratch_path
from playtally.streaming.runtime import LIVE_TRIGGER, Trigger, start_refresher

SERVICE_NAME = "playtally"

# Maximum bars per chart, and (maximum length, characters kept when truncating) for title labels.
CHART_BAR_LIMITS = {"artists": 10, "tracks": 10, "albums": 7}
TITLE_LENGTHS = {"tracks": (15, 13), "albums": (18, 15)}

_RANKING_TYPE = "array<struct<name: string, listen_count: bigint>>"
_SNAPSHOT_COLUMNS = {
    "system.updated": "string",
    "batch_layer.top_artists": _RANKING_TYPE,
    "batch_layer.top_tracks": _RANKING_TYPE,
    "batch_layer.top_albums": _RANKING_TYPE,
    "speed_layer.trending_now": "array<struct<artist: string, track: string, play_count: bigint>>",
    "performance.stream_latency.average_latency_ms": "double",
    "performance.stream_latency.samples": "bigint",
}


def write_snapshot(
    spark: SparkSession,
    results: str,
    store: str,
    performance: str,
    output: str,
    as_of: datetime | None = None,
) -> None:
    """Write a snapshot of the combined view to `output` as JSON. `as_of` defaults to now.

    The components are computed concurrently and have at most ten rows each. If a component's
    source fails, the error is written in its place and the other components are unaffected.
    """
    as_of = utc_or_now(as_of)

    def collect_ranking(folder: str) -> list[dict]:
        return collect_by_position(stored_top(spark, results, folder))

    def collect_latency() -> dict:
        samples = read_source(spark, performance, "stream_performance")
        return compute_mean_latency(samples).first().asDict()

    def collect_trending() -> list[dict]:
        return collect_by_position(trending_in_store(spark, store, as_of))

    collectors = {
        **{
            ("batch_layer", name.replace("-", "_")): partial(collect_ranking, name)
            for name in RANKINGS
        },
        ("speed_layer", "trending_now"): collect_trending,
        ("performance", "stream_latency"): collect_latency,
        ("performance", "batch_run"): lambda: read_run_metadata(spark, results)
        .first()
        .asDict(),
    }
    document = {"system": {"service": SERVICE_NAME, "updated": format_local_iso(as_of)}}
    for (section, name), content in zip(
        collectors, run_concurrently(spark, or_error, collectors.values())
    ):
        document.setdefault(section, {})[name] = content
    files.write_text(spark, output, json.dumps(document, ensure_ascii=False, indent=2))


def start_snapshots(
    spark: SparkSession,
    results: str,
    store: str,
    performance: str,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> list[StreamingQuery]:
    """Start refreshing the snapshot at `output` on each trigger."""
    refresh = partial(write_snapshot, spark, results, store, performance, output)
    return start_refresher(spark, refresh, checkpoint, trigger)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot as a single row. Components that contain an error are null."""
    document = spark.read.text(path, wholetext=True).select(
        parse_json("value").alias("view")
    )
    return document.select(
        [
            try_variant_get("view", f"$.{field}", data_type).alias(
                field.rpartition(".")[2]
            )
            for field, data_type in _SNAPSHOT_COLUMNS.items()
        ]
    )


def kpis(events: DataFrame, listens: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the four dashboard KPIs as exact counts, formatted with thousands separators."""
    recent_plays = get_recent_plays(events, as_of, PANEL_MINUTES)
    kpi_inputs = {
        "total_events": events,
        "active_songs": recent_plays.select("artist", "track").distinct(),
        "unique_artists": listens.filter(is_non_empty("artist"))
        .select("artist")
        .distinct(),
        "unique_tracks": listens.filter(is_non_empty("track"))
        .select("track")
        .distinct(),
    }
    kpi_dfs = (
        df.agg(lit(name).alias("kpi"), count("*").alias("amount"))
        for name, df in kpi_inputs.items()
    )
    return reduce(DataFrame.union, kpi_dfs).withColumn(
        "display", format_number("amount", 0)
    )


def build_chart_bars(counts: DataFrame) -> DataFrame:
    """Build the batch chart bars from `count_listens_by_name` output, truncating long titles."""
    chart = col("chart")
    counts = counts.withColumn("chart", substring_index("ranking", "-", -1))
    bar_limit = coalesce(
        *(when(chart == name, size) for name, size in CHART_BAR_LIMITS.items())
    )
    truncated_titles = [
        when(chart == name, shorten_title("name", *lengths))
        for name, lengths in TITLE_LENGTHS.items()
    ]
    label = coalesce(*truncated_titles, "name")
    return (
        top_per_group(
            counts, ["chart"], listen_count_order(), max(CHART_BAR_LIMITS.values())
        )
        .filter(col("position") <= bar_limit)
        .select("chart", "position", "name", label.alias("label"), "listen_count")
    )


def build_merged_ranking(
    listens: DataFrame, events: DataFrame, cutoff: datetime, as_of: datetime
) -> DataFrame:
    """Rank artists by their listens before the batch cutoff plus their live plays since."""

    def tag_layer(df: DataFrame, batch_flag: int, speed_flag: int) -> DataFrame:
        return df.select(
            "artist", lit(batch_flag).alias("batch"), lit(speed_flag).alias("speed")
        )

    listened_at = col("listened_at")
    batch_listens = listens.filter(
        listened_at.isNull() | (listened_at < instant(cutoff))
    )
    live_plays = filter_events_between(
        events.filter(event_class("event_type") == PLAY_CLASS), cutoff, as_of
    )
    artist_counts = (
        tag_layer(batch_listens, 1, 0)
        .union(tag_layer(live_plays, 0, 1))
        .filter(is_non_empty("artist"))
        .groupBy("artist")
        .agg(F.sum("batch").alias("batch_listens"), F.sum("speed").alias("speed_plays"))
        .withColumn("total_plays", col("batch_listens") + col("speed_plays"))
    )
    return with_global_row_number(artist_counts, best_first("total_plays", "artist"))


def serving_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Store the rankings, write a snapshot of the combined view and read it back."""
    results = new_scratch_path(spark, "results")
    write_rankings(read_table(spark, data_dir, "listens"), results)
    output = files.join(results, "snapshot.json")
    store = table_path(data_dir, "music_events")
    write_snapshot(
        spark, results, store, table_path(data_dir, "stream_performance"), output, as_of
    )
    return read_snapshot(spark, output)


def dashboard_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count processed events, active songs, and distinct artists and tracks in the history."""
    events = read_table(spark, data_dir, "music_events")
    return kpis(events, read_table(spark, data_dir, "listens"), as_of)


def ranking_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists, ten tracks and seven albums with display labels."""
    return build_chart_bars(
        count_listens_by_name(read_table(spark, data_dir, "listens"))
    )


def batch_speed_merged_ranking(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = BATCH_CUTOFF,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the current artist ranking, merged from the batch and speed layers."""
    listens = read_table(spark, data_dir, "listens")
    return build_merged_ranking(
        listens, read_table(spark, data_dir, "music_events"), cutoff, as_of
    )


def collect_by_position(top_rows: DataFrame) -> list[dict]:
    """Collect a small top-N DataFrame as dicts sorted by `position`, for JSON output."""
    return [
        row.asDict() for row in sorted(top_rows.collect(), key=lambda row: row.position)
    ]


def or_error(compute: Callable[[], list | dict]) -> list | dict:
    """Return the result of `compute`, or an error dict if its source fails."""
    try:
        return compute()
    except SOURCE_ERRORS as error:
        return {"error": summarize_error(error)}
