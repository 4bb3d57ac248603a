"""Refresh the full dashboard from the stream, the consumer's event store and stored rankings."""

import json
from datetime import datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, lit
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.columns import zero_if_null
from playtally.functions.times import MINUTE, instant, format_local_iso, utc_or_now
from playtally.plans.events import format_display_rows
from playtally.plans.rankings import read_ranking
from playtally.plans.serving import build_chart_bars, collect_by_position, or_error
from playtally.plans.sql_requests import SOURCE_ERRORS, get_top_artists_with_fallback
from playtally.plans.store_totals import StoreTotals
from playtally.plans.stream_log import (
    FEED_LOOKBACK,
    build_feed,
    replay_shards,
    get_oldest_per_shard,
)
from playtally.plans.trending import (
    PANEL_MINUTES,
    build_trending_panel,
    get_recent_plays,
    sum_plays_by_song,
)
from playtally.session import run_concurrently
from playtally.sinks.event_store import event_store, read_events_around
from playtally.sinks.tables import SnapshotTable, generate_commit_name
from playtally.sources import files
from playtally.sources.tables import SCHEMAS, StreamSource, read_source
from playtally.sources.workspace import new_scratch_path
from playtally.streaming.consumer import start_consumer
from playtally.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    LIVE_TRIGGER,
    Trigger,
    start_refresher,
)

_TOTALS_TABLE = "dashboard_artist_totals"
_ROW_FIELDS = (
    "position: int, label: string, amount: bigint, display: string, clock: string, artist: string, "
    "track: string, country: string, event_type: string, event_class: string"
)


class _RankingSummary(NamedTuple):
    parts: set[str]
    names: int
    bars: list[dict]


class Dashboard:
    """Publishes the dashboard on each refresh, recomputing only results whose source changed."""

    def __init__(
        self,
        spark: SparkSession,
        stream_log: str,
        store: str,
        rankings: str,
        output: str,
    ):
        self._spark = spark
        self._stream_log = stream_log
        self._store = store
        self._rankings, self._output = rankings, output
        self._totals = StoreTotals(spark, store)
        self._heads = SnapshotTable(
            spark, new_scratch_path(spark, "heads"), SCHEMAS["stream_records"]
        )
        self._log_files: set[str] = set()
        self._summaries: dict[str, _RankingSummary] = {}

    def publish(self, as_of: datetime | None = None) -> None:
        """Overwrite the JSON document with the dashboard at `as_of`, which defaults to now.

        Sections have at most 20 rows each and are computed concurrently. If a section's source
        fails, that section shows the error instead.
        """
        as_of = utc_or_now(as_of)
        section_builders = {
            "feed": partial(self._feed, as_of),
            "trending": partial(self._trending, as_of),
            "artists": self._artists,
            "tracks": lambda: self._summary("top-tracks").bars,
            "albums": lambda: self._summary("top-albums").bars,
        }
        sections = dict(
            zip(
                section_builders,
                run_concurrently(self._spark, or_error, section_builders.values()),
            )
        )
        sections["kpis"] = or_error(partial(self._kpis, as_of))
        document = {"updated": format_local_iso(as_of), "sections": sections}
        text = json.dumps(document, ensure_ascii=False, indent=2)
        files.write_text(self._spark, self._output, text)

    def _feed(self, as_of: datetime) -> list[dict]:
        log_df = read_source(
            self._spark, self._stream_log, "stream_records", parse=False
        )
        arrived_at = col("arrived_at")
        window_start = instant(as_of - FEED_LOOKBACK)
        recent_df = log_df.filter(arrived_at.between(window_start, instant(as_of)))
        records = replay_shards(
            recent_df.union(
                self._shard_heads(log_df).filter(arrived_at < window_start)
            ),
            window_start,
        )
        events = build_feed(records, "country", "event_type")
        return collect_by_position(format_display_rows(events, "position"))

    def _shard_heads(self, log_df: DataFrame) -> DataFrame:
        """Return the oldest records per shard, used as the fallback for idle shards.

        If files have only been added to the log since the last call, only the new files are read.
        """
        current_files = set(log_df.inputFiles())
        if current_files != self._log_files:
            if self._log_files and self._log_files < current_files:
                new_files = map(unquote, current_files - self._log_files)
                log_df = self._heads.read().union(
                    self._spark.read.schema(log_df.schema).parquet(*new_files)
                )
            self._heads.replace(
                generate_commit_name("heads"), get_oldest_per_shard(log_df)
            )
            self._log_files = current_files
        return self._heads.read()

    def _trending(self, as_of: datetime) -> list[dict]:
        return _collect_bars(
            build_trending_panel(self._recent_events(as_of), [as_of]),
            "label",
            "play_count",
        )

    def _artists(self) -> list[dict]:
        try:
            self._totals.current().createOrReplaceTempView(_TOTALS_TABLE)
        except SOURCE_ERRORS:
            self._spark.catalog.dropTempView(_TOTALS_TABLE)
        top_artists = get_top_artists_with_fallback(
            self._spark, self._rankings, _TOTALS_TABLE
        )
        return _collect_bars(top_artists, "artist", "listen_count", "source")

    def _kpis(self, as_of: datetime) -> list[dict]:
        active_songs = sum_plays_by_song(
            get_recent_plays(self._recent_events(as_of), as_of, PANEL_MINUTES)
        )
        kpis = {
            "total_events": self._totals.current()
            .agg(zero_if_null(F.sum("events")))
            .first()[0],
            "active_songs": active_songs.count(),
            "unique_artists": self._summary("top-artists").names,
            "unique_tracks": self._summary("top-tracks").names,
        }
        return [
            {
                "position": position,
                "label": label,
                "amount": amount,
                "display": f"{amount:,}",
            }
            for position, (label, amount) in enumerate(kpis.items(), 1)
        ]

    def _recent_events(self, as_of: datetime) -> DataFrame:
        return read_events_around(
            self._spark, self._store, as_of - PANEL_MINUTES * MINUTE, as_of
        )

    def _summary(self, folder: str) -> _RankingSummary:
        """Return a ranking's cached summary, reloading it if the batch layer replaced its files."""
        part_files = set(
            files.list_names(self._spark, files.join(self._rankings, folder))
        )
        if folder not in self._summaries or self._summaries[folder].parts != part_files:
            ranking_df = read_ranking(self._spark, self._rankings, folder)
            bars_df = build_chart_bars(ranking_df.withColumn("ranking", lit(folder)))
            name_count = ranking_df.filter(col("name").isNotNull()).count()
            bars = _collect_bars(bars_df, "label", "listen_count")
            self._summaries[folder] = _RankingSummary(part_files, name_count, bars)
        return self._summaries[folder]


def start_dashboard(
    spark: SparkSession,
    deliveries: StreamSource,
    stream_log: str,
    store: str,
    archive: str,
    rankings: str,
    output: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
    as_of: datetime | None = None,
) -> list[StreamingQuery]:
    """Ingest deliveries into the event store and publish the dashboard on every trigger.

    The refresh runs on its own schedule, so trending entries expire even when no data arrives.
    """
    events_table = event_store(spark, store)
    if not events_table.exists():
        # Initialize the store so it reads as empty rather than missing until events arrive.
        events_table.upsert("created", events_table.read())
    checkpoint_path = partial(files.join, checkpoint)
    consumer = start_consumer(
        spark, deliveries, store, archive, checkpoint_path("consumer"), trigger
    )
    if trigger == AVAILABLE_NOW_TRIGGER:
        consumer.awaitTermination()
    refresh = partial(
        Dashboard(spark, stream_log, store, rankings, output).publish, as_of
    )
    return [
        consumer,
        *start_refresher(spark, refresh, checkpoint_path("refresh"), trigger),
    ]


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Read a published dashboard as one row per `section` and `position`, omitting failed sections."""
    document = spark.read.schema("sections map<string, variant>").json(
        path, multiLine=True
    )
    sections = document.select(explode("sections").alias("section", "rows"))
    return sections.select(
        "section", inline(col("rows").try_cast(f"array<struct<{_ROW_FIELDS}>>"))
    )


def _collect_bars(
    df: DataFrame, label_column: str, amount_column: str, *extra_columns: str
) -> list[dict]:
    bar_columns = col(label_column).alias("label"), col(amount_column).alias("amount")
    return collect_by_position(df.select("position", *bar_columns, *extra_columns))
