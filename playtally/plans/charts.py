"""External chart history, reconstructed from repeated polls."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lag,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from playtally.functions.columns import once
from playtally.functions.events import event_time
from playtally.functions.times import utc_date
from playtally.operators.ranking import best_first, top_per_group
from playtally.operators.sequences import (
    as_of_join,
    with_previous_row,
    with_running_aggregate,
)
from playtally.sources.charts import (
    entry_artist,
    entry_track,
    explode_entries,
    filter_usable_polls,
    with_entries,
)
from playtally.sources.tables import read_table
from playtally.sources.workspace import materialize

# Consensus points for first place. Each lower position scores one point less, with a minimum of 1.
FIRST_PLACE_POINTS = 10

_POLL_ORDER = ["polled_at", "poll_id"]
_POLL_KEY = ["chart_id", *_POLL_ORDER]
_SONG_KEY = ["artist", "track"]


def entries(polls: DataFrame) -> DataFrame:
    """Explode usable polls into one ranked row per chart entry."""
    return explode_entries(filter_usable_polls(polls)).drop("is_song")


def compute_position_changes(polls: DataFrame) -> DataFrame:
    """Return the songs that entered, left or moved between a chart's consecutive usable polls."""
    old = col("old_position")
    new = col("new_position")
    movement = (
        when(old.isNull(), "entered")
        .when(new.isNull(), "left")
        .when(new < old, "up")
        .otherwise("down")
    )
    changed = _compare_consecutive_polls(polls).filter(~old.eqNullSafe(new))
    return changed.select(
        "poll_id", *_SONG_KEY, "chart_id", movement.alias("movement"), old, new
    )


def find_chart_runs(polls: DataFrame) -> DataFrame:
    """Return each song's continuous runs on each chart. `valid_to` is null for an ongoing run."""
    run_start_flags = {"run_no": col("old_position").isNull().cast("int")}
    numbered = with_running_aggregate(
        _compare_consecutive_polls(polls),
        ["chart_id", *_SONG_KEY],
        _POLL_ORDER,
        run_start_flags,
    )
    return numbered.groupBy(
        "chart_id", *_SONG_KEY, col("run_no").cast("int").alias("run_no")
    ).agg(
        F.min("polled_at").alias("valid_from"),
        F.max(when(col("new_position").isNull(), col("polled_at"))).alias("valid_to"),
        count("new_position").alias("polls"),
        F.min("new_position").alias("peak_position"),
    )


def find_outages(polls: DataFrame) -> DataFrame:
    """Group each chart's consecutive failed polls into outages with start and recovery times."""
    usable = col("usable")
    outcomes = materialize(
        with_entries(polls).select(*_POLL_KEY, "http_status", usable), "outcomes"
    )
    numbered = with_running_aggregate(
        outcomes, ["chart_id"], _POLL_ORDER, {"successes": usable.cast("int")}
    )
    # Gaps and islands: an outage's failed polls and its recovery poll have the same prior success count.
    island_id = col("successes") - usable.cast("int")
    return (
        numbered.groupBy("chart_id", island_id)
        .agg(
            min_by("poll_id", struct(*_POLL_ORDER)).alias("first_poll_id"),
            F.min("polled_at").alias("started_at"),
            F.max(when(usable, col("polled_at"))).alias("recovered_at"),
            count_if(~usable).alias("failed_polls"),
            count_if(col("http_status").isNull()).alias("timeouts"),
        )
        .filter("failed_polls > 0")
        .select(
            "first_poll_id",
            "chart_id",
            "started_at",
            "recovered_at",
            "failed_polls",
            "timeouts",
        )
    )


def compute_daily_growth(polls: DataFrame) -> DataFrame:
    """Compute new plays per chart, song and day from cumulative play counts.

    Uses a running maximum because stale responses can report a lower total.
    """
    readings = explode_entries(filter_usable_polls(polls)).filter(
        "is_song AND playcount IS NOT NULL"
    )
    daily_stats = readings.groupBy(
        "chart_id", *_SONG_KEY, utc_date("polled_at").alias("poll_day")
    ).agg(
        count("*").alias("readings"),
        F.max("playcount").alias("high"),
        min_by("playcount", struct(*_POLL_ORDER, "position")).alias("opening"),
    )
    song_window = Window.partitionBy("chart_id", *_SONG_KEY).orderBy("poll_day")
    baseline = coalesce(lag("high_total").over(song_window), "opening")
    return (
        daily_stats.withColumn("high_total", F.max("high").over(song_window))
        .withColumn("new_plays", col("high_total") - baseline)
        .drop("high", "opening")
    )


def build_consensus_chart(polls: DataFrame, size: int = 40) -> DataFrame:
    """Build one chart per UTC day by scoring the positions in each chart's last usable poll.

    This weights charts equally, regardless of polling frequency or the scale of their counts.
    """
    dated = filter_usable_polls(polls).select(
        *_POLL_KEY, "entries", utc_date("polled_at").alias("poll_day")
    )
    latest_first = [desc(name) for name in _POLL_ORDER]
    latest_polls = top_per_group(dated, ["chart_id", "poll_day"], latest_first, 1).drop(
        "position"
    )
    points = greatest(FIRST_PLACE_POINTS + 1 - col("place"), lit(1))
    song_scores = (
        explode_entries(latest_polls)
        .filter("is_song")
        .groupBy(utc_date("polled_at").alias("poll_day"), "chart_id", *_SONG_KEY)
        .agg(F.min("position").alias("place"))
        .groupBy("poll_day", *_SONG_KEY)
        .agg(
            F.sum(points).alias("points"),
            count("*").alias("charts"),
            F.min("place").alias("best_place"),
        )
    )
    return top_per_group(
        song_scores, ["poll_day"], best_first("points", *_SONG_KEY), size
    ).select("poll_day", "position", *_SONG_KEY, "points", "charts", "best_place")


def join_positions_at_event_time(events: DataFrame, polls: DataFrame) -> DataFrame:
    """As-of join events to the most polled chart, returning each event's poll and song position."""
    most_polled = (
        polls.groupBy("chart_id")
        .count()
        .orderBy(*best_first("count", "chart_id"))
        .limit(1)
    )
    main_chart = polls.filter(
        col("chart_id") == most_polled.select("chart_id").scalar()
    )
    positions = materialize(
        entries(main_chart)
        .groupBy("poll_id", col("polled_at").alias("time"), *_SONG_KEY)
        .agg(F.min("position").alias("position")),
        "places",
    )
    timestamped_events = events.select(
        "event_id", *_SONG_KEY, once(event_time()).alias("time")
    )
    return (
        as_of_join(
            timestamped_events,
            "event_id",
            "time",
            positions.filter("position = 1"),
            "poll_id",
        )
        .join(positions.drop("time"), ["poll_id", *_SONG_KEY], "left")
        .select("event_id", "poll_id", "position")
    )


def chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten saved chart responses into ranked rows."""
    return entries(read_table(spark, data_dir, "chart_polls"))


def chart_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of entries, exits and moves on every chart."""
    return compute_position_changes(read_table(spark, data_dir, "chart_polls"))


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's chart runs with their validity intervals and peak positions."""
    return find_chart_runs(read_table(spark, data_dir, "chart_polls"))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when the producer received no usable chart response."""
    return find_outages(read_table(spark, data_dir, "chart_polls"))


def playcount_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily play count deltas, since summing repeated polls would overcount."""
    return compute_daily_growth(read_table(spark, data_dir, "chart_polls"))


def consensus_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily consensus top 40 across all polled charts."""
    return build_consensus_chart(read_table(spark, data_dir, "chart_polls"))


def event_chart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main-chart position of each stored event's song at event time."""
    return join_positions_at_event_time(
        read_table(spark, data_dir, "music_events"),
        read_table(spark, data_dir, "chart_polls"),
    )


def _compare_consecutive_polls(polls: DataFrame) -> DataFrame:
    """Return each song's best position in every usable poll and the previous one (null if absent)."""

    def to_song_struct(entry: Column, index: Column) -> Column:
        return struct(
            entry_artist(entry).alias("artist"),
            entry_track(entry).alias("track"),
            (index + 1).alias("position"),
        )

    snapshots = filter_usable_polls(polls).select(
        *_POLL_KEY, transform("entries", to_song_struct).alias("songs")
    )
    both_lists = posexplode(array("previous.songs", "songs")).alias("is_new", "list")
    position = col("position")
    return (
        with_previous_row(materialize(snapshots, "charts"), "chart_id", _POLL_ORDER)
        .select(*_POLL_KEY, both_lists)
        .select(*_POLL_KEY, "is_new", inline("list"))
        .dropna(subset=_SONG_KEY)
        .groupBy(*_POLL_KEY, *_SONG_KEY)
        .agg(
            F.min(when(col("is_new") == 0, position)).alias("old_position"),
            F.min(when(col("is_new") == 1, position)).alias("new_position"),
        )
    )
