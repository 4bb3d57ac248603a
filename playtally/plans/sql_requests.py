"""SQL queries over temp views: the API's top-artists query and ad hoc analyst queries."""

import logging
import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from playtally.functions.events import EVENT_FIELDS, event_class, event_time
from playtally.plans.rankings import RANKINGS, read_ranking, write_rankings, stored_top
from playtally.session import run_concurrently
from playtally.sinks.archive import read_latest_archived_events, folder_date, is_archive
from playtally.sinks.event_store import read_events
from playtally.sinks.results import NoResultError, read_result, write_result
from playtally.sources import files
from playtally.sources.lake import lake_day, lake_events, read_documents
from playtally.sources.tables import read_table, table_path
from playtally.sources.workspace import new_scratch_path, materialize

log = logging.getLogger(__name__)

# Exceptions raised when a source is missing, unreadable or referenced incorrectly.
SOURCE_ERRORS = (PySparkException, Py4JJavaError, NoResultError)

EVENT_TABLE = "music_events"
LAKE_TABLE = "lake_events"

TOP_ARTISTS_REQUEST = """
    WITH leaders AS (
        SELECT artist, try_cast(sum(playcount::DECIMAL(38, 0)) AS BIGINT) AS total_playcount
        FROM IDENTIFIER(:events)
        GROUP BY artist
        ORDER BY total_playcount DESC NULLS LAST, artist NULLS LAST
        LIMIT 10
    )
    SELECT row_number() OVER best_first AS position, artist, total_playcount
    FROM leaders
    WINDOW best_first AS (ORDER BY total_playcount DESC NULLS LAST, artist NULLS LAST)
"""

# Common analyst queries, run by default when the caller provides none.
PREDEFINED_REQUESTS = {
    "activity_by_country": """
        SELECT coalesce(nullif(country, ''), 'Global') AS market, event_class, count(*) AS events
        FROM music_events
        GROUP BY ALL
    """,
    "live_against_history": """
        SELECT artist, events, coalesce(listen_count, 0) AS listens
        FROM (SELECT artist, count(*) AS events FROM music_events GROUP BY artist)
        LEFT JOIN top_artists ON name = artist
        WHERE artist != ''
    """,
    "titles_gone_quiet": """
        SELECT name AS track, listen_count AS listens
        FROM top_tracks
        ANTI JOIN (SELECT DISTINCT track FROM music_events) ON track = name
        WHERE name IS NOT NULL
    """,
}


def summarize_error(error: Exception) -> str:
    """Return the first line of an error, omitting Spark's query plan and stack trace."""
    return str(error).partition("\n")[0]


def register_event_view(events: DataFrame, view_name: str = EVENT_TABLE) -> None:
    """Register events as a temp view with derived `event_time` and `event_class` columns."""
    derived_columns = {
        "event_time": event_time(),
        "event_class": event_class("event_type"),
    }
    events.withColumns(derived_columns).createOrReplaceTempView(view_name)


def register_lake_view(
    spark: SparkSession, lake: str, view_name: str = LAKE_TABLE
) -> None:
    """Register a JSON archive as an event view with a `lake_day` column.

    JSON Lines files written by this library are deduplicated by event, as in the event store.
    Single-document files from other writers are included without deduplication.
    """
    documents = lake_events(read_documents(spark, lake), *EVENT_FIELDS)
    events = documents.select(lake_day().alias("lake_day"), *EVENT_FIELDS)
    if is_archive(spark, lake):
        events = events.union(
            read_latest_archived_events(spark, lake).select(
                folder_date(), *EVENT_FIELDS
            )
        )
    register_event_view(events, view_name)


def register_ranking_views(spark: SparkSession, rankings: str) -> None:
    """Register the stored rankings as temp views `top_artists`, `top_tracks` and `top_albums`."""
    for folder in RANKINGS:
        read_ranking(spark, rankings, folder).createOrReplaceTempView(
            folder.replace("-", "_")
        )


def query(spark: SparkSession, sql: str, event_table: str = EVENT_TABLE) -> DataFrame:
    """Run SQL as a subquery, so that statements such as DROP are rejected.

    This prevents mistakes but is not a security boundary: SQL can read any path and call Java
    methods with the job's permissions. Only accept queries from users allowed to run the job.
    """
    return spark.sql(
        f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)", args={"events": event_table}
    )


def run_request(spark: SparkSession, sql: str, output: str) -> DataFrame:
    """Run a query, save the result in a new directory under `output` and return it in API format.

    Row order is preserved, values are cast to strings and nulls become empty strings. A failed
    query is logged and returns a DataFrame with no rows or columns.
    """
    result_path = files.join(output, f"request-{uuid.uuid4().hex}")
    try:
        result = query(spark, sql)
        renamed = result.toDF(*(f"_c{index}" for index in range(len(result.columns))))
        strings = renamed.select(
            [renamed[name].cast("string") for name in renamed.columns]
        ).fillna("")
        write_result(strings.toDF(*result.columns), result_path)
    except SOURCE_ERRORS as error:
        log.warning(
            "The request for %s failed: %s", result_path, summarize_error(error)
        )
        return spark.range(0).drop("id")
    log.info("Saved the answer at %s", result_path)
    return read_result(spark, result_path, result.columns, in_order=True).fillna("")


def ask(
    spark: SparkSession, sql: str, store: str, rankings: str, output: str
) -> DataFrame:
    """Run SQL over the event store and the stored rankings, saving the result under `output`."""
    register_event_view(read_events(spark, store))
    register_ranking_views(spark, rankings)
    return run_request(spark, sql, output)


def ask_lake(spark: SparkSession, sql: str, lake: str, output: str) -> DataFrame:
    """Run SQL over the JSON archive's `lake_events` view, saving the result under `output`."""
    register_lake_view(spark, lake)
    return run_request(spark, sql, output)


def get_top_artists_with_fallback(
    spark: SparkSession, results: str, event_table: str = EVENT_TABLE
) -> DataFrame:
    """The top artists of an event table, or of the batch ranking if that table fails.

    `source` tells which one answered. An event table without rows is not a failure.
    """
    columns = ["source", "position", "artist", "listen_count"]
    failure_reason = "it does not exist"
    try:
        if spark.catalog.tableExists(event_table):
            result = materialize(
                query(spark, TOP_ARTISTS_REQUEST, event_table), "answer"
            )
            return result.fillna(0).select(lit("sql"), "*").toDF(*columns)
    except SOURCE_ERRORS as error:
        failure_reason = summarize_error(error)
    log.warning(
        "Serving the batch ranking, because the table %s failed: %s",
        event_table,
        failure_reason,
    )
    return (
        stored_top(spark, results, "top-artists")
        .select(lit("batch"), "*")
        .toDF(*columns)
    )


def serve_top_artists(spark: SparkSession, store: str, results: str) -> DataFrame:
    """The top artists of the event store at a path, or of the batch ranking if it is unreadable."""
    try:
        register_event_view(read_events(spark, store))
    except SOURCE_ERRORS as error:
        log.warning(
            "The event store %s cannot be opened: %s", store, summarize_error(error)
        )
        spark.catalog.dropTempView(EVENT_TABLE)
    return get_top_artists_with_fallback(spark, results)


def sql_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by total play count in the event store, with typed columns."""
    register_event_view(read_table(spark, data_dir, "music_events"))
    return query(spark, TOP_ARTISTS_REQUEST)


def lake_sql_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by total play count in the JSON archive."""
    register_lake_view(spark, table_path(data_dir, "lake_objects"))
    return query(spark, TOP_ARTISTS_REQUEST, LAKE_TABLE)


def sql_result_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top-artists query, save the result and return it as strings, except `position`."""
    register_event_view(read_table(spark, data_dir, "music_events"))
    result = run_request(spark, TOP_ARTISTS_REQUEST, new_scratch_path(spark, "answers"))
    schema_template = spark.createDataFrame(
        [], "position string, artist string, total_playcount string"
    )
    rows = schema_template.limit(0).unionByName(result, allowMissingColumns=True)
    return rows.withColumn("position", col("position").cast("int"))


def adhoc_event_sql(
    spark: SparkSession, data_dir: str, queries: dict[str, str] | None = None
) -> DataFrame:
    """Run named queries concurrently, save each result and return all rows as JSON objects."""
    queries = queries or PREDEFINED_REQUESTS
    results_dir = new_scratch_path(spark, "results")
    write_rankings(read_table(spark, data_dir, "listens"), results_dir)
    register_ranking_views(spark, results_dir)
    register_event_view(read_table(spark, data_dir, "music_events"))

    def run_named_query(name: str) -> DataFrame:
        result = run_request(
            spark, queries[name], files.join(results_dir, "requests", name)
        )
        return result.select(
            lit(name).alias("request"), to_json(struct("*")).alias("result")
        )

    return reduce(DataFrame.union, run_concurrently(spark, run_named_query, queries))
