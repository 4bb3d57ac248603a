"""The batch layer: artists, tracks and albums ranked by listen count, stored as result folders."""

import json
import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when

from playtally.functions.text import parse_integer, null_if_empty
from playtally.operators.ranking import (
    best_first,
    top,
    top_per_group,
    with_global_row_number,
)
from playtally.session import run_concurrently
from playtally.sinks.results import read_result, write_result
from playtally.sources import files
from playtally.sources.listen_csv import (
    REQUIRED_COLUMNS,
    read_first_listens,
    read_listen_csv,
)
from playtally.sources.tables import read_table
from playtally.sources.workspace import new_scratch_path, materialize

# Maps each result folder to the header of the column it ranks.
RANKINGS = {"top-artists": "Artist", "top-tracks": "Track", "top-albums": "Album"}
# Metadata file, written next to the result folders, that records the run duration.
RUN_FILE = "run.json"
SERVED_ROWS = 10
PREVIEW_ROWS = 10


def listen_count_order() -> list[Column]:
    """The order of the batch rankings."""
    return best_first("listen_count", "name")


def explode_ranking_names(listens: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each listen into one row per `ranking`, with its `name`. Empty names become null."""
    name_columns = [
        null_if_empty(REQUIRED_COLUMNS[header]).alias(ranking)
        for ranking, header in RANKINGS.items()
    ]
    listen_names = listens.select(*id_columns, *name_columns)
    return listen_names.unpivot(list(id_columns), list(RANKINGS), "ranking", "name")


def count_listens_by_name(listens: DataFrame) -> DataFrame:
    """Count listens for all three rankings with one scan and one shuffle of partial counts."""
    return (
        explode_ranking_names(listens)
        .groupBy("ranking", "name")
        .agg(count("*").alias("listen_count"))
    )


def write_rankings(
    listens: DataFrame, results: str, parts: int | None = None
) -> DataFrame:
    """Overwrite the three result folders in ranking order, and return the underlying counts.

    `parts` sets the number of files per folder; by default it depends on the size of the ranking.
    """
    spark = listens.sparkSession
    start_time = time.monotonic()
    counts = materialize(count_listens_by_name(listens), "counts")
    run_concurrently(
        spark, lambda ranking: write_ranking(counts, results, ranking, parts), RANKINGS
    )
    run_metadata = {"seconds": round(time.monotonic() - start_time, 2)}
    files.write_text(spark, files.join(results, RUN_FILE), json.dumps(run_metadata))
    return counts


def write_ranking(
    counts: DataFrame, results: str, ranking: str, parts: int | None = None
) -> None:
    """Overwrite one ranking's result folder with its rows from `count_listens_by_name`."""
    ranking_counts = counts.filter(col("ranking") == ranking)
    if parts is None:
        sorted_counts = ranking_counts.orderBy(*listen_count_order())
    else:
        sorted_counts = ranking_counts.repartitionByRange(
            parts, *listen_count_order()
        ).sortWithinPartitions(*listen_count_order())
    columns = col("name").alias(RANKINGS[ranking]), "listen_count"
    write_result(
        sorted_counts.select(*columns), files.join(results, ranking), mode="overwrite"
    )


def read_ranking(spark: SparkSession, results: str, folder: str) -> DataFrame:
    """Read one stored ranking in full, as `name` and `listen_count` columns."""
    raw_ranking = read_result(
        spark, files.join(results, folder), ["name", "listen_count"]
    )
    return raw_ranking.withColumn("listen_count", parse_integer("listen_count"))


def read_rankings(spark: SparkSession, results: str) -> DataFrame:
    """Read all stored rankings in full, adding each name's `position` within its ranking."""
    ranking_dfs = (
        read_ranking(spark, results, ranking).select(lit(ranking).alias("ranking"), "*")
        for ranking in RANKINGS
    )
    return with_global_row_number(
        reduce(DataFrame.union, ranking_dfs), listen_count_order(), ["ranking"]
    )


def read_run_metadata(spark: SparkSession, results: str) -> DataFrame:
    """Read the duration of the ranking run as a single row with a `seconds` column."""
    return spark.read.schema("seconds double").json(files.join(results, RUN_FILE))


def rank_listens(spark: SparkSession, source: str, results: str) -> float:
    """Rank the CSV listen history at `source` and write the three folders under `results`.

    Prints a preview of the input and of each ranking, and returns the elapsed seconds.
    """
    start_time = time.monotonic()
    history = read_listen_csv(spark, source)
    print_preview("listens", read_first_listens(spark, source, history.columns))
    counts = write_rankings(history.withColumnsRenamed(REQUIRED_COLUMNS), results)
    for ranking in RANKINGS:
        ranking_counts = counts.filter(col("ranking") == ranking)
        print_preview(
            ranking, ranking_counts.drop("ranking").orderBy(*listen_count_order())
        )
    elapsed = time.monotonic() - start_time
    print(f"Ranked the listens in {elapsed:.2f} s")
    return elapsed


def print_preview(title: str, df: DataFrame) -> None:
    """Print the schema and the first rows."""
    print(f"{title}:")
    df.printSchema()
    df.show(PREVIEW_ROWS)


def stored_top(
    spark: SparkSession, results: str, folder: str, size: int = SERVED_ROWS
) -> DataFrame:
    """Return the top `size` rows of a stored ranking, regardless of file count or order."""
    return top(read_ranking(spark, results, folder), listen_count_order(), size)


def shortlists(listens: DataFrame) -> DataFrame:
    """Build three shortlists of artist listen counts for comparing runs.

    'top_five' includes listens without an artist. 'named_top_ten' and 'named_first_five' (sorted
    by name) exclude them.
    """
    counts = listens.groupBy(null_if_empty("artist").alias("artist")).agg(
        count("*").alias("listen_count")
    )
    eligible_shortlists = when(col("artist").isNull(), lit(["top_five"])).otherwise(
        lit(["top_five", "named_top_ten", "named_first_five"])
    )
    shortlist = col("shortlist")
    sort_metric = when(shortlist != "named_first_five", col("listen_count"))
    candidates = counts.withColumn(
        "shortlist", explode(eligible_shortlists)
    ).withColumn("measure", sort_metric)
    return (
        top_per_group(candidates, ["shortlist"], best_first("measure", "artist"), 10)
        .filter((shortlist == "named_top_ten") | (col("position") <= 5))
        .select("shortlist", "position", "artist", "listen_count")
    )


def serve_stored_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each of the three rankings as multiple files, then read back their top rows."""
    results = new_scratch_path(spark, "results")
    write_rankings(read_table(spark, data_dir, "listens"), results, parts=4)
    ranking_dfs = (
        stored_top(spark, results, folder).select(lit(folder).alias("folder"), "*")
        for folder in RANKINGS
    )
    return reduce(DataFrame.union, ranking_dfs)


def artist_count_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five, top ten named and first five named artists with their listen counts."""
    return shortlists(read_table(spark, data_dir, "listens"))
