"""Helpers for starting streaming queries that write to the library's tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtally.sinks.tables import AppendTable, KeyedTable
from playtally.sources import files
from playtally.sources.tables import table_path
from playtally.sources.workspace import new_scratch_path, scratch_space

Trigger = dict[str, str | bool]

LIVE_TRIGGER: Trigger = {"processingTime": "5 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    trigger: Trigger,
    process_batch: Callable[[str, DataFrame], None],
) -> StreamingQuery:
    """Start a stream that calls `process_batch(commit_id, batch_df)` with new or updated rows.

    The commit ID is stable when a batch is replayed after a restart and differs between queries,
    so a table can distinguish a replay from another writer. Scratch directories are cleaned up
    after each batch.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_space(spark):
            process_batch(f"{query_id}-{batch_id}", batch_df)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(run_batch).start()


def start_refresher(
    spark: SparkSession, refresh: Callable[[], None], checkpoint: str, trigger: Trigger
) -> list[StreamingQuery]:
    """Call `refresh` on every trigger, even without new data, or just once for `availableNow`."""
    if trigger == AVAILABLE_NOW_TRIGGER:
        refresh()
        return []
    rate_stream = spark.readStream.format("rate").option("numPartitions", 1).load()
    return [
        for_each_batch(
            rate_stream, checkpoint, trigger, lambda commit_id, batch_df: refresh()
        )
    ]


def parse_batch_id(commit_id: str) -> int:
    """Extract the batch ID from a commit ID generated by `for_each_batch`."""
    return int(commit_id.rpartition("-")[2])


def write_stream(
    stream_df: DataFrame,
    table: AppendTable | KeyedTable,
    checkpoint: str,
    trigger: Trigger,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a possibly stateful stream that writes its new or updated rows to a table.

    `transform_batch` runs on each micro-batch as a batch query, so Spark can split skewed joins.
    """
    write = table.upsert if isinstance(table, KeyedTable) else table.append

    def process_batch(commit_id: str, batch_df: DataFrame) -> None:
        if table.has(commit_id):
            # Already committed, but the replayed batch must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(commit_id, transform_batch(batch_df))

    return for_each_batch(stream_df, checkpoint, trigger, process_batch)


def run_backfill(
    start_query: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    *tables: str,
) -> str:
    """Run a job over all source data from a new checkpoint and return its output directory."""
    root = new_scratch_path(spark, "stream")
    output = files.join(root, "output")
    sources = [table_path(data_dir, table) for table in tables]
    start_query(
        spark, *sources, output, files.join(root, "checkpoint"), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return output
