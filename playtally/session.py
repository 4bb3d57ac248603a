"""Spark session configuration and a helper for running independent Spark actions concurrently."""

import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs repeat plans. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

SQL_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the last value of a duplicate key in nested JSON objects, as at the top level.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams never drop late rows, so their state must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "playtally",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Cluster size and shuffle partitions are left to the deployment."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply `SQL_SETTINGS` without overriding values already set on the session."""
    for name, value in SQL_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if is_local(spark):
        _add_package_to_worker_path(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Let local Python workers import an uninstalled checkout from any working directory."""
    worker_env = spark.sparkContext.environment
    repo_root = str(Path(__file__).resolve().parents[1])
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if repo_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, repo_root])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_block_count(
    spark: SparkSession, num_rows: int, min_block_size: int, max_block_size: int
) -> int:
    """Return how many blocks to split rows into: one per core, subject to the block size limits."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        min(cores, num_rows // min_block_size), math.ceil(num_rows / max_block_size), 1
    )


def run_concurrently(
    spark: SparkSession, action: Callable, arguments: Iterable
) -> list:
    """Run one Spark action per argument concurrently and return the results in input order."""
    arguments = list(arguments)
    with ThreadPoolExecutor(max_workers=max(len(arguments), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]
