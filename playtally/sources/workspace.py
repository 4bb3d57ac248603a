"""Scratch folders and intermediate tables under the cluster's shared checkpoint directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playtally.session import is_local
from playtally.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's folder that all executors can access."""
    parent = _scratch_folder.get() or _application_folder(spark)
    return files.join(parent, f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates lineage in a way that survives executor loss. It also gives downstream joins the
    table's actual size, so Spark broadcasts it only if it is below the session's broadcast
    threshold.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created within this context on exit.

    Any results that depend on them must be saved or displayed before the context exits.
    """
    folder = new_scratch_path(spark, "scratch")
    files.register_owned_folder(spark, folder)
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        files.delete_if_owned(spark, folder)


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="playtally-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return files.join(checkpoint_dir, "playtally", sc.applicationId)
