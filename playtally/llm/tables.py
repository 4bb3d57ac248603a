"""Read corpus tables and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.session import configure
from playtally.sources.tables import repartition_small_file, table_path

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def as_documents(df: DataFrame) -> DataFrame:
    """Select and cast columns to match the documents schema."""
    return df.select(
        *(col(name).cast(dtype) for name, dtype in DOCUMENT_COLUMNS.items())
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with one row per document."""
    path = table_path(data_dir, "documents")
    return repartition_small_file(
        as_documents(configure(spark).read.parquet(path)), path
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read human-annotated `quality` labels (1 good, 0 bad) for a subset of `doc_id`s."""
    return configure(spark).read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, with one `embedding` per `vec_id`."""
    return configure(spark).read.parquet(table_path(data_dir, "embeddings"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read conversations: one row per (`conv_id`, `turn`), with the speaker's `role` and `text`."""
    path = table_path(data_dir, "conversations")
    return repartition_small_file(configure(spark).read.parquet(path), path)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to $TOKENIZER_DIR.

    Only the driver needs the file. Its contents are sent to the executors with the job.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)
