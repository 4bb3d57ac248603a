"""Streaming sources for folders of raw JSON: record envelopes and chart service responses.

A file named `*.jsonl` or `*.ndjson`, or inside a folder with such a name, holds one document per
line and is split across tasks. Any other file is read whole: as JSON Lines if any line is a
complete JSON object, and otherwise as a single document.

A document may have a metadata prefix with its ID and ISO timestamp, each followed by a tab. In a
file that is read whole, the document then extends to the next prefix. Without a prefix, the
timestamp is the file's modification time and the ID is a hash of the document's location, so both
are stable when a batch is replayed.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    pandas_udf,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    split,
    try_variant_get,
    when,
    xxhash64,
)

from playtally.functions.columns import ColumnLike, once
from playtally.functions.documents import (
    as_text,
    base64_bytes,
    is_json,
    with_parsed_json,
)
from playtally.functions.times import iso_time, utc_iso
from playtally.session import configure
from playtally.sources.tables import MAX_BATCH_BYTES

SUCCESS_STATUS = 200

_JSONL_FILE_PATTERN = r"\.(?:jsonl|ndjson)(?:[./]|\z)"
_METADATA_PREFIX_PATTERN = r"^(-?\d+)\t(\d[^\t\n]*)\t"
_DOCUMENT_SEPARATOR_PATTERN = rf"(?md)\n(?={_METADATA_PREFIX_PATTERN})"
_OBJECT_LINE_PATTERN = r"(?md)^\{.*\}\r?$"


def add_metadata_prefix(
    document_id: ColumnLike, timestamp: ColumnLike, text: ColumnLike
) -> Column:
    """Prefix a document with its ID and timestamp, in the format collectors should write."""
    return concat_ws("\t", document_id, utc_iso(timestamp), text)


def stream_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `document_id`, `time` and `text` of every document under a folder, recursively."""

    def stream_text_files(line_delimited: bool) -> DataFrame:
        reader = configure(spark).readStream.option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES
        )
        raw_df = reader.text(
            folder, wholetext=not line_delimited, lineSep="\n", recursiveFileLookup=True
        )
        return raw_df.where(
            col("_metadata.file_path").rlike(_JSONL_FILE_PATTERN) == line_delimited
        ).select(
            xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
                "split"
            ),
            col("_metadata.file_modification_time").alias("landed_at"),
            make_valid_utf8("value").alias("text"),
        )

    text = col("text")
    text_without_bom = regexp_replace(text, "^\ufeff", "")
    documents = (
        when(
            text_without_bom.rlike(_METADATA_PREFIX_PATTERN),
            split(text_without_bom, _DOCUMENT_SEPARATOR_PATTERN),
        )
        .when(
            text_without_bom.rlike(_OBJECT_LINE_PATTERN) & ~is_json(text_without_bom),
            split(text_without_bom, "\n"),
        )
        .otherwise(array(text_without_bom))
    )
    exploded_documents = posexplode(documents).alias("line", "text")
    whole_file_df = stream_text_files(False).select(
        "split", "landed_at", exploded_documents
    )
    jsonl_df = stream_text_files(True).withColumn("line", _line_numbers("split"))
    prefix_id, prefix_time = (
        regexp_extract(text, _METADATA_PREFIX_PATTERN, group) for group in (1, 2)
    )
    return (
        whole_file_df.unionByName(jsonl_df)
        .where(text.rlike(r"\S"))
        .select(
            coalesce(prefix_id.try_cast("bigint"), xxhash64("split", "line")).alias(
                "document_id"
            ),
            coalesce(iso_time(prefix_time), "landed_at").alias("time"),
            regexp_replace(text, _METADATA_PREFIX_PATTERN, "").alias("text"),
        )
    )


def stream_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stream saved chart responses with the `chart_polls` schema. `chart_id` is unknown (null)."""
    return stream_documents(spark, folder).select(
        col("document_id").alias("poll_id"),
        lit(None).cast("bigint").alias("chart_id"),
        col("time").alias("polled_at"),
        lit(SUCCESS_STATUS).alias("http_status"),
        col("text").alias("body"),
    )


def stream_envelope_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream consumer records from `{"Records": [{"kinesis": {"data": ...}}]}` envelopes.

    A document without a `Records` array yields one record, numbered 0, with its text and a `fault`.
    """

    def get_kinesis_field(name: str) -> Column:
        return as_text(try_variant_get("record", f"$.kinesis.{name}", "variant"))

    records_array = col("listed")
    fault = col("fault")
    envelope_error = when(col("doc").isNull(), "bad_envelope").when(
        records_array.isNull(), "no_records"
    )
    return (
        with_parsed_json(stream_documents(spark, folder), "text", ["Records"])
        .withColumn("listed", once(col("doc.Records").try_cast("array<variant>")))
        .withColumns(
            {"fault": envelope_error, "text": when(records_array.isNull(), col("text"))}
        )
        .select("*", posexplode_outer(records_array).alias("index", "record"))
        .where(col("index").isNotNull() | fault.isNotNull())
        .select(
            col("document_id").alias("delivery_id"),
            coalesce(col("index") + 1, lit(0)).alias("record_no"),
            col("time").alias("received_at"),
            coalesce(
                get_kinesis_field("sequence_no"), get_kinesis_field("sequenceNumber")
            ).alias("sequence_no"),
            coalesce("text", get_kinesis_field("data")).alias("raw_data"),
            fault,
        )
        .withColumn("payload", once(when(fault.isNull(), base64_bytes("raw_data"))))
    )


def _line_numbers(split_column: str) -> Column:
    """Number the lines within each file split, which no built-in function can do on a stream."""

    @pandas_udf("bigint")
    def assign_line_numbers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        last_split_id, offset = None, 0
        for split_ids in batches:
            line_numbers = split_ids.groupby(split_ids).cumcount() + offset * (
                split_ids == last_split_id
            )
            last_split_id = split_ids.iloc[-1]
            offset = line_numbers.iloc[-1] + 1
            yield line_numbers

    # Each result depends on the preceding lines, so filters must not be pushed down past the UDF.
    return assign_line_numbers.asNondeterministic()(split_column)
