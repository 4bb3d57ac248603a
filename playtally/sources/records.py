"""Parse events from records retained in the keyed stream and from deliveries to the consumer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when

from playtally.functions.columns import once
from playtally.functions.documents import (
    base64_bytes,
    documents,
    is_json,
    decode_utf8,
    with_parsed_json,
)
from playtally.functions.events import event_columns, get_json_field_names
from playtally.functions.text import is_non_empty


def parse_stream_events(records: DataFrame, *columns: str) -> DataFrame:
    """Keep stream records whose payload is a UTF-8 JSON object and add the given event columns."""
    parsed_df = documents(
        records, decode_utf8("payload"), get_json_field_names(*columns)
    )
    return parsed_df.withColumns(event_columns(*columns))


def parse_stream_songs(records: DataFrame) -> DataFrame:
    """Return the stream records with a non-empty `artist` and `track`."""
    return parse_stream_events(records, "artist", "track").filter(
        is_non_empty("artist") & is_non_empty("track")
    )


def unpack_deliveries(deliveries: DataFrame) -> DataFrame:
    """Explode deliveries into one row per record, numbered from 1 within each delivery."""
    records = deliveries.select("*", posexplode("records").alias("index", "record"))
    return records.select(
        "delivery_id",
        (col("index") + 1).alias("record_no"),
        "received_at",
        col("record.kinesis.sequence_no").alias("sequence_no"),
        col("record.kinesis.data").alias("raw_data"),
    )


def unpack_payloads(deliveries: DataFrame) -> DataFrame:
    """Return the delivered records with a binary `payload`, which is null for invalid base64."""
    return unpack_deliveries(deliveries).withColumn(
        "payload", once(base64_bytes("raw_data"))
    )


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return every delivered record with its skip `reason`, which is null for valid records."""
    return decode_payloads(unpack_payloads(deliveries))


def decode_payloads(records: DataFrame, *columns: str) -> DataFrame:
    """Add each record's decoded `text`, parsed `doc` and, if `doc` is null, its skip `reason`.

    `doc` holds the JSON fields of the given event columns.
    """
    decoded_df = records.withColumn("text", decode_utf8("payload"))
    return with_parsed_json(
        decoded_df, "text", get_json_field_names(*columns)
    ).withColumn("reason", _skip_reason())


def _skip_reason() -> Column:
    return (
        when(col("doc").isNotNull(), None)
        .when(col("raw_data").isNull(), "no_data")
        .when(col("payload").isNull(), "bad_base64")
        .when(col("text").isNull(), "bad_utf8")
        .when(is_json("text"), "not_object")
        .otherwise("bad_json")
    )
