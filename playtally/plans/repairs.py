"""Repair recoverable quarantined records and replay them into the event store.

The consumer parses strictly so that it never stores ambiguous data. This job is run on demand
afterwards and fixes four kinds of sender error for which the intended event is unambiguous.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    decode,
    from_json,
    get,
    lit,
    to_json,
    when,
)

from playtally.functions.columns import once
from playtally.functions.documents import base64_bytes, documents, is_json, decode_utf8
from playtally.functions.events import get_json_field_names
from playtally.plans.deliveries import quarantine_deliveries
from playtally.sinks.event_store import (
    SENT_COLUMNS,
    enrich_records,
    event_store,
    quarantine_table,
)
from playtally.sinks.tables import generate_commit_name
from playtally.sources import files
from playtally.sources.tables import table_path
from playtally.sources.workspace import new_scratch_path, materialize

_JSON_OBJECT_SCHEMA = "map<string, variant>"
_LENIENT_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}


def repair(quarantined: DataFrame) -> DataFrame:
    """Return the recoverable records with their repaired JSON `text` and the `repairs` applied.

    The repairs are 'padding' for missing base64 padding, 'encoding' for Latin-1 text, 'quotes'
    for single-quoted JSON and 'wrapping' for an event sent as a single-element array.
    """
    payload = base64_bytes("raw_data")
    padded_payloads = (
        base64_bytes(concat("raw_data", lit(padding))) for padding in ("=", "==")
    )
    decoded_text = coalesce(decode_utf8("payload"), decode("payload", "ISO-8859-1"))
    is_wrapped = col("as_sent").rlike(r"^\s*\[")
    repair_conditions = {
        "padding": payload.isNull(),
        "encoding": decode_utf8("payload").isNull(),
        "quotes": ~is_json("as_sent"),
        "wrapping": is_wrapped,
    }
    applied_repairs = array(
        *(when(condition, name) for name, condition in repair_conditions.items())
    )
    return (
        quarantined.withColumn("payload", once(coalesce(payload, *padded_payloads)))
        .withColumn("as_sent", once(decoded_text))
        .withColumn(
            "text", once(_extract_single_json_object(col("as_sent"), is_wrapped))
        )
        .filter(col("text").isNotNull())
        .withColumn("repairs", array_compact(applied_repairs))
    )


def replay_quarantine(spark: SparkSession, quarantine: str, store: str) -> DataFrame:
    """Upsert the recoverable quarantined records into the event store, and return them.

    Records get the same IDs and timestamps the consumer would have assigned, so neither a rerun
    nor a valid copy of the same record creates duplicates.
    """
    repaired_records = repair(quarantine_table(spark, quarantine).read())
    events = enrich_records(
        documents(repaired_records, "text", get_json_field_names(*SENT_COLUMNS)),
        "repairs",
    )
    events = materialize(events, "repaired")
    event_store(spark, store).upsert(generate_commit_name("repair"), events)
    return events.select(
        "delivery_id",
        "record_no",
        "event_id",
        "repairs",
        "artist",
        "track",
        "playcount",
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records from all deliveries, then repair and store the recoverable ones."""
    root = new_scratch_path(spark, "replay")
    quarantine = files.join(root, "quarantine")
    quarantine_deliveries(spark, table_path(data_dir, "deliveries"), quarantine)
    return replay_quarantine(spark, quarantine, files.join(root, "store"))


def _extract_single_json_object(text: Column, is_wrapped: Column) -> Column:
    """Return the object in `text` as standard JSON, or null unless there is exactly one."""
    json_array = when(is_wrapped, text).otherwise(concat(lit("["), text, lit("]")))
    objects = from_json(
        json_array, f"array<{_JSON_OBJECT_SCHEMA}>", _LENIENT_JSON_OPTIONS
    )
    return when(array_size(objects) == 1, to_json(get(objects, 0)))
