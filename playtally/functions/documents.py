"""Decode raw payloads and parse their JSON fields without failing on malformed records.

Producers enforce no schema, so fields are parsed as VARIANT and cast afterwards. A type mismatch
then affects only its own column, and a missing field (SQL null) can be distinguished from an
explicit JSON null.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    schema_of_variant,
    size,
    split,
    substring_index,
    try_parse_json,
    try_validate_utf8,
    unbase64,
    when,
)

from playtally.functions.columns import ColumnLike, column, once
from playtally.functions.text import DIGITS, NUMERIC

_BASE64 = r"^[\p{Alnum}+/]*+={0,2}\z"
_NON_BASE64_CHARS = r"[^\p{Alnum}+/=]+"

# Maps VARIANT types to JSON types. Unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "corrupt",
}

# Random, so that a payload cannot spoof the wrapper added by `_parse_with_sentinels`.
_SENTINEL = secrets.token_hex(8)


def base64_bytes(text: ColumnLike) -> Column:
    """Decode base64, ignoring invalid characters such as line breaks. Bad padding returns null."""

    def decode_strict(candidate: Column) -> Column:
        is_padded = octet_length(candidate) % 4 == 0
        return when(is_padded & candidate.rlike(_BASE64), unbase64(candidate))

    # Nearly all records are clean, so the expensive cleanup runs only as a fallback.
    cleaned = array_join(split(text, _NON_BASE64_CHARS), "")
    return coalesce(decode_strict(column(text)), decode_strict(cleaned))


def decode_utf8(data: ColumnLike) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(column(data).cast("string"))


def with_parsed_json(
    df: DataFrame, text: ColumnLike, fields: Iterable[str]
) -> DataFrame:
    """Add a `doc` struct of the given top-level fields, or null if `text` is not a JSON object."""
    fields_ddl = ", ".join(
        [*(f"`{name}`: variant" for name in fields), "_mark: string"]
    )
    parsed = _parse_with_sentinels(
        text, f"struct<{fields_ddl}>", f'{{"_mark":"{_SENTINEL}"}}'
    )
    is_valid = _is_fully_parsed(col("doc"), col("doc.items._mark"))
    parsed_df = df.withColumn("doc", once(parsed))
    return parsed_df.withColumn("doc", when(is_valid, get("doc.items", 1)))


def documents(df: DataFrame, text: ColumnLike, fields: Iterable[str]) -> DataFrame:
    """Apply `with_parsed_json` and keep only the rows that contain a JSON object."""
    return with_parsed_json(df, text, fields).filter(col("doc").isNotNull())


def is_json(text: ColumnLike) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    parsed = _parse_with_sentinels(text, "string", f'"{_SENTINEL}"')
    return _is_fully_parsed(parsed, parsed["items"])


def parse_json_map(text: ColumnLike) -> Column:
    """Parse a JSON object's top-level fields into a map. Duplicate keys keep the last value."""
    return try_parse_json(text).try_cast("map<string, variant>")


def json_type(value: ColumnLike) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object'; SQL null if missing."""
    value_type = substring_index(schema_of_variant(value), "<", 1)
    cases = [
        when(value_type == variant_type, name)
        for variant_type, name in _JSON_TYPES.items()
    ]
    return coalesce(*cases, when(value_type.isNotNull(), "number"))


def as_text(value: ColumnLike) -> Column:
    """Cast a VARIANT to string, preserving strings and nulls and serializing the rest as JSON."""
    return column(value).try_cast("string")


def as_string(value: ColumnLike) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", as_text(value))


def as_number(value: ColumnLike, data_type: str = "double") -> Column:
    """Cast a number or numeric string to `data_type`, returning null for other values."""
    value_type = schema_of_variant(value)
    text = as_text(value)
    is_numeric = when(value_type == "STRING", text.rlike(NUMERIC)).otherwise(
        value_type != "BOOLEAN"
    )
    return when(is_numeric, column(value).try_cast(data_type))


def as_count(value: ColumnLike) -> Column:
    """Truncate a number or numeric string to bigint. Other values and overflow return null."""
    value_type = schema_of_variant(value)
    text = as_text(value)
    integer_part = when(
        text.rlike(NUMERIC), substring_index(text, ".", 1).try_cast("bigint")
    )
    return when(value_type == "STRING", integer_part).when(
        value_type != "BOOLEAN", column(value).try_cast("bigint")
    )


def as_integer(value: ColumnLike) -> Column:
    """Cast an integer or digit string to bigint. Other values, including fractions, return null."""
    value_type = schema_of_variant(value)
    is_integer = when(value_type == "STRING", as_text(value).rlike(DIGITS)).otherwise(
        value_type == "BIGINT"
    )
    return when(is_integer, column(value).try_cast("bigint"))


def _parse_with_sentinels(text: ColumnLike, data_type: str, sentinel: str) -> Column:
    """Parse the text as the middle element of a JSON array, between two sentinels.

    `from_json` alone stops after the first value and would accept trailing garbage. Input that
    closes the array loses the second sentinel, and input that opens another array loses the first.
    """
    wrapped = concat(
        lit(f'{{"items":[{sentinel},'), column(text), lit(f",{sentinel}]}}")
    )
    return from_json(
        wrapped, f"items array<{data_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def _is_fully_parsed(parsed: Column, markers: Column) -> Column:
    has_sentinels = (
        (size(markers) == 3)
        & (get(markers, 0) == _SENTINEL)
        & (get(markers, 2) == _SENTINEL)
    )
    return coalesce(has_sentinels & parsed["corrupt"].isNull(), lit(False))
