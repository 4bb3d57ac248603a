"""Parse CSV text stored in a column.

Spark's CSV reader applies one schema to all files and does not report a record's field count.
Uploads need per-file schemas and field counts, so their text is split with regular expressions.
All quantifiers are possessive to avoid backtracking and recursion on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from playtally.functions.columns import ColumnLike, column

BYTE_ORDER_MARK = "\ufeff"

_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD = _QUOTED + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field. Quotes only open at the start of a field."""
    text = concat(lit('"'), line) if starts_inside else line
    return when(line.contains('"'), text.rlike(_UNCLOSED_QUOTE)).otherwise(
        starts_inside
    )


def csv_records(content: ColumnLike) -> Column:
    """Split a file into records, header first, skipping blank lines. Quoted fields may span lines."""
    content = column(content)
    text = when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )
    return regexp_extract_all(text, lit(_RECORD), 0)


def parse_csv_fields(record: ColumnLike) -> Column:
    """Split a record into fields and unquote them. Spaces and backslashes are treated literally."""
    record = column(record)
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_QUOTED}[^,]*+),"), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    unquoted = substr(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(field)
