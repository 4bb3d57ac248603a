"""Helpers for building test data and comparing results."""

import base64
import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playtally.sources.tables import SCHEMAS, read_table, table_path
from playtally.streaming.runtime import AVAILABLE_NOW_TRIGGER


class DataFolder:
    """A test directory for input tables and outputs. Each `add` appends one Parquet file."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.root = str(root)

    def add(self, table: str, rows: list[dict]) -> str:
        table_dir = Path(table_path(self.root, table))
        table_dir.mkdir(exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_file = table_dir / "_incomplete"
        pq.write_table(
            pa.Table.from_pylist(rows, _ddl_to_arrow_schema(SCHEMAS[table])), temp_file
        )
        temp_file.rename(part_file)
        return str(table_dir)

    def frame(self, table: str, rows: list[dict]) -> DataFrame:
        self.add(table, rows)
        return read_table(self.spark, self.root, table)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def file(self, name: str, text: str) -> str:
        file_path = Path(self.path(name))
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_bytes(text.encode())
        return str(file_path)


def run_stream_to_completion(
    start_query: Callable[..., StreamingQuery], data: DataFolder, *paths
) -> None:
    """Start or resume a streaming query and wait until it has processed all available data."""
    start_query(
        data.spark, *paths, data.path("checkpoint"), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set Spark session configs and unset them on exit. Previous values are not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = _ddl_to_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def payload(**fields) -> bytes:
    return json.dumps(fields).encode()


def record(sequence_no: str | None, data: bytes | str | None) -> dict:
    """Build a Kinesis record. Bytes are base64-encoded; strings are passed through unchanged."""
    encoded = base64.b64encode(data).decode() if isinstance(data, bytes) else data
    return {"kinesis": {"sequence_no": sequence_no, "data": encoded}}


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as nested tuples, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that rows match within floating-point tolerance, ignoring row order."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    if not _values_equal(tuple(actual_rows), tuple(expected_rows)):
        assert actual_rows == expected_rows


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                conn.register(table, pq.read_table(path))
        expected = conn.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows_equal(df, collect_rows(expected))


def get_physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_equal(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
    return one == other
