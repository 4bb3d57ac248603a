"""Apply NumPy and Arrow functions to text columns in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.functions.columns import ColumnLike
from playtally.llm.expressions import sanitize_text
from playtally.session import configure

SLICE_BYTES = 2 * 2**20


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[ColumnLike] = ("doc_id",),
    text: ColumnLike | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to the texts, returning each row's `keep` columns followed by the computed ones.

    `func` must return one Arrow array, NumPy array or list for each column of `schema`.
    """
    configure(df.sparkSession)
    input_df = df.select(
        *keep, sanitize_text().alias("_text") if text is None else text
    )
    computed_schema = StructType.fromDDL(schema)
    output_schema = StructType(input_df.schema.fields[:-1] + computed_schema.fields)
    names = output_schema.names
    types = to_arrow_schema(computed_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            *passthrough, texts = batch.columns
            computed = [
                _to_arrow_array(*pair) for pair in zip(func(texts), types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*passthrough, *computed], names)

    return input_df.mapInArrow(process_batches, output_schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row slices whose last column holds at most `slice_bytes` bytes plus one value."""
    for batch in batches:
        lengths = pc.binary_length(batch.columns[-1]).to_numpy()
        slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
            # Arrow would otherwise retain each operator's peak memory for the worker's lifetime.
            pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the n + 1 offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `flatten_bytes`. Offsets are measured in elements of `data`, not in bytes."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_ranges(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate `values[start:end]` for each pair of consecutive bounds."""
    data, offsets = flatten_bytes(values)
    return unflatten_bytes(data, offsets[bounds])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
