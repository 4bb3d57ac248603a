"""Read CSV files of any size in parallel, even when their values contain line breaks.

Spark's multi-line reader assigns a whole file to one task, because a task that starts mid-file
cannot know whether it is inside quotes. Here a first pass scans each split from both possible
quote states, and chaining those summaries resolves the actual state. Each split then joins its own
lines into records without a shuffle. Records that span splits are assembled from the summaries.
"""

from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lag,
    last,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.functions.csv_text import ends_inside_quotes
from playtally.session import configure
from playtally.sources.workspace import materialize

# A multi-line record over this size is assumed to have an unclosed quote and fails the job.
MAX_RECORD_BYTES = 8 * 2**20

HEAD_LINES = 200

_BLANK_LINES = ["", "\r"]
_WHOLE_FILE_STATE = {"starts_inside": False, "has_header": True}
_RECORD_SCHEMA = "record string, is_header boolean"
_SPLIT_SCAN_TYPE = (
    "struct<ends_inside: boolean, records: bigint, head: string, tail: string>"
)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each non-blank `record` in the files at `path`, with an `is_header` flag."""
    max_bytes = MAX_RECORD_BYTES
    lines = _read_lines(spark, path)

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, split_batches in _group_by_split(batches):
            yield from _parse_intra_split_records(split_batches, max_bytes)

    def assemble_records(lines_with_state: DataFrame) -> DataFrame:
        error = raise_error(
            lit("The splits of the files changed while they were read.")
        )
        flags = {
            name: coalesce(name, when(col("is_part"), error).otherwise(default))
            for name, default in _WHOLE_FILE_STATE.items()
        }
        return lines_with_state.withColumns(flags).mapInArrow(
            join_lines, _RECORD_SCHEMA
        )

    split_lines = lines.where(
        col("is_part") & (col("file_size") > _get_min_split_bytes(spark))
    )
    if split_lines.isEmpty():
        null_flags = dict.fromkeys(_WHOLE_FILE_STATE, lit(None))
        records = assemble_records(lines.withColumns(null_flags))
    else:
        summaries = materialize(_summaries(split_lines, max_bytes), "summaries")
        splits = materialize(_propagate_quote_state(summaries), "splits")
        # Only two flags per split, so the broadcast is smaller than Spark's own list of splits.
        start_states = broadcast(splits.select("split", *_WHOLE_FILE_STATE))
        intra_split_records = assemble_records(
            lines.join(start_states, "split", "left")
        )
        records = intra_split_records.union(
            _assemble_cross_split_records(splits, summaries, max_bytes)
        )
    return _finalize_records(records, max_bytes)


def read_first_records(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_csv_records`, but return only records ending in the first `HEAD_LINES` lines."""
    flags = {
        name: lit(value)
        for name, value in {**_WHOLE_FILE_STATE, "is_part": True}.items()
    }
    head_rows = (
        _read_lines(spark, path)
        .where("split.start = 0")
        .withColumns(flags)
        .head(HEAD_LINES)
    )
    batches = pa.Table.from_pylist(
        [row.asDict(recursive=True) for row in head_rows]
    ).to_batches()
    parsed = [
        list(_parse_intra_split_records(split_batches, MAX_RECORD_BYTES))
        for _, split_batches in _group_by_split(batches)
    ]
    records = pa.Table.from_batches(
        chain(*parsed), to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    )
    return _finalize_records(spark.createDataFrame(records), MAX_RECORD_BYTES)


def _finalize_records(records: DataFrame, max_bytes: int) -> DataFrame:
    error_message = lit(
        f"A CSV record is longer than {max_bytes} bytes. Is a quote left open?"
    )
    record = coalesce("record", raise_error(error_message))
    record = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    return records.withColumn("record", record)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its `split` and whether it `opens` or `stays` inside a quoted value."""
    value = col("value")
    metadata = col("_metadata")
    split = struct(
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["file_block_start"].alias("start"),
        metadata["file_block_length"].alias("length"),
    )
    text = configure(spark).read.text(path, lineSep="\n")
    return text.select(
        split.alias("split"),
        metadata["file_size"].alias("file_size"),
        (metadata["file_block_length"] < metadata["file_size"]).alias("is_part"),
        ends_inside_quotes(value, starts_inside=False).alias("opens"),
        ends_inside_quotes(value, starts_inside=True).alias("stays"),
        value,
    )


def _get_min_split_bytes(spark: SparkSession) -> int:
    """Return the size up to which Spark never splits a file, so the first pass can skip it."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())


class _LineJoiner:
    """Joins the lines of one split into records. Oversized multi-line records become null."""

    def __init__(self, starts_inside: bool, max_bytes: int):
        self.inside = self._awaits_head = starts_inside
        self.head: str | None = None
        self.records = 0
        self._limit = max_bytes
        self.unfinished: pa.Array | None = None

    def feed(self, lines: pa.RecordBatch) -> pa.Array:
        """Consume a batch of lines and return the records that end in it and began in this split."""
        texts = lines["value"]
        in_quotes = self._states(
            *(lines[name].to_numpy(False) for name in ("opens", "stays"))
        )
        if self.unfinished is not None:
            texts = pa.concat_arrays([self.unfinished, texts])
            in_quotes = np.append(True, in_quotes)
        offsets = np.flatnonzero(np.concatenate([[True], ~in_quotes[:-1], [True]]))
        line_break = pa.scalar("\n", texts.type)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, texts), line_break)
        is_valid_size = pc.or_(
            pc.less_equal(pc.binary_length(joined), self._limit), np.diff(offsets) == 1
        )
        joined = pc.if_else(is_valid_size, joined, None)

        self.inside = bool(in_quotes[-1])
        joined, self.unfinished = (
            (joined[:-1], joined[-1:]) if self.inside else (joined, None)
        )
        joined = joined.filter(
            pc.invert(pc.is_in(joined, pa.array(_BLANK_LINES, texts.type)))
        )
        self.records += len(joined)
        if self._awaits_head and len(joined):
            self.head, self._awaits_head, joined = joined[0].as_py(), False, joined[1:]
        return joined

    def course(self) -> dict:
        """Return the split's final quote state, completed record count and boundary fragments."""
        tail = None if self.unfinished is None else self.unfinished[0].as_py()
        return dict(
            ends_inside=self.inside, records=self.records, head=self.head, tail=tail
        )

    def _states(self, opens: np.ndarray, stays: np.ndarray) -> np.ndarray:
        """Return whether each line ends inside quotes. A line sets, toggles or keeps that state."""
        flipped = np.cumsum(opens & ~stays) % 2 == 1
        last_set_idx = np.maximum.accumulate(
            np.where(opens == stays, np.arange(len(opens)), -1)
        )
        return flipped ^ np.where(
            last_set_idx < 0, self.inside, (opens ^ flipped)[last_set_idx]
        )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator]]:
    """Group a task's batches by split. Relies on each split's lines arriving contiguously."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split_keys = np.stack(
                [field.to_numpy() for field in batch["split"].flatten()]
            )
            boundaries = (
                np.flatnonzero((split_keys[:, 1:] != split_keys[:, :-1]).any(axis=0))
                + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        slice_batches(), key=lambda batch_slice: batch_slice["split"][0].as_py()
    )


def _parse_intra_split_records(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the records that are fully contained in one split."""
    first_batch = next(batches)
    (split,) = first_batch.select(["is_part", "starts_inside", "has_header"])[
        :1
    ].to_pylist()
    joiner = _LineJoiner(split["starts_inside"], max_bytes)
    header_pending = split["has_header"]

    def iter_records() -> Iterator[pa.Array]:
        yield from map(joiner.feed, chain([first_batch], batches))
        if joiner.inside and not split["is_part"]:
            yield joiner.unfinished

    for records in filter(len, iter_records()):
        is_header = (np.arange(len(records)) == 0) & header_pending
        header_pending = False
        yield pa.record_batch({"record": records, "is_header": is_header})


def _summaries(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Summarize each split for both possible start states: outside and inside quotes."""
    scan_fields = StructType.fromDDL(
        f"from_outside {_SPLIT_SCAN_TYPE}, from_inside {_SPLIT_SCAN_TYPE}"
    )
    schema = StructType([lines.schema["split"], *scan_fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, split_batches in _group_by_split(batches):
            outside = _LineJoiner(False, max_bytes)
            inside = _LineJoiner(True, max_bytes)
            for batch in split_batches:
                outside.feed(batch)
                inside.feed(batch)
            row = {
                "split": split,
                "from_outside": outside.course(),
                "from_inside": inside.course(),
            }
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return lines.mapInArrow(summarize, schema)


def _propagate_quote_state(summaries: DataFrame) -> DataFrame:
    """Resolve each split's actual quote state. Like a line, a split sets, toggles or keeps it."""
    file_window = Window.partitionBy("split.file").orderBy("split.start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = col("from_outside.ends_inside")
    stays = col("from_inside.ends_inside")
    base_state = last(when(opens == stays, opens != col("flipped")), True).over(
        file_window
    )
    has_text = expr("records > 0 OR ends_inside")
    scans_without_fragments = {
        name: col(name).dropFields("head", "tail")
        for name in ("from_outside", "from_inside")
    }
    return (
        summaries.withColumns(scans_without_fragments)
        .withColumn("flipped", count_if(opens & ~stays).over(file_window) % 2 == 1)
        .withColumn("state", col("flipped") != coalesce(base_state, lit(False)))
        .withColumn("starts_inside", lag("state", default=False).over(file_window))
        .select("split", "starts_inside", inline(array(_select_split_scan())))
        .withColumn("has_header", count_if(has_text).over(preceding_window) == 0)
        .withColumn(
            "ended_before", coalesce(F.sum("records").over(preceding_window), lit(0))
        )
    )


def _select_split_scan() -> Column:
    return when(col("starts_inside"), col("from_inside")).otherwise(col("from_outside"))


def _assemble_cross_split_records(
    splits: DataFrame, summaries: DataFrame, max_bytes: int
) -> DataFrame:
    """Assemble records that span splits, grouping fragments by file and preceding record count."""
    fragment_cols = {name: _select_split_scan()[name] for name in ("head", "tail")}
    boundary_splits = (
        splits.where("starts_inside OR ends_inside")
        .join(summaries, "split")
        .withColumns(fragment_cols)
    )
    heads = boundary_splits.where("starts_inside AND records > 0").select(
        "split", "ended_before", "head"
    )
    tails = boundary_splits.where("ends_inside").selectExpr(
        "split", "ended_before + records", "tail"
    )
    record_window = Window.partitionBy("split.file", "ended_before")
    record_bytes = (
        F.sum(coalesce(octet_length("text"), lit(max_bytes + 1)) + 1).over(
            record_window
        )
        - 1
    )
    fragments = sort_array(
        collect_list(when(col("fits"), struct("split.start", "text")))
    )
    return (
        heads.union(tails)
        .withColumnRenamed("head", "text")
        .withColumn("fits", record_bytes <= max_bytes)
        .groupBy("split.file", "ended_before", "fits")
        .agg(array_join(fragments["text"], "\n").alias("text"))
        .select(when(col("fits"), col("text")), col("ended_before") == 0)
    )
