"""Pack examples into training sequences under three capacity constraints.

Each sequence has a limit on tokens, segments and loss tokens. This is vector bin packing, solved
with the dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011): among
the examples that fit, pick the one whose demand vector best aligns with the remaining capacity.
A sequence with little loss budget left therefore favours examples with long prompts.

Examples are hash-partitioned into pools, which mixes sources, and each pool is packed by one task.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from playtally.functions.columns import zero_if_null
from playtally.llm.expressions import concat_bytes
from playtally.session import configure, get_shuffle_partitions
from playtally.sources.workspace import materialize


class SequenceLimits(NamedTuple):
    """Capacity limits for a single training sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits,
    key: Sequence[str] = ("doc_id", "start"),
    pool_size: int = 4096,
) -> DataFrame:
    """Assign each example (`length`, `loss_tokens`) a `sequence_id` and an `offset` within it.

    Existing columns with those two names are replaced, and all others are preserved. Offsets are
    contiguous from 0, while sequence ids may have gaps. Ties go to the lower `key`, so the result
    does not depend on partitioning. Null sizes count as 0, duplicate rows are preserved, and an
    example that exceeds a limit gets its own sequence. Empty input returns an empty result.
    """
    spark = configure(examples.sparkSession)
    examples = examples.drop("sequence_id", "offset")
    with_sizes = examples.select(
        struct("*").alias("example"),
        struct(*key).alias("key"),
        *(
            zero_if_null(name).cast("long").alias(name)
            for name in ("length", "loss_tokens")
        ),
    )
    pooled, num_pools = _assign_pools(with_sizes, pool_size)
    sort_keys = [(("key", name), "ascending") for name in key] + [
        ("length", "ascending")
    ]

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(sort_keys)
        lengths = pool["length"].to_numpy()
        loss_counts = pool["loss_tokens"].to_numpy()
        sequences, offsets = place(lengths, loss_counts, limits)
        ids = sequences * num_pools + pool["pool"].to_numpy()
        return pa.table(
            {"example": pool["example"], "sequence_id": ids, "offset": offsets}
        )

    schema = (
        StructType([pooled.schema["example"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    # Packing is CPU-bound, so Spark must not coalesce these partitions based on their size.
    repartitioned = pooled.repartition(
        min(num_pools, get_shuffle_partitions(spark)), "pool"
    )
    packed = repartitioned.groupBy("pool").applyInArrow(pack_pool, schema)
    return packed.select("example.*", "sequence_id", "offset")


def place(
    lengths: np.ndarray, loss_counts: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool and return each example's sequence index and offset."""
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    oversized = (lengths > limits.tokens) | (loss_counts > limits.loss_tokens)
    sequence = int(oversized.sum())
    sequences[oversized] = np.arange(sequence)
    pending = ~oversized
    # Demand and remaining capacity are both normalized by the limit. Every example uses one segment,
    # so that term of the dot product is constant and only the segment limit itself matters.
    token_weights = lengths / limits.tokens**2
    loss_weights = loss_counts / limits.loss_tokens**2
    while pending.any():
        tokens_left, segments_left, loss_left = limits
        candidates = np.flatnonzero(pending)
        while len(candidates):
            scores = (
                token_weights[candidates] * tokens_left
                + loss_weights[candidates] * loss_left
            )
            best = candidates[scores.argmax()]
            sequences[best], offsets[best], pending[best] = (
                sequence,
                limits.tokens - tokens_left,
                False,
            )
            tokens_left = tokens_left - lengths[best]
            segments_left = segments_left - 1
            loss_left = loss_left - loss_counts[best]
            fits = (
                (lengths[candidates] <= tokens_left)
                & (loss_counts[candidates] <= loss_left)
                & (segments_left > 0)
            )
            candidates = candidates[fits & pending[candidates]]
        sequence += 1
    return sequences, offsets


def assemble_sequences(
    packed: DataFrame, key: str = "doc_id", binary_cols: Sequence[str] = ("ids",)
) -> DataFrame:
    """Return one row per `sequence_id` with its `segments` and concatenated, unpadded `binary_cols`."""
    part = struct("offset", "length", "loss_tokens", key, *binary_cols)
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    contents = (concat_bytes(col("parts")[name]).alias(name) for name in binary_cols)
    segments = transform("parts", lambda segment: segment.dropFields(*binary_cols))
    return sequences.select("sequence_id", *contents, segments.alias("segments"))


def _assign_pools(df: DataFrame, pool_size: int) -> tuple[DataFrame, int]:
    """Assign each row a `pool` by hashing its `key`, and return the rows and the number of pools.

    Rows in pools that are oversized due to key skew are redistributed across all pools.
    """
    df = materialize(df.withColumn("serial", monotonically_increasing_id()), "examples")
    num_pools = max(1, math.ceil(df.count() / pool_size))
    df = df.withColumn("pool", pmod(xxhash64("key"), lit(num_pools)))
    skewed_pools = df.groupBy("pool").count().filter(col("count") > 2 * pool_size)
    skewed_pools = materialize(skewed_pools, "crowded-pools")
    new_pool = when(col("count").isNotNull(), pmod(xxhash64("serial"), lit(num_pools)))
    rebalanced = df.join(skewed_pools, "pool", "left").withColumn(
        "pool", coalesce(new_pool, "pool")
    )
    return rebalanced.drop("count", "serial"), num_pools
