"""Nearest neighbour search by inner product, using binary quantization and exact rescoring.

The index and queries are split into bounded blocks, and each block pair (tile) is processed in one
task. The codes give each query-vector pair an estimated score with an error bound. Only vectors
whose upper bound reaches the query's current k-th best score are rescored, with no limit on their
number.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
)

from playtally.llm.batches import flatten_bytes
from playtally.llm.bit_codes import QuantizedVectors, Quantizer
from playtally.operators.ranking import top_per_group
from playtally.session import configure, get_shuffle_partitions
from playtally.sources.workspace import materialize


class VectorIndex(NamedTuple):
    """A materialized table (`vec_id`, `embedding`, `code`, `scale`, `spread`) and its quantizer."""

    rows: DataFrame
    quantizer: Quantizer


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> VectorIndex:
    """Build an index by quantizing valid (`vec_id`, `embedding`) rows around their centroid.

    Rows are skipped if the ID is null, or the vector is null, empty, all zeros or contains a null
    or non-finite value. Rows are deduplicated, and shorter vectors are treated as zero-padded.
    """
    configure(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    components = valid_vectors.select(posexplode("embedding").alias("axis", "value"))
    means = sorted(components.groupBy("axis").agg(avg("value")).collect())
    # Round to single precision to remove differences caused by summation order across tasks.
    centroid = np.float32([mean for _, mean in means] or [0]).astype(np.float64)
    quantizer = Quantizer.around(centroid, min_bits, seed)

    def encode(batches):
        for batch in batches:
            words, scale, spread = quantizer.encode(
                _to_matrix(batch["embedding"], len(centroid))
            )
            code = pa.array([row.tobytes() for row in words.T], pa.binary())
            names = [*batch.schema.names, "code", "scale", "spread"]
            yield pa.record_batch([*batch.columns, code, scale, spread], names)

    schema = f"{valid_vectors.schema.toNullable().toDDL()}, code binary, scale double, spread double"
    quantized = valid_vectors.distinct().mapInArrow(encode, schema)
    return VectorIndex(materialize(quantized, "codes"), quantizer)


def search(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = 20,
    confidence: float = 2.5,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the nearest neighbours of each valid query (`vec_id`, `embedding`), excluding its own ID.

    Returns `query_id`, 1-based `rank`, `vec_id` and the exact inner product `score`; ties go to the
    smaller ID. A true neighbour is missed only if its score is underestimated by more than
    `confidence` standard errors. With fewer than `neighbours` candidates, all are returned. An
    empty index or query set returns an empty result.
    """
    queries = materialize(_filter_valid_vectors(queries).distinct(), "queries")
    quantizer = index.quantizer
    index_blocks = max(1, math.ceil(index.rows.count() / block_rows))
    query_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_partitions = min(
        4 * index_blocks * query_blocks, get_shuffle_partitions(queries.sparkSession)
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        other_block_ids = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        block_id = pmod(F.hash("vec_id", "embedding"), lit(num_blocks))
        # Tiles are compute-bound, so Spark must not coalesce partitions based on their size.
        tiles = df.withColumn(block_col, block_id).withColumn(
            other_col, other_block_ids
        )
        keys = ["index_block", "query_block"]
        return tiles.repartition(num_partitions, *keys).groupBy(*keys)

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, index_block, quantizer, neighbours, confidence)

    candidates = (
        group_by_tile(queries, "query_block", query_blocks, "index_block", index_blocks)
        .cogroup(
            group_by_tile(
                index.rows, "index_block", index_blocks, "query_block", query_blocks
            )
        )
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
    )
    top_k = top_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], neighbours
    )
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def measure_recall(index: VectorIndex, queries: DataFrame, **options) -> float:
    """Return the recall of `search` against an exact brute-force search."""
    ground_truth = search(index, queries, **options | {"confidence": math.inf}).select(
        "query_id", "vec_id"
    )
    joined = ground_truth.join(
        search(index, queries, **options), ground_truth.columns, "left"
    )
    hits, total = joined.agg(count("rank"), count("*")).first()
    return hits / total if total else 1.0


def _search_tile(
    query_block: pa.Table,
    index_block: pa.Table,
    quantizer: Quantizer,
    neighbours: int,
    confidence: float,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_block) and len(index_block):
        dim = len(quantizer.centre)
        ids = index_block["vec_id"].to_numpy()
        vectors = _to_matrix(index_block["embedding"].combine_chunks(), dim)
        packed, _ = flatten_bytes(index_block["code"].combine_chunks())
        words = packed.view(np.uint64).reshape(len(ids), -1).T.copy()
        codes = QuantizedVectors(
            words, index_block["scale"].to_numpy(), index_block["spread"].to_numpy()
        )
        query_vectors = _to_matrix(query_block["embedding"].combine_chunks(), dim)
        for query_id, query in zip(
            query_block["vec_id"].to_numpy(), query_vectors, strict=True
        ):
            candidates = np.flatnonzero(ids != query_id)
            if len(candidates) > 2 * neighbours and confidence < math.inf:
                estimates, errors = quantizer.estimate(query, codes)
                by_estimate = np.argpartition(-estimates[candidates], 2 * neighbours)
                shortlist = candidates[by_estimate[: 2 * neighbours]]
                threshold = np.sort(_exact_inner_products(vectors[shortlist], query))[
                    -neighbours
                ]
                upper_bounds = estimates + confidence * errors
                upper_bounds[shortlist] = np.inf
                candidates = candidates[upper_bounds[candidates] >= threshold]
            scores = _exact_inner_products(vectors[candidates], query)
            top_k = np.lexsort((ids[candidates], -scores))[:neighbours]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )


def _exact_inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the inner product of each vector with the query.

    Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
    """
    return (vectors * query).sum(axis=1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert a list array to a float64 matrix, zero-padding or truncating each row to `dim`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]
