"""Adaptive prefix filtering (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).

All shingle sets are sorted in one global order, rarest first. If two sets share `overlap` shingles,
their first `m` common shingles lie within the first `size - overlap + m` of each. A document can
therefore extend its minimal prefix by `m - 1` tokens and require `m` matches. This scans more
posting lists but verifies fewer candidates, so each document picks the `m` with the lowest cost.
A candidate pair needs as many matches as the smaller `m` of its two documents.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    struct,
    when,
)

from playtally.llm.batches import map_texts, slice_batches
from playtally.llm.expressions import sanitize_text
from playtally.llm.shingles import shingle_sets
from playtally.operators.skew import lookup
from playtally.session import configure

MAX_MATCHES = 4

# Cost of verifying one shingle of a candidate, relative to scanning one posting list entry.
VERIFY_COST = 0.25

# Shingle frequencies are approximated with 2**22 counters (16 MB). The resulting order only affects
# performance: any global order finds all similar pairs.
COUNTER_BITS = 22
COUNTER_STRIPES = 512


class Similarity(NamedTuple):
    """Near-duplicate criteria: the shingle width and the minimum Jaccard similarity."""

    shingle_words: int
    threshold: Fraction

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> "Similarity":
        """Store the decimal threshold as a fraction so that comparisons use integer arithmetic."""
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]."
            )
        return cls(shingle_words, Fraction(threshold).limit_denominator(10**6))

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap.cast("long") * (numerator + denominator) >= numerator * (
            size + other_size
        )

    def size_bands(self, size: Column) -> Column:
        """Return a bitmask of two adjacent size bands. Sets with compatible sizes share a bit."""
        band = floor(log(1.01 / float(self.threshold), size)).cast("int")
        low, high = (
            call_function("shiftleft", lit(1).cast("long"), band + n) for n in (0, 1)
        )
        return low.bitwiseOR(high)

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap that a set of this size needs to meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-size * numerator // denominator)


def signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's set `size`, `least_overlap`, 128-bit `fingerprint` and longest `prefix`."""
    width = similarity.shingle_words
    counters = configure(docs.sparkSession).sparkContext.broadcast(
        count_shingle_frequencies(docs, width)
    )

    def compute_signature(shingles: np.ndarray) -> tuple:
        overlap = similarity.least_overlap(len(shingles))
        frequency_order = np.argsort(
            counters.value[_counter_index(shingles)], kind="stable"
        )
        prefix = shingles[frequency_order[: len(shingles) - overlap + MAX_MATCHES]]
        return (
            len(shingles),
            overlap,
            xxhash.xxh3_128_digest(shingles),
            prefix.view(np.int64),
        )

    schema = "size bigint, least_overlap int, fingerprint binary, prefix array<bigint>"
    return map_texts(
        docs,
        lambda texts: list(zip(*map(compute_signature, shingle_sets(texts, width)))),
        schema,
    )


def count_shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Return the total document frequency of the shingles that hash to each counter.

    Each task counts locally, then the partial counts are summed by stripe across the cluster.
    """
    stripe_size = 2**COUNTER_BITS // COUNTER_STRIPES

    def encode_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
        encoded = [
            stripe.astype(np.min_scalar_type(stripe.max())).tobytes()
            for stripe in stripes.values()
        ]
        return pa.record_batch({"stripe": list(stripes), "counts": encoded})

    def decode_counts(counts: bytes) -> np.ndarray:
        return np.frombuffer(counts, f"u{len(counts) // stripe_size}").astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**COUNTER_BITS, np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                counts, _counter_index(np.concatenate(shingle_sets(batch[0], width))), 1
            )
        yield encode_stripes(
            dict(enumerate(counts.reshape(COUNTER_STRIPES, stripe_size)))
        )

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            decode_counts(value.as_py())
            for batch in batches
            for value in batch["counts"]
        )
        yield encode_stripes({key[0].as_py(): sum(partial_counts)})

    schema = "stripe bigint, counts binary"
    partition_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, schema
    )
    counters = np.zeros((COUNTER_STRIPES, stripe_size), np.float32)
    for stripe, counts in (
        partition_counts.groupBy("stripe").applyInArrow(merge_counts, schema).collect()
    ):
        counters[stripe] = decode_counts(counts)
    return counters.ravel()


def build_prefix_postings(
    doc_signatures: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a posting for each adaptive prefix `token` that could produce a candidate pair.

    Each posting has `doc_id`, `size`, `position`, `lone` (the number of preceding tokens that no
    possible candidate shares) and `matches` (the number of prefix matches its document requires).
    """
    size = col("size")
    posting = struct("size", "position", "lone")
    postings = doc_signatures.select(
        "doc_id", size, "least_overlap", posexplode("prefix").alias("position", "token")
    )
    token_stats = postings.groupBy("token").agg(
        count("*").alias("length"),
        F.min(size).alias("smallest"),
        F.sum(size).alias("sizes"),
        bit_or(similarity.size_bands(size)).alias("bands"),
    )
    token_stats = token_stats.filter(bit_count("bands") < 2 * col("length")).drop(
        "bands"
    )
    doc_window = Window.partitionBy("doc_id", "size")

    def can_meet_threshold(candidate_size: Column, matches: Column | int) -> Column:
        overlap = overlap_upper_bound(posting, matches)
        return similarity.reached(overlap, size, candidate_size) & (
            overlap >= col("least_overlap")
        )

    def estimate_cost(matches: int) -> Column:
        """Estimate scan and verification cost, given that a candidate needs `matches` entries."""
        hits = when(
            can_meet_threshold(col("sizes") / col("length"), matches), col("length") - 1
        )
        hits = hits.when(can_meet_threshold(col("smallest"), matches), 1).otherwise(0)
        entries = F.sum(hits).over(doc_window)
        cost = entries + entries / matches * VERIFY_COST * size
        estimate = struct(cost.alias("cost"), lit(matches).alias("matches"))
        return when(col("least_overlap") >= matches, estimate)

    cheapest = array_min(array(*map(estimate_cost, range(1, MAX_MATCHES + 1))))
    has_enough_tokens = count("*").over(doc_window) >= least(
        "least_overlap", lit(MAX_MATCHES)
    )
    return (
        lookup(postings, token_stats, ["token"])
        .withColumn("lone", count_skipped_tokens())
        .withColumns({"matches": cheapest["matches"], "enough": has_enough_tokens})
        .filter(col("enough") & can_meet_threshold(col("smallest"), col("matches")))
        .select("token", "doc_id", size, "position", "lone", "matches")
    )


def count_skipped_tokens() -> Column:
    """Count the tokens before a posting that were filtered out of its document's rows."""
    position_window = Window.partitionBy("doc_id", "size").orderBy("position")
    return greatest(col("position") + 1 - count("*").over(position_window), lit(0))


def overlap_upper_bound(posting: Column, matches: Column | int) -> Column:
    """Return a pair's maximum overlap if this posting is among its first `matches` shared tokens."""
    return posting["size"] - greatest(
        posting["lone"], posting["position"] - matches + 1
    )


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - COUNTER_BITS)).view(np.int64)
