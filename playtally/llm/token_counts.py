"""Exact token counts for a byte-level BPE tokenizer, without shuffling texts or storing tokens.

A text's count is the sum over its pre-tokens, and a few thousand pre-tokens make up most of any
corpus. Their token counts are broadcast in a compact hash table. Each worker tokenizes the rest
and stores their counts in a bounded LRU cache. Both tiers are purely optimizations: their contents
do not affect the results.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from tokenizers import Tokenizer

from playtally.llm.batches import lengths_to_offsets, map_texts, slice_batches
from playtally.llm.expressions import sanitize_text
from playtally.llm.pretokens import character_classes, split_pretokens
from playtally.session import configure

CACHE_ENTRIES = 2**19
MAX_CACHED_BYTES = 64
COUNT_SLICE_BYTES = 4 * 2**20

# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_CODE_POINTS = {
    byte: 0x100 + offset
    for offset, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES))
}


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table_entries: int = 2**17
) -> DataFrame:
    """Return `n_bytes` and `n_tokens` for the full text of each (`doc_id`, `text`) row.

    No BOS or EOS token is added; a special token in the text counts as one token. The lookup table
    holds the `table_entries` most frequent pre-tokens in the corpus, using at most 36 bytes each.
    Null or empty text counts as 0, duplicate rows are preserved, and empty input returns an empty
    result.
    """
    spark = configure(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    base_counter = TokenCounter(tokenizer_json, TokenCountTable({}))
    frequent = find_frequent_pretokens(docs, table_entries)
    table = TokenCountTable(
        {pretoken: base_counter.encoded_length(pretoken) for pretoken in frequent}
    )
    # Workers reuse broadcast values across tasks, which also preserves the counter's cache.
    broadcast_counter = spark.sparkContext.broadcast(
        TokenCounter(tokenizer_json, table)
    )

    def count_batch(texts: pa.Array) -> list:
        return [pc.binary_length(texts), broadcast_counter.value.count(texts)]

    return map_texts(
        docs,
        count_batch,
        "n_bytes bigint, n_tokens bigint",
        slice_bytes=COUNT_SLICE_BYTES,
    )


def find_frequent_pretokens(docs: DataFrame, max_entries: int) -> list[bytes]:
    """Return up to `max_entries` short, recurring pre-tokens, most frequent first.

    Each task scans its whole partition, evicting the rarest pre-tokens when its counter grows too
    large. Only its top `max_entries` are shuffled and summed, so the totals are lower bounds.
    """
    char_classes = character_classes()

    def count_top_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in slice_batches(batches):
            pretokens = split_pretokens(batch.column("text"), char_classes)
            is_short = (
                pc.binary_length(pretokens.distinct).to_numpy() <= MAX_CACHED_BYTES
            )
            short_pretokens = pretokens.distinct.filter(is_short).to_numpy(
                zero_copy_only=False
            )
            frequencies = np.bincount(pretokens.indices)[is_short].tolist()
            counts.update(dict(zip(short_pretokens, frequencies, strict=True)))
            if len(counts) > 4 * max_entries:
                counts = Counter(dict(counts.most_common(2 * max_entries)))
        if top_counts := dict(counts.most_common(max_entries)):
            yield pa.record_batch(
                {"piece": list(top_counts), "seen": list(top_counts.values())}
            )

    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(count_top_pretokens, "piece binary, seen bigint")
    recurring = (
        partial_counts.groupBy("piece")
        .agg(F.sum("seen").alias("seen"))
        .filter("seen > 1")
    )
    # Unlike `collect`, this fetches only the final result, not every partition's top rows.
    top_pretokens = (
        recurring.orderBy(desc("seen"), "piece").limit(max_entries).toArrow()
    )
    return top_pretokens["piece"].to_pylist()


class TokenCountTable:
    """Hash table of token counts for short pre-tokens, keyed by 64-bit fingerprint.

    Uses linear probing with a load factor of at most 0.5.
    """

    def __init__(self, token_counts: dict[bytes, int]):
        capacity = 1 << (2 * len(token_counts)).bit_length()
        self._keys = np.zeros(capacity, np.uint64)
        self._lengths = np.zeros(capacity, np.uint8)
        for pretoken, token_count in token_counts.items():
            key = xxhash.xxh3_64_intdigest(pretoken)
            slot = key % capacity
            while self._lengths[slot]:
                slot = (slot + 1) % capacity
            self._keys[slot], self._lengths[slot] = key, token_count

    def lookup(self, pretokens: list[bytes]) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys = np.fromiter(
            map(xxhash.xxh3_64_intdigest, pretokens), np.uint64, len(pretokens)
        )
        mask = len(self._keys) - 1
        slots, pending = keys & mask, np.arange(len(keys))
        while len(pending):
            probe_slots = slots[pending]
            pending = pending[
                (self._lengths[probe_slots] != 0)
                & (self._keys[probe_slots] != keys[pending])
            ]
            slots[pending] = (slots[pending] + 1) & mask
        return self._lengths[slots].astype(np.int64)


class TokenCounter:
    """Token counter that tries the lookup table, then a per-process cache, then the tokenizer."""

    def __init__(self, tokenizer_json: str, table: TokenCountTable):
        added_tokens = sorted(
            _added_tokens(json.loads(tokenizer_json)), key=len, reverse=True
        )
        self._added = (
            re.compile("|".join(map(re.escape, added_tokens))) if added_tokens else None
        )
        self._definition = tokenizer_json
        self._table = table
        self._classes = character_classes()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._added:
            return self._count_ordinary(texts)
        split_texts = [self._added.split(text) for text in texts.to_pylist()]
        num_segments = np.array([len(parts) for parts in split_texts], np.int64)
        segments = pa.array(
            [part for parts in split_texts for part in parts], pa.large_string()
        )
        return (
            _segment_sums(
                self._count_ordinary(segments), lengths_to_offsets(num_segments)
            )
            + num_segments
            - 1
        )

    def encoded_length(self, pretoken: bytes) -> int:
        """Return the token count of one pre-token by calling the tokenizer directly."""
        return len(
            self._model.tokenize(
                pretoken.decode("latin-1").translate(_NON_PRINTABLE_CODE_POINTS)
            )
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pretokens = split_pretokens(texts, self._classes)
        distinct = pretokens.distinct.to_numpy(zero_copy_only=False)
        token_counts = self._table.lookup(distinct)
        is_miss = token_counts == 0
        cached_length = self._cached_length
        token_counts[is_miss] = [
            (
                cached_length(pretoken)
                if len(pretoken) <= MAX_CACHED_BYTES
                else self.encoded_length(pretoken)
            )
            for pretoken in distinct[is_miss]
        ]
        return _segment_sums(token_counts[pretokens.indices], pretokens.bounds)

    @cached_property
    def _model(self):
        return Tokenizer.from_str(self._definition).model

    @cached_property
    def _cached_length(self):
        return lru_cache(CACHE_ENTRIES)(self.encoded_length)


def _added_tokens(config: dict) -> list[str]:
    """Validate that the tokenizer supports counting by pre-token, and return its added tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "Only plain byte-level tokenizers with the usual split can be counted."
        )
    return [token["content"] for token in added_tokens]


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])
