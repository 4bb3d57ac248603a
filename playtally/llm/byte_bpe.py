"""Byte-level BPE encoding and decoding with a rank-based vocabulary.

Token ids are packed into one binary value per document as little-endian unsigned 32-bit integers,
readable with `numpy.frombuffer(ids, ID_TYPE)`. Neither encoding nor decoding requires a shuffle.
"""

import base64
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from playtally.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    concat_ranges,
    map_texts,
)
from playtally.llm.pretokens import character_classes, split_pretokens
from playtally.llm.rank_queue import RankQueue

ID_TYPE = np.dtype("<u4")

# Larger slices amortize the fixed cost of each rank in use and of merging each distinct word.
ENCODE_SLICE_BYTES = 6 * 2**20

_NONE = -1


class Vocabulary:
    """Byte tokens indexed by rank. Adjacent tokens can merge if their concatenation is a token."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(self.size)), pa.large_binary()
        )
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NONE)]).T.copy()

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(line[0]): int(line[1]) for line in lines if line})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if the pair cannot be merged."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full `text`, returning `doc_id`, the token `ids` and `n_tokens`.

    Special tokens are treated as ordinary text. Null or empty text produces no ids, duplicate rows
    are preserved, and empty input returns an empty result.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, character_classes())
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        vocab, char_classes = broadcast.value
        pretokens = split_pretokens(texts, char_classes)
        ids = merge_pretokens(pretokens.distinct, vocab)
        return [concat_ranges(ids.take(pretokens.indices), pretokens.bounds)]

    encoded_df = map_texts(docs, encode, "ids binary", slice_bytes=ENCODE_SLICE_BYTES)
    return encoded_df.withColumn("n_tokens", count_token_ids("ids"))


def decode_documents(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `ids`, returning the `keep` columns and the `decoded` bytes.

    Null `ids` decode to empty bytes. An out-of-vocabulary id fails the job, since it means the ids
    were encoded with a different vocabulary.
    """
    broadcast = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode(packed_ids: pa.Array) -> list[pa.Array]:
        data, offsets = flatten_bytes(packed_ids)
        ids, tokens = data.view(ID_TYPE), broadcast.value
        if (
            ids.max(initial=0) >= len(tokens)
            or (token_bytes := tokens.take(ids)).null_count
        ):
            raise ValueError("Some token ids are not in this vocabulary.")
        return [concat_ranges(token_bytes, offsets // ID_TYPE.itemsize)]

    ids = coalesce("ids", lit(b"")).alias("_ids")
    return map_texts(encoded_df, decode, "decoded binary", keep, text=ids)


def count_token_ids(ids: Column | str) -> Column:
    """Return the number of token ids packed in a binary value."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


def merge_pretokens(pretokens: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each pre-token as ids, merging the lowest-ranked pair first (leftmost on ties)."""
    token_list = _TokenLinkedList(pretokens, vocabulary)
    while token_list.queue:
        rank, entries = token_list.queue.pop()
        token_list.merge(rank, np.concatenate(entries))
    return token_list.ids()


class _TokenLinkedList:
    """A doubly linked list of tokens for a batch of pre-tokens, each delimited by sentinels.

    Each queue bucket holds the positions of pairs that had that merge rank when enqueued. A whole
    bucket is merged at once, so total work scales with the input bytes and the number of steps with
    the vocabulary size. A single 1 MB pre-token therefore costs the same as 1 MB of words.
    """

    def __init__(self, pretokens: pa.Array, vocabulary: Vocabulary):
        data, offsets = flatten_bytes(pretokens)
        self.vocabulary = vocabulary
        self.gaps = offsets + np.arange(len(offsets))
        self.token = np.insert(vocabulary.byte_ranks[data], offsets, _NONE)
        positions = np.arange(len(self.token), dtype=np.int32)
        self.previous = positions - 1
        self.next = positions + 1
        self.pair_rank = np.full_like(self.token, _NONE)
        self.queue = RankQueue(vocabulary.size)
        self._offer(positions[:-1], vocabulary.merged(self.token[:-1], self.token[1:]))

    def merge(self, rank: int, entries: np.ndarray) -> None:
        """Merge the pairs in one bucket from left to right, skipping stale entries."""
        valid_positions = np.sort(entries[self.pair_rank[entries] == rank])
        if not len(valid_positions):
            return
        left = self._without_overlaps(valid_positions)
        right = self.next[left]
        before = self.previous[left]
        after = self.next[right]
        token_before = self.token[before]
        merged = np.full_like(left, rank)
        adjacent = np.flatnonzero(after[:-1] == left[1:]) + 1
        before[adjacent], token_before[adjacent] = left[adjacent - 1], rank
        rank_before = self.vocabulary.merged(token_before, merged)
        rank_after = self.vocabulary.merged(merged, self.token[after])

        # If a merge creates a lower-ranked pair, it takes priority over the rest of the bucket.
        has_lower_rank = (
            np.minimum(rank_before.view(np.uint64), rank_after.view(np.uint64)) < rank
        )
        if has_lower_rank.any():
            end = has_lower_rank.argmax() + 1
            self.queue.push(rank, valid_positions[valid_positions > left[end - 1]])
            left = left[:end]
            right = right[:end]
            before = before[:end]
            after = after[:end]
            rank_before = rank_before[:end]
            rank_after = rank_after[:end]

        self.token[left] = rank
        self.token[right] = self.pair_rank[right] = _NONE
        self.next[left], self.previous[after] = after, left
        self._offer(left, rank_after)
        self._offer(before, rank_before)

    def ids(self) -> pa.Array:
        """Return the remaining token ids of each pre-token."""
        positions = np.flatnonzero(self.token != _NONE)
        return unflatten_bytes(
            self.token[positions].astype(ID_TYPE), positions.searchsorted(self.gaps)
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each overlapping run (e.g. "aaaa"), starting with the first."""
        overlaps = self.next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return positions[(index - run_start) % 2 == 0]

    def _offer(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Update pair ranks, invalidating older queue entries, and enqueue the mergeable pairs."""
        self.pair_rank[positions] = ranks
        mergeable = np.flatnonzero(ranks != _NONE)
        if not len(mergeable):
            return
        mergeable = mergeable[ranks[mergeable].argsort()]
        positions = positions[mergeable]
        ranks = ranks[mergeable]
        rank_boundaries = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
        for start, end in pairwise([0, *rank_boundaries, len(ranks)]):
            self.queue.push(ranks.item(start), positions[start:end])
