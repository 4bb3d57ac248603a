"""Compute 64-bit hashes of words and word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playtally.llm.batches import lengths_to_offsets

# An odd multiplier (2**64 over the golden ratio) that makes a shingle's hash depend on word order.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Hash each text's words in order, after lowercasing A-Z and splitting on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    return np.split(hashes[encoded.indices.to_numpy()[is_word]], offsets[1:-1])


def shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all `width`-word shingles.

    Input shorter than `width` yields one shingle, and empty input yields none.
    """
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, width):
        hashes = hashes * _MULTIPLIER + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the `shingle_set` of each text."""
    return [shingle_set(word_hashes, width) for word_hashes in hash_words(texts)]
