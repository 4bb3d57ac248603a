r"""Vectorized pre-tokenization of text batches for byte-level BPE.

The pre-tokens are the matches of the standard split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The matches cover the whole text, so only their start offsets are needed. These are computed with a
few array operations on the bytes, without creating a Python object per pre-token.
"""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from playtally.llm.batches import unflatten_bytes, flatten_bytes

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens. Text i is `distinct[indices[bounds[i] : bounds[i + 1]]]`."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray


@cache
def character_classes() -> np.ndarray:
    """Return the character class of every code point, using the tokenizer library's regex engine.

    Python's tables use a different Unicode version and would split newer scripts differently.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    class_table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        class_table[_code_points(matched_chars)] = char_class
    return class_table


def split_pretokens(texts: pa.Array, class_table: np.ndarray) -> Pretokens:
    """Split non-null UTF-8 texts into pre-tokens using the table from `character_classes`."""
    data, text_bounds = flatten_bytes(texts)
    byte_classes = _byte_classes(data, class_table)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_bounds] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a plain space, it
    # becomes part of the next pre-token.
    is_space = byte_classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    is_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    offsets = np.flatnonzero(is_start)
    pretokens = unflatten_bytes(data, offsets).dictionary_encode()
    bounds = np.searchsorted(offsets, text_bounds)
    return Pretokens(pretokens.dictionary, pretokens.indices.to_numpy(), bounds)


def _byte_classes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the UTF-8 character it belongs to."""
    byte_classes = class_table[data]
    is_multibyte = data >= 0x80
    code_points = _code_points(data[is_multibyte].tobytes().decode())
    byte_classes[is_multibyte] = np.repeat(
        class_table[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
