"""Convert documents or prompt-response pairs into tokenized examples for packing."""

from collections.abc import Callable, Sequence
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
)
from tokenizers import Tokenizer

from playtally.functions.columns import ColumnLike
from playtally.llm.batches import (
    lengths_to_offsets,
    unflatten_bytes,
    concat_ranges,
    map_texts,
)
from playtally.llm.byte_bpe import ID_TYPE, count_token_ids
from playtally.llm.expressions import let, sanitize_text
from playtally.llm.packing import SequenceLimits

TOKENIZE_SLICE_BYTES = 6 * 2**20
WORDS_PER_CALL = 256

# Approximate memory limit for each worker's cache of token ids by word.
WORD_CACHE_BYTES = 32 * 2**20


def make_examples(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize each row (`doc_id`, `text`), append `end_id` and split into chunks within `limits`.

    `prompt` optionally names a column whose tokens are prepended and masked from the loss. An
    example is split only if it exceeds the limits. Returns one row per chunk with `doc_id`, `start`
    (token offset in the example), `length`, `loss_tokens` (number of trailing tokens that contribute
    to the loss), `doc_tokens` and `ids`. Null or empty text encodes to just `end_id`, duplicate rows
    produce duplicate chunks, and empty input returns an empty result.
    """
    encode_column = make_column_encoder(docs.sparkSession, tokenizer_path)
    if prompt:
        with_prompt = encode_column(docs, prompt, "asked", ["doc_id", "text"])
    else:
        with_prompt = docs.select("doc_id", "text", lit(b"").alias("asked"))
    ids = concat("asked", "answer", lit(np.array(end_id, ID_TYPE).tobytes()))
    tokenized = encode_column(
        with_prompt, "text", "answer", ["doc_id", "asked"]
    ).select(
        "doc_id",
        ids.alias("whole"),
        count_token_ids("asked").alias("prompt_tokens"),
        (count_token_ids("asked") + count_token_ids("answer") + 1).alias("doc_tokens"),
    )
    exceeds_loss_limit = col("doc_tokens") - col("prompt_tokens") > limits.loss_tokens
    chunk_size = when(
        exceeds_loss_limit, min(limits.tokens, limits.loss_tokens)
    ).otherwise(limits.tokens)
    chunks = tokenized.select(
        "doc_id",
        "prompt_tokens",
        "doc_tokens",
        inline(_split_into_chunks(col("whole"), chunk_size.cast("long"))),
    )
    length = count_token_ids("ids")
    tokens_after_prompt = greatest(col("start") + length - col("prompt_tokens"), lit(0))
    loss_tokens = least(length, tokens_after_prompt).alias("loss_tokens")
    size_cols = length.alias("length"), loss_tokens, "doc_tokens"
    return chunks.select("doc_id", "start", *size_cols, "ids")


def make_column_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[..., DataFrame]:
    """Return a function that tokenizes `input_col` into `output_col` and retains `keep_cols`."""
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [encoder.value.encode(texts)]

    def encode_column(
        df: DataFrame, input_col: str, output_col: str, keep_cols: Sequence[ColumnLike]
    ) -> DataFrame:
        source = sanitize_text(input_col).alias("_text")
        return map_texts(
            df,
            encode_batch,
            f"{output_col} binary",
            keep_cols,
            source,
            TOKENIZE_SLICE_BYTES,
        )

    return encode_column


def _split_into_chunks(token_ids: Column, chunk_size: Column) -> Column:
    def build_chunks(ids: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            chunk_ids = substring(
                ids, start * ID_TYPE.itemsize + 1, chunk_size * ID_TYPE.itemsize
            )
            return struct(start.alias("start"), chunk_ids.alias("ids"))

        return transform(
            sequence(lit(0), count_token_ids(ids) - 1, chunk_size), build_chunk
        )

    return let(token_ids, build_chunks)


class TextEncoder:
    """Encodes text using a `tokenizers` JSON file, without special tokens, truncation or padding.

    If the tokenizer drops whitespace, a text's token ids are the concatenated ids of its words, so
    only words missing from the per-process cache are tokenized.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        self._cache: list[tuple[pa.Array, pa.Array]] = []

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as a single binary value."""
        if not self._drops_white_space:
            encoded = (
                np.array(self._ids_of(text), ID_TYPE).tobytes()
                for text in texts.to_pylist()
            )
            return pa.array(encoded, pa.large_binary())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        del word_lists
        ids = self._look_up(words.dictionary.cast(pa.string()))
        return concat_ranges(ids.take(words.indices), offsets)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, caching each batch's misses as one entry.

        Frequent words tend to appear early, so a full cache evicts recent batches first.
        """
        hit_indices = []
        ids = []
        is_miss = np.ones(len(words), bool)
        if self._cache:
            cached_words, cached_ids = map(pa.chunked_array, zip(*self._cache))
            word_indices = pc.index_in(cached_words, words)
            hit_indices.append(word_indices.drop_null().to_numpy())
            ids += cached_ids.filter(word_indices.is_valid()).chunks
            is_miss[hit_indices[0]] = False
        misses = words.filter(is_miss)
        batches = (
            misses.slice(i, WORDS_PER_CALL)
            for i in range(0, len(misses), WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._encode_together, batches), pa.binary()
        ).combine_chunks()
        if len(misses):
            self._cache.append((misses, new_ids))
        while (
            sum(array.nbytes for entry in self._cache for array in entry)
            > WORD_CACHE_BYTES
        ):
            self._cache.pop(max(len(self._cache) - 2, 0))
        input_order = np.argsort(
            np.concatenate([*hit_indices, np.flatnonzero(is_miss)])
        )
        return pa.concat_arrays([*ids, new_ids]).take(input_order)

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode words in one tokenizer call, mapping tokens back to words by their end offsets."""
        line = " ".join(words.to_numpy(zero_copy_only=False))
        encoding = self._tokenizer.encode(line, add_special_tokens=False)
        token_ends = np.fromiter(map(itemgetter(1), encoding.offsets), np.int64)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids = unflatten_bytes(
            np.array(encoding.ids, ID_TYPE), token_ends.searchsorted(word_starts)
        )
        return ids.cast(pa.binary())

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _drops_white_space(self) -> bool:
        probe = " One,  two\tit's\r\n3\x0b4\x0cé. "
        return self._ids_of(probe) == [
            token_id for word in probe.split() for token_id in self._ids_of(word)
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
