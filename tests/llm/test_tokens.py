"""Tests for pre-tokenization, token counts, encoding and decoding against reference tokenizers."""

import heapq
import sys
from functools import cache

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from playtally.llm.byte_bpe import (
    Vocabulary,
    decode_documents,
    encode_documents,
    merge_pretokens,
)
from playtally.llm.pretokens import character_classes, split_pretokens
from playtally.llm.queries import COUNTING_TOKENIZER, ENCODING_RANKS, PACKING_TOKENIZER
from playtally.llm.rank_queue import RankQueue
from playtally.llm.tables import get_tokenizer_path
from playtally.llm.token_counts import TokenCountTable, count_tokens
from tests.llm.brute_force import (
    SPLIT_PATTERN,
    packed,
    build_bpe_encoder,
    load_bpe_ranks,
)
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, frame, get_physical_plan

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


@cache
def ranks() -> dict[bytes, int]:
    return load_bpe_ranks(get_tokenizer_path(ENCODING_RANKS))


@pytest.fixture
def rows(dice) -> list[tuple]:
    code_points = [
        cp for cp in range(0, sys.maxunicode, 13) if not 0xD800 <= cp < 0xE000
    ]
    unicode_text = "".join(f"a{chr(cp)}'s 1{chr(cp)} " for cp in code_points[:20_000])
    long_words = ["".join(dice.choices("abcdeht", k=20_000)), " " * 3_001, "=-" * 4_000]
    texts = [
        unicode_text,
        *long_words,
        *(generate_text(dice, 80, lang) for lang in ("en", "de", "el") * 9),
    ]
    return [*make_edge_case_rows(), *enumerate(texts, 100)]


@deterministic_settings
@given(
    st.lists(
        st.text("'strevmld S1.\n\t\u00a0\u3000é🎸", max_size=12), min_size=1, max_size=5
    )
)
def test_pretokens_match_reference_regex(texts):
    distinct_pretokens, indices, offsets = split_pretokens(
        pa.array(texts), character_classes()
    )
    pretokens = [
        pretoken.decode() for pretoken in distinct_pretokens.take(indices).to_pylist()
    ]
    actual = [pretokens[start:end] for start, end in zip(offsets, offsets[1:])]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@deterministic_settings
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=6, max_size=40), min_size=1, max_size=6),
)
def test_bpe_merges_match_reference_for_any_rank_order(tokens, words):
    vocab = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    vocab = {token: rank for rank, token in enumerate(vocab)}
    merged = merge_pretokens(pa.array(words), Vocabulary(vocab)).to_pylist()
    assert merged == list(
        map(packed, map(build_bpe_encoder(vocab).encode_ordinary, words))
    )


@pytest.mark.parametrize("size", [1, 64, 65, 300_000])
def test_rank_queue_pops_lowest_rank_first(dice, size):
    queue, heap = RankQueue(size), []
    for step in range(3_000):
        if step < 2_000 and dice.random() < 0.7:
            heapq.heappush(heap, (rank := dice.randrange(size), step))
            queue.push(rank, step)
        elif heap:
            rank, entries = queue.pop()
            assert [(rank, entry) for entry in entries] == [
                heapq.heappop(heap) for _ in entries
            ]
        assert bool(queue) == bool(heap)


def test_token_ids_match_reference_and_round_trip(spark, rows):
    vocabulary = Vocabulary(ranks())
    encode = build_bpe_encoder(ranks()).encode_ordinary
    encoded_df = encode_documents(documents(spark, rows), vocabulary)
    expected = [
        (doc_id, packed(ids := encode(text or "")), len(ids), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(
        decode_documents(encoded_df, vocabulary, encoded_df.columns), expected
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark):
    vocabulary = Vocabulary(ranks())
    schema = "doc_id bigint, ids binary"
    assert_rows_equal(
        decode_documents(frame(spark, schema, [(1, None)]), vocabulary), [(1, b"")]
    )
    with pytest.raises(PythonException, match="not in this vocabulary"):
        decode_documents(
            frame(spark, schema, [(1, packed([10**6]))]), vocabulary
        ).collect()


@pytest.mark.parametrize("table_entries", [0, 5_000])
def test_token_counts_match_reference_for_any_lookup_table_size(
    spark, rows, capsys, table_entries
):
    path = get_tokenizer_path(COUNTING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]
    counts_df = count_tokens(documents(spark, rows), path, table_entries)
    assert "hashpartitioning" not in get_physical_plan(counts_df, capsys)
    assert_rows_equal(counts_df, expected)


def test_lookup_table_contains_most_frequent_pretokens_in_corpus(spark, monkeypatch):
    captured_keys = []
    original_init = TokenCountTable.__init__

    def spy_init(table: TokenCountTable, lengths: dict[bytes, int]) -> None:
        captured_keys.append(set(lengths))
        original_init(table, lengths)

    monkeypatch.setattr(TokenCountTable, "__init__", spy_init)
    repeated_texts = [str(number) for number in range(3_000)]
    path = get_tokenizer_path(COUNTING_TOKENIZER)
    texts = [
        *repeated_texts,
        *repeated_texts,
        "once",
        None,
        *["often"] * 40,
        *["long" * 20] * 90,
    ]
    docs = documents(spark, texts, partitions=4)
    count_tokens(docs, path)
    assert captured_keys[-1] == {b"often", *map(str.encode, repeated_texts)}
    count_tokens(docs, path, table_entries=1)
    assert captured_keys[-1] == {b"often"}


def test_lookup_returns_stored_counts_and_zero_for_missing_keys():
    token_counts = {b"%d" % number: number % 9 + 1 for number in range(1_000)}
    actual = TokenCountTable(token_counts).lookup(
        [b"%d" % number for number in range(2_000)]
    )
    assert actual.tolist() == [*token_counts.values(), *[0] * 1_000]


def test_rejects_tokenizer_with_unsupported_pretokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, ["a"]), get_tokenizer_path(PACKING_TOKENIZER))
