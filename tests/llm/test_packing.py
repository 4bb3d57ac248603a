"""Tests for building and packing training examples. All prompts and responses are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from playtally.llm.examples import TextEncoder, make_examples
from playtally.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place,
)
from playtally.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from playtally.llm.tables import get_tokenizer_path
from tests.llm.brute_force import packed
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_validated_sequences,
)
from tests.support import assert_rows_equal, frame, collect_rows

EXAMPLE_SCHEMA = "doc_id bigint, start bigint, length bigint, loss_tokens bigint"


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_chunks_contain_each_reference_token_exactly_once(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 500):
            chunk = ids[start : start + 500]
            expected.append(
                (doc_id, start, len(chunk), len(chunk), len(ids), packed(chunk))
            )
    docs_df = documents(spark, make_edge_case_rows())
    assert_rows_equal(
        make_examples(docs_df, get_tokenizer_path(name), 1, SequenceLimits(tokens=500)),
        expected,
    )


@pytest.mark.parametrize("cache_bytes", [100, 2**20])
def test_cached_word_encoding_matches_full_text_encoding(
    dice, monkeypatch, cache_bytes
):
    monkeypatch.setattr("playtally.llm.examples.WORD_CACHE_BYTES", cache_bytes)
    path = get_tokenizer_path(PACKING_TOKENIZER)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    # Characters that Unicode normalization composes, expands, reorders or converts to a space.
    fragments = [
        *"ae'sİΣ7. \n\u00a0\u2000\u0301\u0323\u0344\u0958\u1100\u1161\ufb2c🎸",
        "<|endoftext|>",
    ]
    for _ in range(40):
        texts = [
            "".join(dice.choices(fragments, k=dice.randint(0, 25))) for _ in range(60)
        ]
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            packed(encoding.ids) for encoding in expected
        ]


def test_instruction_data_is_packed_within_all_limits_and_reassembled(spark, dice):
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=64)
    path = get_tokenizer_path(PACKING_TOKENIZER)
    rows = [
        (i, *(generate_text(dice, dice.randint(0, 40)) or None for _ in "ab"))
        for i in range(300)
    ]
    instructions_df = frame(spark, "doc_id bigint, prompt string, text string", rows)
    packed_df = pack_examples(
        make_examples(instructions_df, path, 1, limits, prompt="prompt"),
        limits,
        pool_size=100,
    )
    sequences = collect_validated_sequences(packed_df, limits)

    tokenizer = Tokenizer.from_file(path)
    expected_loss_tokens = [
        (doc_id, len(tokenizer.encode(text or "")) + 1) for doc_id, _, text in rows
    ]
    assert_rows_equal(
        packed_df.groupBy("doc_id").sum("loss_tokens"), expected_loss_tokens
    )
    expected_sequences = [
        (key, b"".join(chunk.ids for chunk in chunks))
        for key, chunks in sequences.items()
    ]
    assert_rows_equal(
        assemble_sequences(packed_df).select("sequence_id", "ids"), expected_sequences
    )


def test_dot_product_heuristic_pairs_complementary_examples():
    lengths = np.array([50] * 20)
    loss_tokens = np.array([10] * 10 + [40] * 10)
    sequence_ids, _ = place(
        lengths, loss_tokens, SequenceLimits(tokens=100, segments=8, loss_tokens=50)
    )
    assert np.bincount(sequence_ids, loss_tokens).tolist() == [50] * 10


def test_packing_has_low_padding_and_is_independent_of_partitioning(spark, dice):
    lengths = [min(2048, 1 + int(dice.lognormvariate(6, 1))) for _ in range(3_000)]
    examples_df = frame(
        spark,
        EXAMPLE_SCHEMA,
        [(i, 0, length, length) for i, length in enumerate(lengths)],
    )
    packed_df = pack_examples(
        examples_df.repartition(5), SequenceLimits(), pool_size=1_000
    )
    assert sum(lengths) >= 0.99 * 2048 * len(
        collect_validated_sequences(packed_df, SequenceLimits())
    )
    assert_rows_equal(
        pack_examples(examples_df.coalesce(1), SequenceLimits(), pool_size=1_000),
        collect_rows(packed_df),
    )


def test_heavily_duplicated_example_is_distributed_across_all_pools(spark):
    examples_df = frame(spark, EXAMPLE_SCHEMA, [(7, 0, 1024, 0)] * 1_000).withColumn(
        "offset", lit("old")
    )
    packed_df = pack_examples(
        examples_df.withColumn("pool", lit("mine")), SequenceLimits(), pool_size=100
    )
    sequences = collect_validated_sequences(
        packed_df.filter("pool = 'mine'"), SequenceLimits()
    )
    assert sum(map(len, sequences.values())) == 1_000
    assert {sequence_id % 10 for sequence_id in sequences} == set(range(10))


def test_packs_oversized_and_null_examples(spark):
    examples_df = frame(
        spark,
        EXAMPLE_SCHEMA,
        [(1, 0, 5_000, 1), (2, 0, 9, 9), (None, None, None, None)],
    )
    packed_df = pack_examples(examples_df, SequenceLimits()).select(
        "doc_id", "sequence_id", "offset"
    )
    assert_rows_equal(packed_df, [(1, 0, 0), (2, 1, 0), (None, 1, 9)])
