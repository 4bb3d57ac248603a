"""Tests for converting conversations into packed training examples. All turns are synthetic."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from playtally.llm.conversations import build_conversation_examples
from playtally.llm.packing import SequenceLimits, assemble_sequences
from playtally.llm.queries import (
    INSTRUCTION_LIMITS,
    PACKING_TOKENIZER,
    instruction_packing,
)
from playtally.llm.tables import get_tokenizer_path
from playtally.sources.tables import table_path
from tests.llm.brute_force import packed
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_validated_sequences,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def compute_expected_chunks(rows: list[tuple], limits: SequenceLimits) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))

    def encode(text: str | None) -> list[int]:
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    conversations = defaultdict(set)
    for conv_id, turn, role, text in rows:
        header = encode(role and f"{role}:")
        body = [*encode(text), 1]
        mask = [0] * len(header) + [int(role == "assistant")] * len(body)
        tokens = tuple(zip(header + body, mask))
        conversations[conv_id].add(
            (-1 if turn is None else turn, packed(header + body), tokens)
        )

    chunks = []
    for conv_id, turns in conversations.items():
        num_loss_tokens = 0
        for position, (token, is_loss_token) in enumerate(
            pair for turn in sorted(turns) for pair in turn[2]
        ):
            loss_limit_reached = (
                is_loss_token
                and num_loss_tokens
                and num_loss_tokens % limits.loss_tokens == 0
            )
            if position % limits.tokens == 0 or loss_limit_reached:
                ids, mask = [], []
                chunks.append((conv_id, position, ids, mask))
            ids.append(token)
            mask.append(is_loss_token)
            num_loss_tokens += is_loss_token
    return [
        (*key, len(ids), sum(mask), packed(ids), bytes(mask))
        for *key, ids, mask in chunks
    ]


@pytest.mark.parametrize(
    "limits", [SequenceLimits(7, 2, 3), SequenceLimits(64, 4, 64), INSTRUCTION_LIMITS]
)
def test_chunks_match_brute_force(spark, dice, many_partitions, limits):
    def generate_message() -> tuple:
        return dice.choice(["user", "assistant", None]), generate_text(
            dice, dice.randint(0, 9)
        )

    rows = [
        (conv_id, turn, *generate_message())
        for conv_id in range(60)
        for turn in range(conv_id % 7)
    ]
    rows += [(100, turn // 2, *generate_message()) for turn in range(600)]
    rows += [
        (101, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        *rows[:5],
        (None, 0, *generate_message()),
        (3, None, "assistant", generate_text(dice, 3_000)),
    ]
    turns_df = with_conflicting_columns(frame(spark, TURN_SCHEMA, rows).repartition(3))
    result_df = build_conversation_examples(
        turns_df, get_tokenizer_path(PACKING_TOKENIZER), 1, limits
    )
    assert_rows_equal(result_df, compute_expected_chunks(rows, limits))


def test_full_table_is_packed_within_limits_and_reassembled(spark, sample_dir):
    table = pq.read_table(table_path(sample_dir, "conversations"))
    rows = [tuple(row.values()) for row in table.to_pylist()]
    packed_df = instruction_packing(spark, sample_dir)
    expected = compute_expected_chunks(rows, INSTRUCTION_LIMITS)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)

    content_cols = ["ids", "loss_mask"]
    expected_sequences = [
        (
            sequence_id,
            *(b"".join(chunk[name] for chunk in chunks) for name in content_cols),
        )
        for sequence_id, chunks in collect_validated_sequences(
            packed_df, INSTRUCTION_LIMITS
        ).items()
    ]
    assert_rows_equal(
        assemble_sequences(packed_df, "conv_id", content_cols).drop("segments"),
        expected_sequences,
    )
