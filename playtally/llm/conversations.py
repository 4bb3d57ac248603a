"""Convert conversations into examples for packing, with loss computed on responses only.

Running sums give each turn's offset in its conversation, and turns are split wherever a limit is
reached. Turns are therefore only collected per chunk, regardless of conversation length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from playtally.llm.byte_bpe import ID_TYPE, count_token_ids
from playtally.llm.examples import make_column_encoder
from playtally.llm.expressions import concat_bytes, let
from playtally.llm.packing import SequenceLimits
from playtally.operators.sequences import with_running_aggregate


def build_conversation_examples(
    turns: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits,
    trained_role: str = "assistant",
) -> DataFrame:
    """Combine each conversation's turns (`conv_id`, `turn`, `role`, `text`) into chunks.

    A turn is encoded as a "role:" header, its text and `end_id`. Only the text and `end_id` of
    `trained_role` turns contribute to the loss. A conversation is split only if it exceeds `limits`,
    at every multiple of the token or loss token limit. Returns one row per chunk with `conv_id`,
    `start` (token offset in the conversation), `length`, `loss_tokens`, `ids` and a `loss_mask`
    with one byte, 0 or 1, per token.

    Null text is treated as empty, a null role has no header and is masked from the loss, and a null
    `turn` sorts first. Ties on `turn` are ordered by encoded bytes, and rows that are identical
    after encoding are deduplicated. Rows with a null `conv_id` form one conversation. Empty input
    returns an empty result.
    """
    encoded = _encode_turns(turns, tokenizer_path, end_id, trained_role).distinct()
    sizes = {
        "tokens_before": count_token_ids("ids"),
        "loss_before": count_token_ids("ids") - col("unlearned"),
    }
    order_by = ["turn", "ids", "unlearned"]
    with_offsets = with_running_aggregate(
        encoded, ["conv_id"], order_by, sizes, include_own=False
    )
    fragments = with_offsets.fillna(0, list(sizes)).select(
        "conv_id", inline(_split_turn(limits))
    )
    chunks = fragments.groupBy("conv_id", "token_block", "loss_block").agg(
        F.min("start").alias("start"),
        F.sum(count_token_ids("ids")).alias("length"),
        F.sum("loss_tokens").alias("loss_tokens"),
        sort_array(collect_list(struct("start", "ids", "loss_tokens"))).alias("parts"),
    )
    return chunks.select(
        "conv_id",
        "start",
        "length",
        "loss_tokens",
        concat_bytes(col("parts.ids")).alias("ids"),
        concat_bytes(transform("parts", _loss_mask)).alias("loss_mask"),
    )


def _encode_turns(
    turns: DataFrame, tokenizer_path: str, end_id: int, trained_role: str
) -> DataFrame:
    """Tokenize each turn into `ids`, whose first `unlearned` tokens are masked from the loss."""
    encode_column = make_column_encoder(turns.sparkSession, tokenizer_path)
    turn_cols = ["conv_id", "turn", "role"]
    with_header = turns.select(
        *turn_cols, "text", concat("role", lit(":")).alias("heading")
    )
    with_header = encode_column(with_header, "heading", "heading", [*turn_cols, "text"])
    ids = concat("heading", "body", lit(end_id.to_bytes(ID_TYPE.itemsize, "little")))
    num_masked = count_token_ids(
        when(col("role") == trained_role, col("heading")).otherwise(ids)
    )
    return encode_column(with_header, "text", "body", [*turn_cols, "heading"]).select(
        "conv_id", "turn", ids.alias("ids"), num_masked.alias("unlearned")
    )


def _split_turn(limits: SequenceLimits) -> Column:
    """Split a turn wherever a running count of its conversation reaches a multiple of its limit."""
    size = count_token_ids("ids")
    num_masked = col("unlearned")
    tokens_before = col("tokens_before")
    loss_before = col("loss_before")

    def find_split_points(
        limit: int, prior_count: Column, start_offset: Column | int
    ) -> Column:
        first = start_offset + pmod(-prior_count, lit(limit))
        return when(first < size, sequence(first, size, lit(limit))).otherwise(array())

    def count_loss_tokens(end: Column) -> Column:
        return greatest(end - num_masked, lit(0))

    def build_fragment(ids: Column, start: Column, end: Column) -> Column:
        last_loss_index = greatest(loss_before + count_loss_tokens(end) - 1, lit(0))
        id_bytes = ID_TYPE.itemsize
        return struct(
            floor((tokens_before + start) / limits.tokens).alias("token_block"),
            floor(last_loss_index / limits.loss_tokens).alias("loss_block"),
            (tokens_before + start).alias("start"),
            substring(ids, start * id_bytes + 1, (end - start) * id_bytes).alias("ids"),
            (count_loss_tokens(end) - count_loss_tokens(start)).alias("loss_tokens"),
        )

    def split_at(points: Column) -> Column:
        starts, ends = (F.slice(points, first, F.size(points) - 1) for first in (1, 2))
        return let(
            col("ids"),
            lambda ids: zip_with(
                starts, ends, lambda start, end: build_fragment(ids, start, end)
            ),
        )

    split_points = concat(
        array(lit(0), size),
        find_split_points(limits.tokens, tokens_before, 0),
        find_split_points(limits.loss_tokens, loss_before, num_masked),
    )
    return let(sort_array(array_distinct(split_points)), split_at)


def _loss_mask(fragment: Column) -> Column:
    loss_tokens = fragment["loss_tokens"]
    num_masked = count_token_ids(fragment["ids"]) - loss_tokens
    return unhex(concat(repeat(lit("00"), num_masked), repeat(lit("01"), loss_tokens)))
