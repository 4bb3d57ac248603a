"""Helpers for building small synthetic corpora."""

import random
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtally.llm.packing import SequenceLimits
from tests.support import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "the ing and tion er wh ou st ly ble".split(),
    "de": "sch ein ung keit ich ber ü ß tz au".split(),
    "el": "και το πα μη ος αν λο γι ση ρε".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "it's 'tis we'll've  'd ''s !'re\n'm'",
    "no\u00a0break\u2003em\u3000\u3000wide \x1c\x85 end  ",
    "\ufeffÉcole İstanbul ΟΔΟΣ cafe\u0301 \u0301x 𝔘𝔫𝔦 🎸🎸 漢字 \u0558\U00011de0",
    "a\x00b 12345 ٣٤ ½\r\n\r\n\n  x",
    "before<|endoftext|> between <|startoftext|><|endoftext|>",
    "same line\nsame line\n \n \nsame line\r\n# $5 & <b>|*%",
    "a" * 5001,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    _text count group size key score kept position shard slot row ids start length offset pool
    token spans host path quality original component_id words value draw
""".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choice([""] * 12 + [".", ".\n"]) for word in words
    ).capitalize()


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from texts (numbered from 0) or (doc_id, text[, lang[, source]]) tuples.

    The result also includes `CONFLICTING_COLUMNS`, which every operator must tolerate.
    """
    keyed_rows = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    padded_rows = [
        (*row, *[None] * (4 - len(row)), len(row[1] or "")) for row in keyed_rows
    ]
    return with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, padded_rows).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def make_edge_case_rows() -> list[tuple]:
    """Return rows for `EDGE_CASE_TEXTS`, plus a very long text, a duplicate row and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), 60_000)]))
    return [*rows, rows[4], (None, "text without an id")]


def collect_validated_sequences(packed_df, limits: SequenceLimits) -> dict[int, list]:
    """Collect each sequence's chunks in order, validating their offsets and the sequence limits."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for chunks in sequences.values():
        *offsets, num_tokens = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets
        assert num_tokens <= limits.tokens and len(chunks) <= limits.segments
        assert sum(chunk.loss_tokens for chunk in chunks) <= limits.loss_tokens
    return sequences
