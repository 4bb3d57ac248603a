"""Language identification using a recurrent network that labels every byte of a text.

Texts are split into windows that are processed in batches, so long texts cost no more per byte
than short ones. Document probabilities are the mean of the per-byte probabilities.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, substring

from playtally.llm.batches import lengths_to_offsets, flatten_bytes, map_texts
from playtally.llm.byte_gru import ByteGru, fit
from playtally.llm.expressions import nested_literal, sanitize_text
from playtally.llm.selection import sample_rate, uniform
from playtally.operators.ranking import top_per_group

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOW_BYTES = 96
EXCERPT_CHARS = 512
MAX_LANGUAGES = 1_000

# Windows per batch, chosen so that the arrays for one time step fit in the CPU cache.
INFERENCE_BATCH_SIZE = 512


class LanguageModel(NamedTuple):
    """A trained network and its languages, ordered by class index."""

    languages: tuple[str, ...]
    network: ByteGru


def train_language_model(
    docs: DataFrame,
    sample_docs: int = 8_000,
    units: int = 16,
    steps: int = 200,
    batch_size: int = 32,
    seed: int = 0,
) -> LanguageModel:
    """Train on rows (`doc_id`, `text`, `lang`) that have a language and at least one letter.

    Samples at most `sample_docs` rows, stratified equally by language, and takes one excerpt of
    `EXCERPT_CHARS` from a random offset in each. Increase `units` and `steps` for more languages.
    If there are no usable rows, the model predicts only `UNDETERMINED`.
    """
    excerpts = _sample_excerpts(docs, sample_docs)
    languages = tuple(sorted({lang for lang, _ in excerpts})) or (UNDETERMINED,)
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(units, len(languages), rng)
    if len(languages) > 1:
        windows, is_text, text_indices = _build_byte_windows(
            pa.array([text for _, text in excerpts])
        )
        labels = np.array([languages.index(lang) for lang, _ in excerpts])[text_indices]
        sample_probs = 1 / (np.bincount(labels)[labels] * len(languages))
        batches = [
            (
                windows[:, idx],
                labels[idx],
                np.float32(is_text[:, idx] / is_text[:, idx].sum()),
            )
            for idx in rng.choice(
                len(text_indices), (steps, batch_size), p=sample_probs
            )
        ]
        network = fit(network, batches)
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the document-level language `lang_pred` for each row (`doc_id`, `text`).

    `score` is that language's mean probability over all bytes, and `byte_share` is the fraction of
    bytes labelled with it, which is low for mixed-language text. Ties are broken alphabetically.
    Text that is null or has no letters is `UNDETERMINED`, with both metrics 0. Duplicate rows are
    preserved, and empty input returns an empty result.
    """
    languages = np.array(model.languages, object)

    def identify(texts: pa.Array) -> list[np.ndarray]:
        prob_sums, label_counts = _pool_predictions(texts, model)
        best = prob_sums.argmax(axis=1)
        rows = np.arange(len(texts))
        predicted = np.where(_has_letter(texts), languages[best], UNDETERMINED)
        shares = (
            sums[rows, best] / sums.sum(axis=1).clip(min=1e-9)
            for sums in (prob_sums, label_counts)
        )
        return [
            predicted,
            *(np.where(predicted == UNDETERMINED, 0.0, share) for share in shares),
        ]

    return map_texts(
        docs, identify, "lang_pred string, score double, byte_share double"
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Split each row (`doc_id`, `text`) into single-language `spans` of (`lang`, `start`, `end`).

    Byte probabilities are pooled per line, and adjacent lines with the same language are merged.
    A line without letters joins the preceding span, or the first span if none precedes it. Offsets
    are zero-based code point positions, `end` is exclusive, and the spans cover the whole text.
    Text that is null or has no letters has no spans. Duplicate rows are preserved, and empty input
    returns an empty result.
    """

    def detect_spans(texts: pa.Array) -> list:
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        offsets = line_lists.offsets.to_numpy()
        starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
        letter_lines = np.flatnonzero(_has_letter(lines))
        labels = _pool_predictions(lines.take(letter_lines), model)[0].argmax(axis=1)

        def build_spans(first: int, stop: int) -> list[tuple]:
            doc_slice = slice(*letter_lines.searchsorted([first, stop]))
            changes = np.flatnonzero(np.diff(labels[doc_slice], prepend=-1))
            splits = np.r_[
                starts[first],
                starts[letter_lines[doc_slice][changes[1:]]],
                starts[stop] - 1,
            ]
            spans = zip(labels[doc_slice][changes], pairwise(splits - starts[first]))
            return [(model.languages[label], *bounds) for label, bounds in spans]

        return [[build_spans(*bounds) for bounds in pairwise(offsets)]]

    return map_texts(
        docs,
        detect_spans,
        "spans array<struct<lang: string, start: bigint, end: bigint>>",
    )


def label_bytes(text: str, model: LanguageModel) -> list[str]:
    """Predict the language of each UTF-8 byte, to show where a text switches language."""
    batches = _predict_byte_probabilities(pa.array([text]), model.network)
    labels = [label for _, probs in batches for label in probs.argmax(axis=1).T.ravel()]
    return [model.languages[label] for label in labels[: len(text.encode())]]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)


def _pool_predictions(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed byte probabilities and labelled byte counts per text and language."""
    prob_sums, label_counts = np.zeros((2, len(texts), len(model.languages)))
    for text_indices, probs in _predict_byte_probabilities(texts, model.network):
        is_label = (probs == probs.max(axis=1, keepdims=True)) & (probs > 0)
        np.add.at(prob_sums, text_indices, probs.sum(axis=0).T)
        np.add.at(label_counts, text_indices, is_label.sum(axis=0).T)
    return prob_sums, label_counts


def _predict_byte_probabilities(texts: pa.Array, network: ByteGru) -> Iterator[tuple]:
    """Yield each window's text index and probabilities in batches, with padding masked to 0."""
    windows, is_text, text_indices = _build_byte_windows(texts)
    for start in range(0, len(text_indices), INFERENCE_BATCH_SIZE):
        batch = slice(start, start + INFERENCE_BATCH_SIZE)
        yield text_indices[batch], network.probabilities(windows[:, batch]) * is_text[
            :, None, batch
        ]


def _build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-padded bytes (time, window), a non-padding mask and each window's text index."""
    data, offsets = flatten_bytes(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        np.arange(len(text_indices)) - lengths_to_offsets(window_counts)[text_indices]
    ) * WINDOW_BYTES
    is_text = (
        np.arange(WINDOW_BYTES) < (np.diff(offsets)[text_indices] - starts)[:, None]
    )
    windows = np.full(is_text.shape, ord(" "), np.uint8)
    windows[is_text] = data
    return windows.T.copy(), is_text.T.copy(), text_indices


def _sample_excerpts(docs: DataFrame, sample_docs: int) -> list[tuple[str, str]]:
    valid_docs = docs.select(
        "doc_id", col("lang").cast("string"), sanitize_text().alias("text")
    )
    valid_docs = valid_docs.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
    lang_counts = dict(
        valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    quota = max(1, sample_docs // max(len(lang_counts), 1))
    rates = {lang: sample_rate(quota, count) for lang, count in lang_counts.items()}
    sample_key = uniform("doc_id", lit("sample"))
    max_offset = greatest(length("text") - EXCERPT_CHARS, lit(0))
    start = 1 + (uniform("doc_id", lit("place")) * max_offset).cast("int")
    sampled = valid_docs.filter(
        sample_key < nested_literal(rates, "map<string, double>")[col("lang")]
    ).select(
        "lang",
        substring("text", start, EXCERPT_CHARS).alias("excerpt"),
        sample_key.alias("draw"),
    )
    selected = top_per_group(sampled, ["lang"], ["draw", "excerpt"], quota)
    return sorted(map(tuple, selected.select("lang", "excerpt").collect()))
