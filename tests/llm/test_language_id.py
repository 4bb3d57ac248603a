"""Tests for the byte-level GRU and language identification."""

import random
from itertools import accumulate

import numpy as np
import pytest

from playtally.llm.byte_gru import ByteGru
from playtally.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    label_bytes,
    detect_language_spans,
    train_language_model,
)
from tests.llm.support import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(generate_text(rng, 60, lang), lang) for lang in list(SYLLABLES) * 30]
    rows += [(None, "null text"), ("123", "no letters"), (generate_text(rng, 9), None)]
    docs_df = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    return train_language_model(docs_df, sample_docs=60, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    network = ByteGru(*map(np.float64, ByteGru.untrained(5, 3, rng)))
    batch = (
        rng.integers(0, 256, (9, 4), np.uint8),
        np.array([0, 2, 1, 2]),
        rng.random((9, 4)),
    )
    _, gradient = network.gradients(*batch)
    for name, weights in network._asdict().items():
        delta = rng.normal(0, 1e-6, weights.shape)
        loss_plus, loss_minus = (
            network._replace(**{name: weights + sign * delta}).gradients(*batch)[0]
            for sign in (1, -1)
        )
        assert (getattr(gradient, name) * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, 1e-5
        )


def test_predicts_language_of_unseen_texts(spark, model, dice):
    languages = list(SYLLABLES) * 40
    rows = [
        (i, generate_text(dice, 25, lang), "misleading")
        for i, lang in enumerate(languages)
    ]
    result_df = identify_languages(documents(spark, rows), model)
    assert model.languages == tuple(sorted(SYLLABLES))
    assert_rows_equal(result_df.select("doc_id", "lang_pred"), enumerate(languages))


def test_every_byte_is_labeled_and_contributes_to_prediction(spark, model, dice):
    english = generate_text(dice, 3_000, "en")
    greek = generate_text(dice, 9_000, "el")
    (row,) = identify_languages(documents(spark, [english + greek]), model).collect()
    english_bytes = len(english.encode())
    total_bytes = len((english + greek).encode())
    assert row.lang_pred == "el"
    assert row.byte_share == pytest.approx(1 - english_bytes / total_bytes, abs=0.02)
    labels = label_bytes(english + greek, model)
    assert (
        len(labels) == total_bytes
        and labels[:english_bytes].count("en") >= 0.95 * english_bytes
    )


def test_spans_end_at_language_boundaries(spark, model, dice):
    def generate_line(lang: str) -> str:
        return generate_text(dice, 30, lang).replace("\n", "") + "\n"

    parts = [
        f"\n🎸 1\n{generate_line('en')}{generate_line('en')}--\n",
        generate_line("el"),
        generate_line("en"),
    ]
    first_end, second_end, third_end = accumulate(map(len, parts))
    spans = [
        ("en", 0, first_end),
        ("el", first_end, second_end),
        ("en", second_end, third_end),
    ]
    result_df = detect_language_spans(
        documents(spark, ["".join(parts)] * 2, partitions=1), model
    )
    assert_rows_equal(result_df, [(0, spans), (1, spans)])


def test_spans_fully_cover_texts_with_letters(spark, model):
    result_df = detect_language_spans(
        documents(spark, make_edge_case_rows(), partitions=20), model
    )
    coverage_df = result_df.selectExpr(
        "doc_id", "aggregate(spans, 0L, (n, s) -> n + s.end - s.start)"
    )
    expected = [
        (doc_id, 0 if doc_id in (0, 1, 2) else len(text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(coverage_df, expected)
    assert detect_language_spans(documents(spark, []), model).isEmpty()


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (100, "12 + 3 🎸")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == UNDETERMINED
    }
    assert undetermined == {(0, 0), (1, 0), (2, 0), (100, 0)}


@pytest.mark.parametrize(
    "lang, expected", [(None, (UNDETERMINED, 0, 0)), ("en", ("en", 1, 1))]
)
def test_fewer_than_two_languages_need_no_training(spark, lang, expected):
    docs_df = documents(spark, [(7, "some text", lang)])
    assert_rows_equal(
        identify_languages(docs_df, train_language_model(docs_df)), [(7, *expected)]
    )
