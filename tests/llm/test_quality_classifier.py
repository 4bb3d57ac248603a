"""Tests for the text quality classifier and its host and path priors."""

import numpy as np
import pytest

from playtally.llm.quality_classifier import (
    classify_quality,
    filter_by_quality,
    extract_site_columns,
)
from playtally.llm.quality_model import FEATURES, QualityModel, train_quality_model
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, frame

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture
def letter_model() -> QualityModel:
    """Return a model that scores "g" as high quality, "b" as low and anything else as neutral."""
    weights = np.zeros(FEATURES)
    weights[[ord("g"), ord("b")]] = 12, -12
    return QualityModel(weights, 0.0)


def test_filter_drops_unseen_spam_and_keeps_unseen_prose(spark, dice):
    def generate_spam() -> str:
        text = generate_text(dice, 60)
        return dice.choice(
            [text.upper().replace(" ", "!! "), text[:25] * 20, " | ".join(text)]
        )

    texts = [
        generate_text(dice, dice.randint(30, 200)) if i % 4 else generate_spam()
        for i in range(400)
    ]
    label_rows = [(i, int(i % 4 > 0)) for i in range(200)]
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [*label_rows, *label_rows[:9], (300, None), (None, 1), (999, 0)],
    )
    docs_df = documents(spark, texts)
    filtered_df = filter_by_quality(
        docs_df, train_quality_model(docs_df, labels_df, sample_docs=150)
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id"), [(i,) for i in range(400) if i % 4])


def test_ambiguous_texts_follow_site_prior_weighted_by_evidence(spark, letter_model):
    texts_by_site = {
        ("library", "books"): "g" * 60 + "b?",
        ("library", "ads"): "b" * 20 + "?",
        ("library", "new"): "?",
        ("farm", "any"): "b" * 30 + "g?",
        ("farm", "new"): "?",
        ("paper", None): "g" * 300,
        ("tiny", "any"): "b?",
        (None, "any"): "?",
    }
    rows = [
        (text, path, host)
        for (host, path), texts in texts_by_site.items()
        for text in texts
    ]
    docs_df = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    predictions = {
        rows[row.doc_id][::-1]: row
        for row in classify_quality(docs_df, letter_model).collect()
    }

    def get_ambiguous_score(host: str | None, path: str) -> float:
        return predictions[host, path, "?"].score

    assert (
        get_ambiguous_score("library", "books")
        > 0.9
        > get_ambiguous_score("library", "new")
        > 0.5
    )
    assert (
        max(
            get_ambiguous_score("library", "ads"),
            get_ambiguous_score("farm", "any"),
            get_ambiguous_score("farm", "new"),
        )
        < 0.2
    )
    assert (
        get_ambiguous_score("farm", "any") + 0.2
        < get_ambiguous_score("tiny", "any")
        < get_ambiguous_score(None, "any")
    )
    assert get_ambiguous_score(None, "any") == pytest.approx(365.5 / 422, abs=0.001)
    assert (
        predictions["farm", "any", "g"].kept
        and not predictions["library", "books", "b"].kept
    )


@pytest.mark.parametrize("labels", [[], [(3, 0), (4, 0)]])
def test_drops_only_blank_texts_when_a_label_class_is_missing(spark, labels):
    docs_df = documents(spark, make_edge_case_rows())
    classified_df = classify_quality(
        docs_df, train_quality_model(docs_df, frame(spark, LABEL_SCHEMA, labels))
    )
    expected = [
        (doc_id, doc_id not in (0, 1, 2)) for doc_id, _ in make_edge_case_rows()
    ]
    assert_rows_equal(classified_df.select("doc_id", "kept"), expected)


def test_extracts_host_and_top_level_directory_from_url(spark):
    urls = [
        "https://WWW.Example.org/news/2020/a?x=1",
        "http://b.example/top.html",
        "no url",
        None,
    ]
    sites_df = frame(spark, "url string", list(zip(urls))).select(
        *extract_site_columns("url").values()
    )
    assert_rows_equal(
        sites_df,
        [("example.org", "news"), ("b.example", ""), (None, None), (None, None)],
    )
