"""Tests for secret detection and masking. All keys and passwords here are fake."""

import string

import pytest

from playtally.llm.secret_model import generate_training_samples, train_secret_model
from playtally.llm.secret_scan import MODEL_KIND, mask_secrets, scan_secrets
from tests.llm.brute_force import find_secret_spans
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, frame, get_physical_plan

HEX_DIGITS = "0123456789abcdef"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(generate_training_samples(documents(spark, [])))


def test_pattern_spans_match_brute_force(spark, model, dice):
    fragments = [
        "token",
        "API_KEY",
        "PassWord",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "🎸",
        "\n",
        "AKIA",
        "x",
    ]
    fragments += [
        HEX_DIGITS,
        HEX_DIGITS[:15],
        FAKE_AWS_ACCESS_KEY,
        FAKE_AWS_ACCESS_KEY[:17],
        "abcdefghijk",
    ]
    random_texts = ["".join(dice.choices(fragments, k=30)) for _ in range(300)]
    nested_assignment = "token: password: longenoughvalue"
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*random_texts, nested_assignment, f"é {HEX_DIGITS} " * 20_000], 100
        ),
    ]
    result = scan_secrets(documents(spark, rows), model, min_log_ratio=float("inf"))
    assert_rows_equal(
        result, [(doc_id, find_secret_spans(text)) for doc_id, text in rows]
    )


def test_model_detects_unseen_keys_and_ignores_identifiers(spark, model, dice):
    letters = string.ascii_letters
    digits = string.digits
    alphabets = [
        letters + digits,
        letters + digits + "+/",
        letters[26:] + digits,
        letters,
    ]
    keys = [
        "".join(dice.choices(alphabet, k=dice.randint(24, 48)))
        for alphabet in alphabets * 50
    ]
    non_secrets = """
        getElementsByTagNameNS AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_ATTEMPTS_EXCEEDED
        internationalization Donaudampfschifffahrtsgesellschaft usr/local/share/applications
        quarterly-report-2024-03-31 convert_utf8_to_utf16_buffer ------------------------
        XMLHttpRequestEventTarget windowDidBecomeKeyNotification
    """.split()
    result = scan_secrets(
        documents(spark, [f"é {candidate}." for candidate in keys + non_secrets]), model
    )
    spans = [row.spans for row in sorted(result.collect())]
    is_detected = [
        doc_spans == [(MODEL_KIND, 2, 2 + len(key))]
        for key, doc_spans in zip(keys, spans)
    ]
    assert sum(is_detected) >= 0.95 * len(keys)
    assert not any(spans[len(keys) :])


def test_model_learns_secrets_from_training_labels(spark):
    samples = [
        ("ab" * 20, True),
        ("cd" * 20, False),
        (None, True),
        ("", False),
        ("cd", None),
    ]
    custom_model = train_secret_model(
        frame(spark, "text string, is_secret boolean", samples)
    )
    texts = ["Z" + "ab" * 7 + "aZ", "Z" + "cd" * 7 + "cZ"]
    assert_rows_equal(
        scan_secrets(documents(spark, texts), custom_model),
        [(0, [(MODEL_KIND, 0, 17)]), (1, [])],
    )


def test_model_learns_corpus_words_as_non_secrets(spark, dice):
    texts = [generate_text(dice, 60, "de") for _ in range(60)]
    compounds = ["".join(filter(str.isalpha, text))[:200] for text in texts]
    corpus_model = train_secret_model(
        generate_training_samples(documents(spark, texts))
    )
    assert (
        scan_secrets(documents(spark, compounds), corpus_model)
        .filter("size(spans) > 0")
        .isEmpty()
    )


def test_masking_merges_overlapping_spans_and_preserves_other_data(
    spark, model, capsys
):
    masked_texts = {
        f'🎸 token = "{HEX_DIGITS}.tail" {FAKE_AWS_ACCESS_KEY}\ufeff.': '🎸 token = "[SECRET]" [SECRET]\ufeff.',
        f"{HEX_DIGITS} é {HEX_DIGITS}": "[SECRET] é [SECRET]",
        f"é {HEX_DIGITS} " * 20_000: "é [SECRET] " * 20_000,
    }
    rows = [*make_edge_case_rows(), *enumerate(masked_texts, 100)]
    masked_texts["a" * 5001] = "[SECRET]"
    docs = documents(spark, rows)
    result = mask_secrets(docs, model)
    assert result.columns == docs.columns
    expected = [
        (doc_id, masked_texts.get(text, text), "extra") for doc_id, text in rows
    ]
    assert_rows_equal(result.select("doc_id", "text", "spans"), expected)
    assert "Python" not in get_physical_plan(result, capsys)
