"""Tests for quality counts, quantile sketches and adaptive outlier thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.llm import quantile_sketch
from playtally.llm.quality_rules import (
    COUNT_COLUMNS,
    SIGNALS,
    filter_by_rules,
    evaluate_quality_rules,
    measure,
)
from tests.llm.brute_force import compute_quality_counts
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, frame, get_physical_plan


def with_symbols(text: str) -> str:
    return text.replace(" ", " # ")


def test_counts_match_brute_force(spark, dice):
    passage = generate_text(dice, 11)
    repetitive_texts = [
        " ".join("a" * 8),
        " ".join("a" * 9),
        f"{passage} {generate_text(dice, 40)} {passage}",
        "spam " * 30_000,
        *(" ".join(dice.choices("ab", k=dice.randint(7, 60))) for _ in range(40)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(repetitive_texts, 100)]
    result = evaluate_quality_rules(documents(spark, rows))
    expected = [(doc_id, *compute_quality_counts(text)) for doc_id, text in rows]
    assert_rows_equal(result.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert result.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark, dice):
    def make_rows(
        count: int, lang: str | None, source: str | None, transform=str
    ) -> list[tuple]:
        return [
            (transform(generate_text(dice, 80)), lang, source) for _ in range(count)
        ]

    clean_rows = make_rows(200, "en", "news") + make_rows(
        60, "en", "forum", with_symbols
    )
    clean_rows += make_rows(60, "de", None, with_symbols) + make_rows(
        1, "de", "tiny", with_symbols
    )
    spam_rows = make_rows(1, "en", "news", with_symbols) * 300
    bad_rows = [
        *spam_rows,
        *make_rows(1, "en", "tiny", str.upper),
        *make_rows(1, None, None, str.upper),
    ]
    docs = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(clean_rows + bad_rows)]
    )

    filtered_df = filter_by_rules(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id"), zip(range(len(clean_rows))))


def test_thresholds_allow_for_sampling_noise_based_on_group_text_lengths(spark, dice):
    def make_price_text(num_words: int, num_prices: int) -> str:
        return " ".join(
            [
                generate_text(dice, num_words),
                *(f"${price}" for price in range(num_prices)),
            ]
        )

    lengths = {"notes": 30, "essays": 600}
    baseline_rows = [
        (generate_text(dice, num_words), "en", source)
        for source, num_words in [*lengths.items()] * 60
    ]
    cases = {
        (make_price_text(600, 30), "en", "notes"): [],
        (make_price_text(600, 30), "en", "essays"): ["symbols"],
        (make_price_text(30, 2), "en", "essays"): [],
        ("\nHome\n".join(generate_text(dice, 4) for _ in range(60)), "en", "essays"): [
            "duplicate_lines"
        ],
    }
    docs = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate([*cases, *baseline_rows])]
    )
    signals = [signal for signal in SIGNALS if signal.name != "capitals"]
    result = evaluate_quality_rules(docs, signals).select("doc_id", "outliers")
    assert_rows_equal(result, enumerate([*cases.values(), *[[]] * len(baseline_rows)]))


def test_duplicate_lines_are_measured_as_line_fraction_even_in_long_texts(spark, dice):
    # Synthetic pages padded with a repeated navigation menu line.
    def make_page(num_paragraphs: int, num_menus: int = 0, num_words: int = 40) -> str:
        lines = [
            generate_text(dice, num_words).replace("\n", "")
            for _ in range(num_paragraphs)
        ]
        lines += ["home news shop contact"] * num_menus
        return "\n".join(dice.sample(lines, len(lines)))

    baseline_rows = [(make_page(2 + i % 12), "en", "articles") for i in range(60)]
    baseline_rows += [(make_page(1), "en", "notes") for _ in range(60)]
    cases = {
        (make_page(40, num_menus=100), "en", "articles"): ["duplicate_lines"],
        (make_page(40, num_menus=100), "en", "notes"): ["duplicate_lines"],
        (make_page(10, num_menus=20, num_words=200), "en", "articles"): [
            "duplicate_lines"
        ],
        (make_page(2, num_menus=7), "en", "articles"): ["duplicate_lines"],
        (make_page(400, num_menus=10), "en", "articles"): [],
        (make_page(2, num_menus=2), "en", "articles"): [],
    }
    docs = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate([*cases, *baseline_rows])]
    )
    signals = [signal for signal in SIGNALS if signal.name == "duplicate_lines"]
    result = evaluate_quality_rules(docs, signals).select("doc_id", "outliers")
    assert_rows_equal(result, enumerate([*cases.values(), *[[]] * len(baseline_rows)]))


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 2_000), [0] * 400)
    rows = [("all", i % 7, value) for i, value in enumerate([*values.tolist(), None])]
    df = frame(spark, "key string, part int, value double", rows)
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["key", "part"], "value"), ["key"]
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    (actual,) = quantile_sketch.estimate_quantiles(
        merged_df, ["key"], probabilities
    ).collect()
    expected = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert actual["count"] == len(values)
    assert actual[2:] == pytest.approx(expected, rel=quantile_sketch.RELATIVE_ERROR)


def test_plan_splits_text_once_without_python_udfs_or_shuffles(spark, capsys):
    docs = spark.range(3).select(col("id").alias("doc_id"))
    docs = docs.withColumns(dict.fromkeys(["text", "lang", "source"], F.hex("doc_id")))
    plan = get_physical_plan(measure(docs), capsys)
    assert plan.count("array_join") == plan.count("split(") == 1
    assert "Python" not in plan and "Exchange" not in plan
