"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import pytest
from pyspark.sql.functions import greatest, least, lit

from playtally.llm import jaccard_join, selection
from playtally.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    cluster_near_duplicates,
)
from playtally.llm.prefixes import MAX_MATCHES, Similarity, build_prefix_postings
from tests.llm.brute_force import (
    find_duplicate_clusters,
    find_similar_pairs,
    build_shingles,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, frame, collect_rows


@pytest.fixture
def texts(dice) -> dict[int, str]:
    """Generate near-duplicates above and below the thresholds, edit chains and very short texts."""
    corpus = [" ".join(dice.choices("abc", k=dice.randint(1, 12))) for _ in range(120)]
    for _ in range(10):
        variants = [generate_text(dice, dice.randint(20, 200))]
        for _ in range(18):
            variant = replace_random_words(
                dice, dice.choice(variants), dice.randint(0, 3)
            )
            variants.append(" ".join(variant.split(" ")[dice.choice([0, 0, 1, 4]) :]))
        corpus += variants
    dice.shuffle(corpus)
    return dict(enumerate(corpus, -20))


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_clusters_match_brute_force(spark, texts, width, threshold):
    result_df = cluster_near_duplicates(
        documents(spark, list(texts.items())), width, threshold
    )
    components = find_duplicate_clusters(texts, width, threshold)
    sizes = {doc_id: len(build_shingles(text, width)) for doc_id, text in texts.items()}
    assert_rows_equal(
        result_df, [(doc_id, sizes[doc_id], components[doc_id]) for doc_id in texts]
    )


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (2, 0.5)])
def test_tiling_and_shuffle_joins_find_all_similar_pairs(
    spark, texts, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard_join, "TILE_POSTINGS", 3)
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", -1)
    edges_df, members_df = similar_pairs(
        documents(spark, list(texts.items())), width, threshold
    )
    canonical_texts = {
        row.original: texts[row.original] for row in members_df.collect()
    }
    pairs_df = edges_df.select(least("source", "target"), greatest("source", "target"))
    assert_rows_equal(pairs_df, find_similar_pairs(canonical_texts, width, threshold))


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = [f"w{i}" for i in range(12)]
    boundary_rows = [
        (100, " ".join(words)),
        (101, " ".join(words[:-1]).upper()),
        (102, " ".join(words[2:])),
    ]
    rows = [
        *make_edge_case_rows(),
        *boundary_rows,
        (103, "two\nwords"),
        (104, ""),
        (105, "É"),
        (106, "é"),
    ]
    duplicate_of = {101: 100, 103: 4}
    expected = [
        (doc_id, len(build_shingles(text, 3)), duplicate_of.get(doc_id, doc_id))
        for doc_id, text in rows
    ]
    assert_rows_equal(cluster_near_duplicates(documents(spark, rows), 3, 0.9), expected)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each verification call."""
    candidate_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    return candidate_counts


def test_large_cluster_retries_with_new_center_when_first_fails(
    spark, dice, monkeypatch, compared
):
    monkeypatch.setattr(jaccard_join, "TILE_POSTINGS", 50)
    original_central_candidates = jaccard_join._central_candidates

    def drop_first_round_candidates(postings, similarity, by):
        return original_central_candidates(postings, similarity, by).filter(
            lit(bool(compared))
        )

    monkeypatch.setattr(
        jaccard_join, "_central_candidates", drop_first_round_candidates
    )
    original = generate_text(dice, 200)
    result_df = cluster_near_duplicates(
        documents(spark, [replace_random_words(dice, original, 1) for _ in range(600)])
    )
    assert_rows_equal(result_df.select("component_id"), [(0,)] * 600)
    assert sum(compared) < 3 * 600


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, dice, compared
):
    original = generate_text(dice, 200)
    unrelated = generate_text(dice, 200)
    rows = list(
        enumerate(
            [
                *(replace_random_words(dice, original, 1) for _ in range(1_500)),
                unrelated,
                unrelated,
                None,
            ]
        )
    )
    docs_df = documents(spark, [*rows, rows[0], rows[0], rows[5]])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(0,), (1_500,), (1_502,)])
    assert sum(compared) < 3 * len(rows)


def test_prefix_is_extended_only_while_cost_decreases(spark):
    def make_row(doc_id: int, prefix: list[int]) -> tuple:
        return doc_id, 40, 36, prefix

    hot_token_rows = [
        make_row(100 + i, [*range(i * 10 + 1_000, i * 10 + 1_007), 5])
        for i in range(300)
    ]
    pair_rows = [
        make_row(i, list(range(8 * (i // 2), 8 * (i // 2) + 8))) for i in range(4)
    ]
    schema = "doc_id bigint, size bigint, least_overlap int, prefix array<bigint>"
    postings_df = build_prefix_postings(
        frame(spark, schema, pair_rows + hot_token_rows), Similarity.of(3, 0.9)
    )
    # Requiring one more match would extend the first pair's prefix to include the hot token.
    expected = {0: MAX_MATCHES - 1, 1: MAX_MATCHES - 1, 2: MAX_MATCHES, 3: MAX_MATCHES}
    assert dict(collect_rows(postings_df.select("doc_id", "matches"))) == expected
