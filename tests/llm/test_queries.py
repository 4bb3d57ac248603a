"""Tests for the full-table queries and the pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from importlib import resources

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from playtally.llm import queries
from playtally.llm.tables import DOCUMENT_COLUMNS, read_documents, read_labels
from playtally.sources.tables import table_path
from playtally.sources.workspace import materialize
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, frame, collect_rows

EXPECTED_COLUMNS = {
    queries.quality_rules: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words",
    queries.secret_scan: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.language_id: "doc_id held_out lang_pred score",
    queries.jaccard_join: "doc_id n_shingles component_id",
    queries.quality_classifier: "doc_id text_score host_prior path_prior score kept",
    queries.token_counts: "doc_id n_bytes n_tokens over_limit",
    queries.sequence_packing: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.instruction_packing: "conv_id start length loss_tokens ids loss_mask sequence_id",
    queries.bpe_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.nearest_neighbours: "query_id rank vec_id score",
    queries.shard_placement: "doc_id size text_crc32 law shard slot grown_shard",
    corpus_pipeline.run: "doc_id start length loss_tokens doc_tokens ids sequence_id offset",
}


def write_corpus(spark, root, rows: list, labels: list[tuple]) -> str:
    tables = {
        "documents": documents(spark, rows),
        "labels": frame(spark, "doc_id bigint, quality int", labels),
        "embeddings": frame(spark, "vec_id bigint, embedding array<float>", []),
        "conversations": frame(
            spark, "conv_id bigint, turn bigint, role string, text string", []
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(root), name))
    return str(root)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("no-documents"), [], [])


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_columns(spark, empty_dir, query):
    result = query(spark, empty_dir)
    leading_columns = EXPECTED_COLUMNS[query].split()
    assert (
        result.collect() == []
        and result.columns[: len(leading_columns)] == leading_columns
    )


def test_near_duplicate_clusters_match_reference_sql(spark, sample_dir):
    sql = (
        resources.files("playtally.llm")
        .joinpath("sql/jaccard_join.sql")
        .read_text("utf-8")
    )
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(table_path(sample_dir, "documents")))
        assert_rows_equal(
            queries.jaccard_join(spark, sample_dir), conn.sql(sql).fetchall()
        )


def test_secret_assignment_span_covers_name_and_value(spark, tmp_path):
    # All keys and passwords are fake.
    cases = {
        '🎸 Token = "0123456789abcdef"': (1, 0, 1, "assign:2:27,hex:11:27"),
        "my_API_KEY:AKIAMADEUP00MADEUP": (1, 1, 0, "assign:3:29,access:11:29"),
        "password = made-up-pas passwd=made-up-pass": (1, 0, 0, "assign:23:42"),
        None: (0, 0, 0, ""),
    }
    result = queries.secret_scan(
        spark, write_corpus(spark, tmp_path, list(enumerate(cases)), [])
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
    assert_rows_equal(
        result.select(EXPECTED_COLUMNS[queries.secret_scan].split()), expected
    )


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    rows = predictions_df.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_quality_classifier_is_accurate_on_held_out_labels(spark, sample_dir, tmp_path):
    labels = read_labels(spark, sample_dir)
    is_train = col("doc_id") % 2 == 0
    read_documents(spark, sample_dir).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    labels.filter(is_train).write.parquet(table_path(str(tmp_path), "labels"))
    held_out_df = labels.filter(~is_train)
    predictions_df = queries.quality_classifier(spark, str(tmp_path)).join(
        held_out_df, "doc_id"
    )
    is_correct = [row.kept == row.quality for row in predictions_df.collect()]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, dice, tmp_path):
    clean_texts = {doc_id: generate_text(dice, 150) for doc_id in range(80)}
    spam_texts = {
        doc_id: generate_text(dice, 90).upper().replace(" ", "!! ")
        for doc_id in range(100, 120)
    }
    # The password is fake.
    prefix = generate_text(dice, 150)
    password = "made-up-pass-123"
    dirty_texts = {
        200: generate_text(dice, 18),
        201: clean_texts[1],
        202: replace_random_words(dice, clean_texts[2], 1),
        203: f"{prefix} password: {password}",
        204: None,
    }
    rows = [*{**clean_texts, **spam_texts, **dirty_texts}.items(), (3, clean_texts[3])]
    labels = [
        (doc_id, int(doc_id not in spam_texts))
        for doc_id in [*clean_texts, *spam_texts, 200][::2]
    ]
    data_dir = write_corpus(spark, tmp_path, rows, labels)

    docs = documents(spark, rows)
    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, data_dir), name)
        assert dict(docs.dtypes) == DOCUMENT_COLUMNS
        dropped_df = input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids_by_stage.append({row.doc_id for row in dropped_df.collect()})
    assert dropped_ids_by_stage == [{*spam_texts, 204}, {200}, {201, 202, 3}, set()]
    expected_texts = {**clean_texts, 203: f"{prefix} password: [SECRET]"}
    expected = [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    assert_rows_equal(docs.select("doc_id", "text", "n_chars"), expected)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert_rows_equal(packed_df.select("doc_id"), zip(expected_texts))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_keeps_null_id_row(
    spark, empty_dir, name, stage
):
    result = stage(spark, documents(spark, make_edge_case_rows()), empty_dir)
    assert (None,) in collect_rows(result.select("doc_id"))
