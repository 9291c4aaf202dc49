"""Tests that corpus queries match reference results from SQL or plain Python."""

import zlib
from hashlib import sha256

import pytest

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import assert_matches_corpus_sql, read_document_rows
from trayline.llm import queries, statements


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_documents, statements.EXACT_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_documents, statements.NEAR_DUPLICATE_DOCUMENTS),
        (queries.repeated_passages, statements.REPEATED_PASSAGES),
        (queries.archived_pages, statements.ARCHIVED_PAGES),
    ],
    ids=["exact", "near", "passages", "pages"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    assert_matches_corpus_sql(query(spark, medium_dir), medium_dir, statement)


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (queries.document_secrets, brute_force.known_secrets, "assign access hex"),
        (
            queries.document_personal_data,
            brute_force.personal_seeds,
            "email ip card phone",
        ),
    ],
)
def test_span_report_matches_rule_based_spans_without_flagging_prose(
    spark, medium_dir, query, find, kinds
):
    expected = []
    for doc_id, text, *_ in read_document_rows(medium_dir):
        spans = find(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds.split()]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(query(spark, medium_dir).collect(), expected)


def test_quality_counts_are_exact_and_most_documents_pass(spark, medium_dir):
    rows = queries.document_quality(spark, medium_dir).collect()
    expected = [
        (row[0], *brute_force.quality_counts(row[1]))
        for row in read_document_rows(medium_dir)
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert all(row.kept == (not row.base_failed and not row.outliers) for row in rows)
    kept_count = sum(row.kept for row in rows)
    assert 0.7 * len(rows) < kept_count < sum(not row.base_failed for row in rows)


def test_shard_entries_have_size_and_checksum(spark, medium_dir):
    result_df = queries.sharded_documents(spark, medium_dir)
    payloads = [(row[0], row[1].encode()) for row in read_document_rows(medium_dir)]
    expected = [
        (doc_id, len(payload) + 8, zlib.crc32(payload), "rows")
        for doc_id, payload in payloads
    ]
    rows = result_df.collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(24))
    assert result_df.dtypes[4:7] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]


def test_mixture_token_count_is_close_to_corpus_total(spark, medium_dir):
    corpus_tokens = sum(
        len(brute_force.words(row[1])) for row in read_document_rows(medium_dir)
    )
    mixed_tokens = sum(
        row.n_tokens for row in queries.mixed_documents(spark, medium_dir).collect()
    )
    assert 0.9 * corpus_tokens < mixed_tokens <= corpus_tokens
