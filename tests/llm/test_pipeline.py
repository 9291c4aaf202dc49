"""End-to-end tests that each pipeline stage transforms the previous stage's output."""

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from trayline.llm.corpus import read_corpus
from trayline.session import materialize, get_checkpoint_dir
from trayline.sources.locations import HadoopPath


def test_each_stage_transforms_previous_output(spark, medium_dir):
    docs = corpus = read_corpus(spark, medium_dir)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == corpus.dtypes
        docs = materialize(stage(spark, docs, medium_dir))
        stage_outputs.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, encoded = stage_outputs

    def get_sorted_ids(rows):
        return sorted(row.doc_id for row in rows)

    assert corpus.count() > len(filtered) > len(exact_deduped) > len(near_deduped)
    assert not any(brute_force.quality_counts(row.text)[-1] for row in filtered)
    assert len({row.text for row in exact_deduped}) == len(exact_deduped)
    assert get_sorted_ids(near_deduped) == sorted(
        {row[2] for row in brute_force.near_duplicates(exact_deduped)}
    )
    assert set(mixed) < set(near_deduped) and len(set(mixed)) < len(mixed)
    assert get_sorted_ids(encoded) == get_sorted_ids(mixed) and all(
        row.round_trips for row in encoded
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, tmp_path, remote, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    checkpoint_dir = HadoopPath(spark, get_checkpoint_dir(spark))
    tables_before = checkpoint_dir.names("table-*")
    result_df = corpus_pipeline.run(spark, remote)
    assert checkpoint_dir.names("table-*") == tables_before
    assert {row.doc_id for row in result_df.collect()} <= {row[0] for row in rows}
    if rows:
        assert_columns_preserved(result_df)
