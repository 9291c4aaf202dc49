"""Tests that substring deduplication matches a brute-force comparison of word windows."""

import random

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_random_words,
    with_conflicting_columns,
)
from trayline.llm import windows, workers
from trayline.llm.substring_dedup import remove_repeated_passages
from trayline.llm.windows import WindowConfig


def assert_matches_brute_force(deduped_df, rows, width):
    actual = []
    for row in deduped_df.collect():
        assert all(
            prev.end < curr.start for prev, curr in zip(row.removed, row.removed[1:])
        )
        positions = [pos for start, end in row.removed for pos in range(start, end)]
        actual.append((row.doc_id, positions, brute_force.words(row.kept_text)))
    assert_same_rows(actual, brute_force.remove_repeated_windows(rows, width))


@pytest.mark.parametrize("width", [1, 9])
def test_small_vocabulary_texts_match_brute_force(spark, width):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("abA", k=rng.randrange(80)))) for n in range(150)]
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, rows), width), rows, width
    )


def test_removes_only_full_window_matches_and_preserves_whitespace(spark):
    long = " ".join(generate_random_words(1, 35))
    short = " ".join(generate_random_words(2, 34))
    repeat = " ".join(generate_random_words(3, 35))
    texts = [
        f"a\n\nb {long} c\td",
        f"{long}",
        f" {short} e",
        f"{short} f",
        f"{repeat} g {repeat}",
    ]
    deduped_df = remove_repeated_passages(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [
        (row.kept_text, list(map(tuple, row.removed))) for row in deduped_df.collect()
    ] == [
        ("a\n\nb c\td", [(2, 37)]),
        ("", [(0, 35)]),
        (texts[2], []),
        (texts[3], []),
        ("g ", [(0, 35), (36, 71)]),
    ]


def test_edge_case_rows_match_brute_force(spark):
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    assert_matches_brute_force(deduped_df, make_edge_case_documents(), 35)
    assert_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_skewed_passage_is_distributed_across_buckets():
    texts = pa.array([" ".join(generate_random_words(1, 35))] * 1600)
    batch = WindowConfig(35).cut(texts)
    buckets = windows._bucket_windows(
        batch, batch.row, batch.hashes().view("int64"), batch.start, 16
    )
    assert max(map(len, buckets["hash"])) == 101


def test_blocks_cover_all_texts_with_bounded_size(monkeypatch):
    monkeypatch.setattr(workers, "BLOCK_BYTES", 10)
    texts = ["abcd", None, "efgh", "x" * 50, "", "ijkl", "mnop", "qrst"]
    blocks = [texts[block] for block in workers.iter_text_blocks(pa.array(texts))]
    assert sum(blocks, []) == texts
    assert all(sum(len(text or "") for text in block[1:]) < 10 for block in blocks)
