"""Tests that the Jaccard join finds the same groups as a brute-force all-pairs comparison."""

import random
from itertools import combinations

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
from trayline.llm import jaccard
from trayline.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from trayline.llm.workers import BLOCK_BYTES


def generate_near_duplicates(seed: int, count: int) -> list[tuple]:
    """Generate texts by random edits. The small vocabulary puts many pairs near the threshold."""
    rng = random.Random(seed)
    vocabulary = generate_random_words(seed, 6)
    texts = [rng.choices(vocabulary, k=length) for length in (12, 45, 70, 110)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(words) + 1)
            delete_count = rng.randint(0, 2)
            words[start : start + delete_count] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("similarity", "growth"),
    [(SimilarityConfig(), 2), (SimilarityConfig(65, 3, fragment_count=7), 32)],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, growth):
    monkeypatch.setattr(jaccard, "WAVE_GROWTH", growth)
    rows = generate_near_duplicates(growth, 500)
    expected = brute_force.near_duplicates(
        rows, similarity.percent, similarity.shingle_words
    )
    assert 4 < len({row[2] for row in expected}) < 450
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), similarity).collect(), expected
    )


def test_join_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(generate_near_duplicates(5, 300))
    shingle_sets = {
        doc_id: frozenset(brute_force.shingles(text)) for doc_id, text in rows
    }
    set_ids = {shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())}
    expected_links = [
        (*sorted([set_ids[a], set_ids[b]]), len(a & b), len(a & b) / len(a | b))
        for a, b in combinations(set_ids, 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    join_result = jaccard.jaccard_join(documents(spark, rows))
    assert len(expected_links) > 100 and len(set_ids) < len(rows)
    assert_same_rows(join_result.links.collect(), expected_links)
    expected_members = [
        (doc_id, len(shingles), set_ids[shingles])
        for doc_id, shingles in shingle_sets.items()
    ]
    assert_same_rows(join_result.members.collect(), expected_members)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    first = generate_random_words(1, 129)
    second = generate_random_words(2, 104)
    texts = [first[:84], first[:104], first, second[:83], second]
    result_df = near_duplicate_groups(documents(spark, enumerate(map(" ".join, texts))))
    expected = [(0, 80, 0), (1, 100, 0), (2, 125, 0), (3, 79, 3), (4, 100, 4)]
    assert_same_rows(result_df.collect(), expected)


def test_leading_shingle_counts_toward_overlap(spark):
    words = generate_random_words(1, 9)
    texts = ["a b a b a b", "b a b a b a", " ".join(words[1:]), " ".join(words)]
    result_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert_same_rows(result_df.collect(), [(0, 2, 0), (1, 2, 0), (2, 4, 2), (3, 5, 2)])


def test_shingles_with_colliding_hash_prefixes_both_match_across_blocks(spark):
    shingles = ["the tray holds item 162071", "the tray holds item 207306"]
    first_hash, second_hash = (
        SimilarityConfig().windowing.cut(pa.array(shingles)).hashes()
    )
    assert first_hash != second_hash and first_hash >> 32 == second_hash >> 32

    # Each pair shares four of five shingles, so all four must match to reach the threshold.
    first, second = (
        " ".join([*generate_random_words(n, 3), shingle])
        for n, shingle in enumerate(shingles)
    )
    padding = " " * BLOCK_BYTES
    texts = [first, second, padding, f"{first} today", padding, f"{second} today"]
    result_df = near_duplicate_groups(documents(spark, enumerate(texts)).coalesce(1))
    expected = [(0, 4, 0), (1, 4, 1), (2, 0, 2), (3, 5, 0), (4, 0, 4), (5, 5, 1)]
    assert_same_rows(result_df.collect(), expected)


def test_large_group_and_boilerplate_generate_few_candidate_pairs(spark, monkeypatch):
    pair_counts, original_links = [], jaccard._links

    def links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    base = generate_random_words(0, 150)
    boilerplate = generate_random_words(1, 100)
    near_duplicates = [
        base[: n % 150] + [f"edit{n}"] + base[n % 150 + 1 :] for n in range(1000)
    ]
    with_boilerplate = [
        boilerplate + generate_random_words(n, 20) for n in range(1000, 2000)
    ]
    docs = documents(
        spark, enumerate(map(" ".join, near_duplicates + with_boilerplate))
    )
    groups = dict(
        near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    )
    assert groups == {n: 0 if n < 1000 else n for n in range(2000)}
    assert sum(pair_counts) < 2000


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    expected = brute_force.near_duplicates(make_edge_case_documents())
    assert_same_rows(near_duplicate_groups(docs).collect(), expected)

    deduped_df = drop_near_duplicates(docs)
    assert_same_rows(
        deduped_df.select("doc_id").collect(),
        zip([1, 2, 3, 4, None, None, 6, 6, 8, -9]),
    )
    assert_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
