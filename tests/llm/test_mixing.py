"""Tests for solving the mixing exponent and allocating the token budget by source weight."""

from collections import Counter

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from trayline.llm import mixing
from trayline.llm.mixing import MixTarget, mix_sources, resample_sources, solve_mixture
from trayline.session import materialize

SOURCES = ["hot"] * 1600 + ["mid"] * 400 + [None] * 100
ROWS = [(n, "word " * 10, "en", source) for n, source in enumerate(SOURCES)]
SOURCE_SIZE_COUNTS = {16_000: 1, 4_000: 1, 1_000: 1}

# Entropy of the weights 4/7, 2/7 and 1/7, the normalized square roots of the source sizes.
SQRT_WEIGHTS_ENTROPY = 1.3787834934861753


def test_bisection_finds_exponent_for_target_entropy():
    mixture = solve_mixture(
        SOURCE_SIZE_COUNTS, 21_000, MixTarget(entropy=SQRT_WEIGHTS_ENTROPY)
    )
    assert mixture.exponent == pytest.approx(0.5)
    assert (
        solve_mixture(SOURCE_SIZE_COUNTS, 21_000, MixTarget(entropy=0.1)).exponent == 1
    )
    uniform_mixture = solve_mixture(
        SOURCE_SIZE_COUNTS, 21_000, MixTarget(entropy=9, max_epochs=100)
    )
    assert uniform_mixture.exponent == pytest.approx(0, abs=1e-9)


def test_max_epochs_takes_precedence_over_entropy():
    mixture = solve_mixture(
        SOURCE_SIZE_COUNTS, 21_000, MixTarget(flattening=1, max_epochs=2)
    )
    assert mixture.most_epochs(21_000) == pytest.approx(2) and mixture.exponent > 0.5
    with pytest.raises(ValueError, match="epochs"):
        solve_mixture(SOURCE_SIZE_COUNTS, 50_000, MixTarget(max_epochs=2))


def test_sources_fill_token_budgets_epoch_by_epoch(spark):
    target = MixTarget(entropy=SQRT_WEIGHTS_ENTROPY, token_budget=17_535)
    rows = mix_sources(documents(spark, ROWS), target).collect()
    assert Counter((row.source, row.epoch) for row in rows) == {
        ("hot", 0): 1002,
        ("mid", 0): 400,
        ("mid", 1): 101,
        (None, 0): 100,
        (None, 1): 100,
        (None, 2): 50,
    }
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    early_counts = Counter(row.source for row in rows if row.progress < 0.25)
    assert early_counts["hot"] / early_counts.total() == pytest.approx(4 / 7, abs=0.03)


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure):
    def count_samples(rows, seed):
        return Counter(resample_sources(documents(spark, rows), seed=seed).collect())

    baseline = count_samples(ROWS, seed=1)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert count_samples(ROWS[::-1], seed=1) == baseline != count_samples(ROWS, seed=2)


def test_avoids_shuffling_texts_regardless_of_block_count(spark, monkeypatch):
    docs = materialize(documents(spark, ROWS))
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 3)
    mixed_df = mix_sources(docs, block_tokens=1)
    assert "hashpartitioning" not in get_physical_plan(mixed_df)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 2)
    assert_same_rows(mix_sources(docs, block_tokens=1).collect(), mixed_df.collect())


def test_proportional_mixture_includes_each_edge_case_row_once(spark):
    rows = [*make_edge_case_documents(), (20, "", "en", "silent")]
    mixed_df = mix_sources(
        with_conflicting_columns(documents(spark, rows)), MixTarget(entropy=0)
    )
    assert_same_rows(
        [row[:4] for row in mixed_df.collect()], make_edge_case_documents()
    )
    assert_columns_preserved(mixed_df, "block")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_tokens_returns_no_rows(spark, rows):
    assert mix_sources(documents(spark, rows)).collect() == []
