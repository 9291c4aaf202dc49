"""Tests for exact deduplication and its Bloom filters."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from trayline.llm import bloom
from trayline.llm.bloom import BloomFilter
from trayline.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_normalizes_only_whitespace(spark):
    texts = ["a b", "a \t\r\n b", "a\x0bb", " a b", "\n\na b", "A b", "a\xa0b", "ab"]
    marked_rows = (
        mark_exact_duplicates(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.keep_id for row in marked_rows] == [0, 0, 0, 3, 3, 5, 6, 7]


def test_keeps_one_row_per_group_for_edge_cases(spark):
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    empty_group = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    duplicate_group = [
        (4, 4, 4, True),
        (4, 4, 4, False),
        (5, 4, 4, False),
        (None, 4, 4, False),
    ]
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (3, None, 6, 6, 7, 8, -9)]
    assert_same_rows(
        marked_df.select(DEDUP_COLUMNS).collect(),
        empty_group + duplicate_group + singletons,
    )
    assert_columns_preserved(marked_df, "KEPT")


@pytest.mark.parametrize("filter_bytes", [1, bloom.DEFAULT_MAX_BYTES])
def test_deduplicates_hot_key_with_any_bloom_filter_size(
    spark, configure, filter_bytes
):
    configure({bloom.MAX_BYTES_SETTING: str(filter_bytes)})
    rows = [(n, "copy" if n % 3 == 1 else f"text {n}") for n in range(3000)]
    deduped_rows = drop_exact_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [
        n for n in range(3000) if n % 3 != 1 or n == 1
    ]


@pytest.mark.parametrize(
    "ids", [range(2000), [None] * 2000], ids=["copies", "identical rows"]
)
def test_distributes_hot_key_across_partitions(spark, configure, ids):
    configure({"spark.sql.adaptive.enabled": "false"})
    marked_df = mark_exact_duplicates(documents(spark, [(n, "copy") for n in ids]))
    counts = (
        marked_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if("kept"))
        .collect()
    )
    assert (
        max(size for _, size, _ in counts) < 1000
        and sum(kept_count for *_, kept_count in counts) == 1
    )


def test_bloom_filter_finds_all_duplicates_with_few_false_positives_and_no_shuffle(
    spark,
):
    df = spark.range(20_000).union(spark.range(100))
    candidates_df, unique_df = BloomFilter.of_repeats(df, "id", 20_100).split(df, "id")
    assert candidates_df.filter("id < 100").count() == 200
    assert (
        candidates_df.count() < 600
        and candidates_df.count() + unique_df.count() == 20_100
    )
    assert "hashpartitioning" not in get_physical_plan(unique_df)


def test_unique_keys_do_not_saturate_bloom_filter(spark, configure):
    configure({bloom.MAX_BYTES_SETTING: "5000"})
    df = spark.range(200_000).union(spark.range(500))
    bloom_filter = BloomFilter.of_repeats(df, "id", 200_500)
    candidates_df = bloom_filter.passing(df, "id")
    assert bloom_filter.page_count * 128 <= 5000
    assert (
        candidates_df.filter("id < 500").count() == 1000
        and candidates_df.count() < 2000
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(documents(spark, [])).select(DEDUP_COLUMNS).collect()
        == []
    )
