"""Tests for exact quality counts and outlier thresholds per language and source."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_random_words,
    with_conflicting_columns,
)
from trayline.llm import sketches
from trayline.llm.corpus import read_corpus
from trayline.llm.quality import evaluate_quality, keep_good_documents

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def text(seed, suffix=""):
    return " ".join(word + suffix for word in generate_random_words(seed, 60))


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é#\n", " \n", "a b a b "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(90))))
        for n in range(100, 400)
    ]
    rows += [
        *make_edge_case_documents(),
        (500, "x " * 8),
        (501, "x " * 9),
        (502, "x " * 50_000),
    ]
    quality_df = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    expected = [(row[0], *brute_force.quality_counts(row[1])) for row in rows]
    assert_same_rows(quality_df.select("doc_id", *COUNT_COLUMNS).collect(), expected)


def test_outlier_thresholds_depend_on_language_and_source(spark):
    rows = [(n, text(n), "en", "news") for n in range(300)]
    rows += [(n, text(n, "*"), "en", None) for n in range(300, 360)]
    rows += [(n, text(n, "ungen"), "de", "news") for n in range(400, 460)]
    test_rows = [
        (1000, text(1000, "*"), "en", "news"),
        (1001, text(1000, "*"), "en", None),
        (1002, text(1000, "ungen"), "de", "small source"),
        (1003, text(1000), "de", "small source"),
        (1004, text(1000).upper(), "small language", "news"),
        (1005, text(1000), "small language", "news"),
    ]
    rejected_df = evaluate_quality(documents(spark, rows + test_rows)).filter(
        "not kept"
    )
    assert dict(rejected_df.select("doc_id", "outliers").collect()) == {
        1000: ["symbols"],
        1003: ["word_length"],
        1004: ["capitals"],
    }


def test_filter_agrees_with_quality_labels(spark, large_dir):
    quality_df = evaluate_quality(read_corpus(spark, large_dir)).filter(
        "not base_failed"
    )
    labeled_df = quality_df.join(read_corpus(spark, large_dir, "labels"), "doc_id")
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.02


def test_filter_preserves_columns_and_duplicate_rows(spark):
    filtered_df = keep_good_documents(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    assert_same_rows(
        filtered_df.select("doc_id").collect(), zip([4, 4, 5, None, None, -9])
    )
    assert_columns_preserved(filtered_df)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_sketches_merge_losslessly_and_preserve_accuracy(spark):
    values_df = spark.range(1, 5001).select(
        F.lit("all").alias("name"),
        (F.col("id") % 7).alias("part"),
        F.sqrt("id").alias("value"),
    )
    merged_df = sketches.merge(
        sketches.build_sketches(values_df, ["name", "part"], "value"), ["name"]
    )
    assert_same_rows(
        merged_df.collect(),
        sketches.build_sketches(values_df, ["name"], "value").collect(),
    )
    actual = sketches.quantiles(
        merged_df, ["name"], low=0.01, middle=0.5, top=1.0
    ).first()
    expected = [math.sqrt(rank) for rank in (50, 2500, 5000)]
    assert (
        actual[2:] == pytest.approx(expected, rel=sketches.RELATIVE_ACCURACY)
        and actual["count"] == 5000
    )
