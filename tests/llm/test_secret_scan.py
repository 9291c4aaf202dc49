"""Tests for secret scanning. All credentials are synthetic."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from trayline.llm.secret_scan import ALLOW_LIST, peak_entropy, scan_secrets

FRAGMENTS = (
    *(
        "password",
        "PassWd",
        "token",
        "api_key",
        "APIKEY",
        "ſecret",
        "AKIA",
        "0a1b2c3d4e5f",
    ),
    *(
        "Z9Y8X7W6",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "abc",
        ".",
        "é",
        "😀",
        "\x01",
        "$0\\",
    ),
)


def collect_secret_spans(spark, texts, **options):
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), **options)
    rows = sorted(scanned_df.select("doc_id", "secrets").collect())
    return [list(map(tuple, row.secrets)) for row in rows]


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(600)]
    texts += [
        "token=token = abcdefg",
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "token=abcde",
    ]
    expected = list(map(brute_force.known_secrets, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    actual = collect_secret_spans(spark, texts)
    assert [
        [s for s in spans if not s[0].startswith("entropy")] for spans in actual
    ] == expected


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    alphabets = ("a", "ab", string.hexdigits, string.ascii_letters + "+/")
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (0, 19, 20, 300)
    ]
    entropy_df = documents(spark, enumerate(texts)).select(
        "text", peak_entropy(F.col("text"), 20)
    )
    for text, entropy in entropy_df.collect():
        assert entropy == pytest.approx(brute_force.peak_entropy(text, 20), abs=1e-5)


@pytest.mark.parametrize(
    ("kind", "alphabet"),
    [
        ("entropy_hex", "0123456789ABCDEF"),
        ("entropy_base32", string.ascii_uppercase + "234567"),
        ("entropy_base64", string.ascii_letters + string.digits + "+/"),
    ],
)
def test_detects_full_span_of_high_entropy_strings(spark, kind, alphabet):
    rng = random.Random(3)
    actual = collect_secret_spans(
        spark, [f"é {''.join(rng.choices(alphabet, k=32))}." for _ in range(200)]
    )
    assert actual.count([(kind, 2, 34)]) >= 195


def test_allow_list_suppresses_only_entropy_findings(spark):
    non_secrets = [
        "123e4567-e89b-42d3-a456-9f6614c7b0d2",
        "Donaudampfschifffahrtsgesellschaft",
        "getQuickBrownFoxJumpsOverLazyDog",
        "/usr/lib/jvm/quickly_brown-fox/x86_64",
        "wJ7lrXUtnF3MI9K7MDbPxRfiCYEXAMPLEKEY",
        "1a" * 11,
    ]
    padded_secret = "0" * 50 + "Zq8X2vLp9Rk4Tn7Wb3Yc" + "0" * 9
    build_id = "build_Zq8X2vLp9Rk4Tn7Wb3Yc"
    texts = [*non_secrets, build_id, padded_secret, "password=example"]
    *non_secret_spans, padded_spans, assignment_spans = collect_secret_spans(
        spark, texts, allow_list=[*ALLOW_LIST, "build_.*"]
    )
    assert not any(non_secret_spans)
    assert ("entropy_base64", 0, 79) in padded_spans and assignment_spans == [
        ("assign", 0, 16)
    ]


def test_handles_long_character_runs_and_many_secrets(spark):
    hex_spans, long_run_spans = collect_secret_spans(
        spark, ["f3a91c07be45d2860e7b19ca é " * 20_000, "aB-3" * 50_000]
    )
    assert (
        hex_spans == [("hex", 27 * n, 27 * n + 24) for n in range(20_000)]
        and long_run_spans == []
    )


def test_handles_edge_cases_and_empty_input(spark):
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    assert [row.secrets for row in scanned_df.collect()] == [[]] * len(
        make_edge_case_documents()
    )
    assert_columns_preserved(scanned_df)
    assert scan_secrets(documents(spark, [])).collect() == []
