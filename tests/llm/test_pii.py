"""Tests for PII detection. All addresses and numbers are synthetic."""

import random

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from trayline.llm.pii import BootstrapConfig, find_personal_data

FRAGMENTS = (
    *(
        "ann",
        "@",
        "x.org",
        ".",
        ".",
        "_",
        "-",
        "+",
        "+1",
        " ",
        " ",
        "(",
        ")",
        "é",
        "😀",
        "\n",
    ),
    *("4111 1111", "11111111", "0", "255", "256", "10.0.", "007.1", "555-0100", "\x01"),
)

# Bootstrapping learns "Reach me" from emails, then "member no" from the member numbers it finds.
SEED_TEXTS = [f"Reach me: user{n}@example.org" for n in range(12)]
FIRST_HOP_TEXTS = [f"reach me {prefix}-12345" for prefix in ("AB", "CD", "EF", "GH")]
PATTERN_TRAINING_TEXTS = [
    f"member no. {prefix}-12345" for prefix in ("AB", "CD", "EF", "GH")
] * 4
SECOND_HOP_TEXT = "é Member no. ZZ-99999!"
UNRELATED_TEXT = "order code QQ-55555 ships in 2024"
CORPUS = [
    *SEED_TEXTS,
    *FIRST_HOP_TEXTS,
    *PATTERN_TRAINING_TEXTS,
    SECOND_HOP_TEXT,
    UNRELATED_TEXT,
]


def collect_pii_spans(spark, texts, **options):
    pii_df = find_personal_data(
        documents(spark, enumerate(texts)), BootstrapConfig(**options)
    )
    return {row.text: list(map(tuple, row.personal_data)) for row in pii_df.collect()}


def test_seeds_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=50)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000255.0.0.1",
        "4111111111111112",
    ]
    expected = {text: brute_force.personal_seeds(text) for text in texts}
    assert len({span[0] for spans in expected.values() for span in spans}) == 4
    assert collect_pii_spans(spark, texts, iterations=0) == expected


def test_confidence_propagates_one_hop_per_iteration(spark):
    one_hop_spans = collect_pii_spans(spark, CORPUS, iterations=1)
    multi_hop_spans = collect_pii_spans(spark, CORPUS)
    assert (
        one_hop_spans[FIRST_HOP_TEXTS[0]] == [("identifier", 9, 17)]
        and one_hop_spans[SECOND_HOP_TEXT] == []
    )
    assert multi_hop_spans[SECOND_HOP_TEXT] == [("identifier", 13, 21)]
    assert (
        multi_hop_spans[SEED_TEXTS[0]] == [("email", 10, 27)]
        and multi_hop_spans[UNRELATED_TEXT] == []
    )


def test_rejects_pattern_that_mostly_precedes_prose(spark):
    spans_by_text = collect_pii_spans(
        spark, [*CORPUS, *["the news did not reach me in time"] * 30]
    )
    assert spans_by_text[FIRST_HOP_TEXTS[0]] == spans_by_text[SECOND_HOP_TEXT] == []


def test_duplicate_seeds_do_not_increase_pattern_support(spark):
    assert (
        collect_pii_spans(spark, [SEED_TEXTS[0]] * 100 + FIRST_HOP_TEXTS)[
            FIRST_HOP_TEXTS[0]
        ]
        == []
    )


def test_handles_long_character_runs(spark):
    texts = ["1" * 300_000, "a" * 300_000, "1 " * 100_000, "a@" + "b." * 100_000 + "c"]
    spans_by_text = collect_pii_spans(spark, texts)
    assert [spans_by_text[text] for text in texts] == [
        [],
        [],
        [],
        [("email", 0, 200_003)],
    ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [*make_edge_case_documents(), *((None, text) for text in CORPUS)]
    pii_df = find_personal_data(with_conflicting_columns(documents(spark, rows)))
    span_counts = sorted(len(row.personal_data) for row in pii_df.collect())
    assert span_counts == [0] * (len(make_edge_case_documents()) + 1) + [1] * (
        len(CORPUS) - 1
    )
    assert_columns_preserved(pii_df)
    assert find_personal_data(documents(spark, [])).collect() == []
