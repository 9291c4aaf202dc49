"""Tests for PII and secret redaction. All addresses and credentials are synthetic."""

import random

from pyspark.sql import functions as F

from tests.llm.corpora import documents
from trayline.llm.pii import BootstrapConfig, find_personal_data
from trayline.llm.secret_scan import scan_secrets
from trayline.llm.spans import redact_spans

SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"


def redact_all(spark, cases):
    redacted_df = spark.createDataFrame(cases, SCHEMA).select(
        redact_spans(F.col("text"), F.col("spans"))
    )
    return [text for (text,) in redacted_df.collect()]


def redact_brute_force(text, spans):
    def redact_char(index):
        covering_spans = [
            (kind, start) for kind, start, end in spans if start <= index < end
        ]
        if not covering_spans:
            return text[index]
        return (
            f"[{covering_spans[0][0]}]"
            if all(start == index for _, start in covering_spans)
            else ""
        )

    return "".join(map(redact_char, range(len(text))))


def test_redacting_random_spans_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_case():
        text = "".join(
            rng.choices("ab \n\r\x85é😀", k=rng.choice([1, 5, 256, 512, 900]))
        )
        bounds = (
            sorted(rng.sample(range(len(text) + 1), 2)) for _ in range(rng.randrange(5))
        )
        return text, [(f"kind{n}", start, end) for n, (start, end) in enumerate(bounds)]

    cases = [generate_case() for _ in range(400)]
    assert redact_all(spark, cases) == [redact_brute_force(*case) for case in cases]


def test_handles_nulls_and_many_spans(spark):
    many_spans_case = (
        "é key " * 50_000,
        [("k", 6 * n + 2, 6 * n + 5) for n in range(50_000)],
    )
    cases = [
        (None, None),
        (None, [("k", 0, 1)]),
        ("", []),
        ("plain", None),
        many_spans_case,
    ]
    assert redact_all(spark, cases) == [None, None, "", "plain", "é [k] " * 50_000]


def test_redacts_secrets_and_pii_together(spark):
    texts = [
        "Mail ann@example.org, token=10.0.0.1x from 10.0.0.2.",
        "Nothing here.",
        None,
    ]
    pii_df = find_personal_data(
        documents(spark, enumerate(texts)), BootstrapConfig(iterations=0)
    )
    redacted_text = redact_spans(
        F.col("text"), F.col("secrets"), F.col("personal_data")
    )
    assert dict(scan_secrets(pii_df).select("doc_id", redacted_text).collect()) == {
        0: "Mail [email], [assign] from [ip].",
        1: "Nothing here.",
        2: None,
    }
