"""Pattern- and entropy-based secret detection, using only DataFrame operations.

Three rules match well-known credential formats. In addition, every long run of a character class is
a candidate. A candidate that is not on the allow-list is flagged as a secret if any sliding window
over it has entropy comparable to a random string of that class. All processing is row-local, so no
shuffle is needed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.corpus import ROW, pack_rows, unpack_rows
from trayline.llm.spans import SpanRule, find_rule_spans, add_uncovered_spans
from trayline.llm.text import indices, let

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _has_long_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2)) >= 6


KNOWN_SECRET_RULES = (
    SpanRule("assign", _ASSIGNMENT_PATTERN, _has_long_value),
    SpanRule("access", r"AKIA[A-Z0-9]{16,}+"),
    SpanRule("hex", r"[0-9a-f]{24,}+"),
)


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII ``alphabet`` with its window size and entropy threshold in bits per character."""

    name: str
    alphabet: str
    window: int
    least_bits: float


# These thresholds detect 90% of random strings one window long, and nearly all longer ones.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0-9A-Fa-f", window=20, least_bits=3.0),
    CharacterClass("base32", "A-Z2-7", window=20, least_bits=3.4),
    CharacterClass("base64", "A-Za-z0-9+/_-", window=20, least_bits=3.7),
)

# Candidates that fully match one of these patterns are ignored regardless of entropy.
ALLOW_LIST = (
    # Words and numbers, alone or joined into identifiers and paths
    r"(?:(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]*+(?:[-_/+]|\z))++",
    # Camel-case identifiers
    r"[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]*+",
    # UUIDs
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    # Subresource Integrity (SRI) hashes
    r"sha(?:256|384|512)-.*",
    # Placeholders and sequential characters
    r"(?i).*(?:example|placeholder|changeme|xxxxxx|abcdefgh|01234567).*",
)

_ASCII_CODES = 127
_MICROBITS = 1_000_000


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the credential spans in ``text``, sorted by start offset.

    Span kinds are those of ``KNOWN_SECRET_RULES``, which the allow-list never suppresses, and
    ``entropy_<class>`` for high-entropy strings not contained in a span of an earlier kind. Null or
    empty text has no spans. Rows are scanned independently, so IDs and duplicates do not matter.
    Text is not truncated, other columns are preserved, and empty input gives empty output.
    """
    text = F.col(ROW)["text"]
    df = pack_rows(docs).withColumn(
        "secrets", find_rule_spans(text, KNOWN_SECRET_RULES)
    )
    for character_class in classes:
        df = df.withColumn(
            "random", _build_entropy_rule(character_class, allow_list).spans(text)
        )
        df = df.withColumn(
            "secrets", add_uncovered_spans(F.col("secrets"), F.col("random"))
        )
    return unpack_rows(df, "secrets")


def peak_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum Shannon entropy over all sliding windows of an ASCII string.

    The result is null if the string has fewer than ``window`` characters.

    A window's entropy is log w - mass / w, where *mass* is the sum of n log n over its character
    counts n. Each step updates the counts of the incoming and outgoing characters and adjusts the
    mass incrementally. Counts are encoded as the characters of a string, which is cheap to update,
    and the mass is a fixed-point integer so that rounding errors do not accumulate.
    """
    if not 0 < window < _ASCII_CODES:
        raise ValueError(f"window must be from 1 to {_ASCII_CODES - 1}")
    mass_by_count = F.lit(
        [round(n * math.log2(n or 1) * _MICROBITS) for n in range(window + 2)]
    )

    def build_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def update_state(
        state: Column, code: Column, delta: int, min_mass: Column
    ) -> Column:
        return let(
            F.ascii(F.substr(state["counts"], code, F.lit(1))),
            lambda count: build_state(
                F.overlay(state["counts"], F.char(count + delta), code, 1),
                state["mass"] + mass_by_count[count + delta] - mass_by_count[count],
                min_mass,
            ),
        )

    def find_min_mass(codes: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            def evict_oldest(full_state: Column) -> Column:
                min_mass = F.least(full_state["least"], full_state["mass"])
                return update_state(full_state, codes[i - window + 1], -1, min_mass)

            next_state = update_state(state, codes[i], 1, state["least"])
            return F.when(i < window - 1, next_state).otherwise(
                let(next_state, evict_oldest)
            )

        initial_state = build_state(
            F.lit("\0" * _ASCII_CODES), F.lit(0), F.lit(None).cast("int")
        )
        return F.aggregate(indices(F.size(codes)), initial_state, slide_window)["least"]

    characters = F.regexp_extract_all(candidate, F.lit("(?s)."), 0)
    mass = let(
        F.transform(characters, lambda character: F.ascii(character)), find_min_mass
    )
    return math.log2(window) - mass / (window * _MICROBITS)


def _build_entropy_rule(
    character_class: CharacterClass, allow_list: Sequence[str]
) -> SpanRule:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)

    def is_secret(candidate: Column) -> Column:
        high_entropy = (
            peak_entropy(candidate, character_class.window)
            >= character_class.least_bits
        )
        return F.when(candidate.rlike(rf"\A(?:{allow_pattern})\z"), False).otherwise(
            high_entropy
        )

    char_pattern = f"[{character_class.alphabet}]"
    candidate_pattern = (
        f"(?<!{char_pattern}){char_pattern}{{{character_class.window},}}+"
    )
    return SpanRule(f"entropy_{character_class.name}", candidate_pattern, is_secret)
