"""PII detection by bootstrapped contextual extraction, implemented with DataFrame operations only.

Four rules detect email addresses, IP addresses, card numbers and phone numbers, which serve as
*seeds*. The one or two words preceding a candidate identifier are its context *patterns*, and
patterns and identifiers form a bipartite graph. Confidence is propagated iteratively over this
graph (Agichtein and Gravano, "Snowball", 2000): a pattern is trusted if, across the corpus, it is
mostly followed by known PII, and other values that follow a trusted pattern are then labelled PII.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.bloom import BloomFilter, bloom_left_join
from trayline.llm.corpus import ROW, pack_rows, content_key, skewed_join, unpack_rows
from trayline.llm.spans import (
    SpanRule,
    find_matches,
    span,
    find_rule_spans,
    add_uncovered_spans,
)
from trayline.llm.text import array_sum, let, empty_if_null
from trayline.session import materialize


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octet_pattern = r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"
    return F.forall(F.split(value, r"\."), lambda part: part.rlike(octet_pattern))


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and passes the Luhn check."""
    doubled_digit_sums = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), "").cast("array<int>"),
        lambda digit, index: F.when(
            index % 2 == 1, doubled_digit_sums[digit]
        ).otherwise(digit),
    )
    has_valid_length = F.length(_extract_digits(value)).between(14, 19)
    return F.when(has_valid_length, array_sum(terms) % 10 == 0).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# runtime and stack overflows on very long runs of letters or digits.
SEED_RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanRule(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    SpanRule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    SpanRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)

DISCOVERED_KIND = "identifier"

# Matches candidate identifiers: groups of digits, or a single token containing a digit or "@".
_IDENTIFIER_PATTERN = (
    r"(?<![A-Za-z0-9._%+@-])(?=[A-Za-z._%+-]*+[0-9@])"
    r"(?:\+?[0-9][\x20().0-9-]*[0-9](?![A-Za-z0-9@]|-[A-Za-z])"
    r"|[A-Za-z0-9][A-Za-z0-9._%+@-]*[A-Za-z0-9])"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence from the seeds.

    A pattern's confidence is the summed confidence of the values following its occurrences, divided
    by its occurrence count plus the smoothing term ``doubt``. A pattern is trusted if it scores at
    least ``least_confidence`` and precedes at least ``least_support`` distinct known values.
    ``least_length`` is the minimum identifier length in characters.
    """

    iterations: int = 3
    least_confidence: float = 0.6
    least_support: int = 3
    least_length: int = 6
    doubt: float = 1.0


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add a ``personal_data`` column with the PII spans in ``text``, sorted by start offset.

    Each span's kind comes from ``SEED_RULES``, or is ``identifier`` for a mention of a discovered
    value that no seed span contains. Null or empty texts have no spans. Duplicate rows are all
    annotated; they count towards a pattern's occurrences but not its support.
    Texts are read in full, other columns are preserved, and empty input produces empty output.
    """
    key = content_key("text")
    mentions = materialize(_extract_mentions(docs, key, config.least_length))
    discovered = _propagate_confidence(
        _build_pattern_graph(docs, mentions, config), config
    )
    discovered_spans = F.collect_set(
        span(DISCOVERED_KIND, F.col("start"), F.col("end"))
    ).alias("new")
    spans_by_key = (
        skewed_join(mentions, discovered, ["value"])
        .groupBy("key")
        .agg(discovered_spans)
    )
    joined = bloom_left_join(pack_rows(docs, key=key), spans_by_key, "key")
    spans = add_uncovered_spans(
        find_rule_spans(F.col(ROW)["text"], SEED_RULES), F.col("new")
    )
    return unpack_rows(joined.withColumn("personal_data", spans), "personal_data")


def _extract_mentions(docs: DataFrame, key: Column, min_length: int) -> DataFrame:
    """Extract candidate identifiers with their context ``patterns`` and an ``is_seed`` flag."""
    # Use an outer generator so the optimizer does not infer a filter that scans each text again.
    matches = docs.select(
        key.alias("key"),
        F.inline_outer(find_matches(F.col("text"), _IDENTIFIER_PATTERN)),
    )
    patterns = let(
        _extract_context_words(F.col("before")),
        lambda words: _context_patterns(
            *(F.try_element_at(words, F.lit(index)) for index in (-2, -1))
        ),
    )
    is_seed = reduce(or_, (rule.describes(F.col("value")) for rule in SEED_RULES))
    return matches.filter(F.length("value") >= min_length).select(
        "key",
        "start",
        "end",
        "value",
        patterns.alias("patterns"),
        is_seed.alias("is_seed"),
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build ``pattern``-``value`` edges, weighted by their ``share`` of the pattern's occurrences.

    Patterns with too few distinct values can never be trusted, so they are pruned before counting.
    """
    pattern_values = mentions.select(
        F.explode("patterns").alias("pattern"), "value", "is_seed"
    ).dropna()
    edges = materialize(pattern_values.groupBy("pattern", "value", "is_seed").count())
    eligible_patterns = (
        edges.groupBy("pattern").count().filter(F.col("count") >= config.least_support)
    )
    occurrences = _count_occurrences(
        docs, materialize(eligible_patterns.select("pattern"))
    )
    share = F.col("count") / (F.greatest("occurrences", "count") + config.doubt)
    graph = skewed_join(edges, occurrences, ["pattern"])
    return materialize(
        graph.select("pattern", "value", "is_seed", share.alias("share"))
    )


def _count_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count each pattern's occurrences across the corpus, regardless of what follows it."""

    def build_bigrams(words: Column) -> Column:
        previous_words = F.concat(F.array(F.lit(None).cast("string")), words)
        return F.arrays_zip(previous_words.alias("earlier"), words.alias("last"))

    bigrams = docs.select(
        F.inline_outer(let(_extract_context_words(F.col("text")), build_bigrams))
    )
    bigrams = bigrams.toDF("earlier", "last")
    ngrams = bigrams.select(
        F.explode(_context_patterns(F.col("earlier"), F.col("last"))).alias("pattern")
    )
    candidates = BloomFilter.of(patterns, "pattern", patterns.count()).passing(
        ngrams, "pattern"
    )
    counts = candidates.groupBy("pattern").agg(F.count("*").alias("occurrences"))
    return counts.join(patterns, "pattern")


def _propagate_confidence(graph: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the non-seed values that follow trusted patterns, each with its ``confidence``."""
    seeds = (
        graph.filter("is_seed")
        .select("value", F.lit(1.0).alias("confidence"))
        .distinct()
    )
    discovered = seeds.limit(0)
    for _ in range(config.iterations):
        scores = (
            skewed_join(graph, seeds.unionByName(discovered), ["value"])
            .groupBy("pattern")
            .agg(
                F.count("*").alias("support"),
                F.round(F.sum(F.col("share") * F.col("confidence")), 9).alias("score"),
            )
        )
        trusted_patterns = scores.filter(
            (F.col("support") >= config.least_support)
            & (F.col("score") >= config.least_confidence)
        )
        # Noisy-OR: a value is PII unless every trusted pattern preceding it is a false positive.
        confidence = F.round(1 - F.product(1 - F.least("score", F.lit(1.0))), 9)
        trusted_edges = skewed_join(
            graph.filter("not is_seed"), trusted_patterns, ["pattern"]
        )
        discovered = materialize(
            trusted_edges.groupBy("value").agg(confidence.alias("confidence"))
        )
        if discovered.isEmpty():
            break
    return discovered


def _extract_context_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(empty_if_null(text)), F.lit(r"\p{L}+"), 0)


def _context_patterns(previous_word: Column, last_word: Column) -> Column:
    """Return the unigram and bigram ending in ``last_word``; each is null if a word is missing."""
    return F.array(last_word, F.concat(previous_word, F.lit(" "), last_word))
