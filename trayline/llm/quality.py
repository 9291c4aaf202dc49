"""Quality filtering with adaptive thresholds, using only DataFrame operations.

Two base rules reject documents that are too short or too repetitive. For other signals, the normal
range depends on language and source: German has long words, and a programming forum has many
symbols. Each signal therefore gets a quantile sketch per language and source. Thresholds are set
well outside each group's quartiles and joined back to the documents, so they reject nothing in a
group without outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.columns import with_pushdown_barrier
from trayline.llm import sketches
from trayline.llm.bloom import bloom_left_join
from trayline.llm.corpus import pack_rows, content_key, skewed_join, unpack_rows
from trayline.llm.text import (
    WORD_PATTERN,
    array_sum,
    indices,
    let,
    empty_if_null,
    words,
)
from trayline.operators.joins import lookup_join
from trayline.session import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualitySignal:
    """A quality signal, computed as the ratio of two count columns.

    ``margin`` is the minimum distance between a quartile and its threshold. Without it, a group in
    which most documents have no symbols would allow none. ``padding`` is added to the denominator
    for smoothing, since one duplicate line in three is weaker evidence than ten in thirty.
    """

    name: str
    part: str
    whole: str
    margin: float
    padding: int = 0
    two_sided: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", margin=2.5, two_sided=True),
    QualitySignal("symbols", "n_symbols", "word_chars", margin=0.04, padding=100),
    QualitySignal(
        "non_letters", "n_non_letters", "word_chars", margin=0.2, padding=100
    ),
    QualitySignal("capitals", "n_capitals", "word_chars", margin=0.25, padding=100),
    QualitySignal("stutter", "n_stutters", "n_words", margin=0.2, padding=20),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", margin=0.3, padding=10),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for outlier detection.

    Each threshold lies ``spreads`` interquartile ranges beyond a quartile, or the signal's margin
    if that is larger. Groups smaller than ``least_documents`` fall back to language-level and then
    corpus-level thresholds. If the corpus is also too small, only the base rules apply.
    """

    signals: Sequence[QualitySignal] = SIGNALS
    spreads: float = 3.0
    least_documents: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``compute_quality_metrics`` counts, ``outliers`` and ``kept`` per row.

    ``outliers`` lists the signals outside their thresholds. A document is ``kept`` if it has no
    outliers and passes the base rules, which null or empty text always fails. A null ``lang`` or
    ``source`` is a regular grouping value. Duplicate rows are each counted and get the same result.
    Text is not truncated, other columns are ignored, and empty input gives empty output.
    """
    return _apply_quality_rules(docs, rules).drop("key")


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving the input schema."""
    rejected = (
        _apply_quality_rules(docs, rules)
        .filter("not kept")
        .select("key", "kept")
        .distinct()
    )
    joined = bloom_left_join(pack_rows(docs, key=_document_key()), rejected, "key")
    return unpack_rows(joined.filter(F.isnull("kept")))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute text statistics per document, along with ``doc_id``, ``group`` and ``base_failed``.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by an n-gram of length ``REPEAT_WINDOW`` that occurs more than once in the text, and
    ``n_stutters`` counts words equal to the preceding word.
    """
    tokenized = docs.select(
        "doc_id",
        _document_key().alias("key"),
        F.struct("lang", "source").alias("group"),
        empty_if_null("text").alias("text"),
        F.filter(
            F.split(empty_if_null("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
        with_pushdown_barrier(words("text")).alias("words"),
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_stutters": F.size(
            F.filter("words", lambda word, i: word == F.get("words", i - 1))
        ),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    metrics = tokenized.select(
        "doc_id",
        "key",
        "group",
        *(expr.cast("bigint").alias(name) for name, expr in count_exprs.items())
    )
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn("base_failed", too_short | too_repetitive)


def sketch_signals(
    metrics: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``signal`` from documents that pass the base rules.

    Sketches from multiple batches can be stored, unioned and passed to ``compute_thresholds``.
    """
    values = metrics.filter("not base_failed").select(
        "group", F.inline(_signal_values(signals))
    )
    return sketches.build_sketches(values, ["group", "signal"], "value")


def compute_thresholds(
    group_sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``limits`` per ``group``: a map from signal to ``low`` and ``high`` thresholds."""
    lang = F.col("group.lang")
    source = F.col("group.source")
    wildcard = F.lit(None)
    rollup_levels = enumerate([(lang, source), (lang, wildcard), (wildcard, wildcard)])
    scopes = F.array(
        *(
            F.struct(
                F.lit(level).alias("width"),
                scope_lang.alias("lang"),
                scope_source.alias("source"),
            )
            for level, (scope_lang, scope_source) in rollup_levels
        )
    )
    keys = ["scope", "signal"]
    merged = sketches.merge(group_sketches.withColumn("scope", F.explode(scopes)), keys)
    quartiles = sketches.quantiles(merged, keys, lower=0.25, upper=0.75)

    signal = F.col("signal")
    margin = F.coalesce(
        *(F.when(signal == spec.name, spec.margin) for spec in rules.signals)
    )
    distance = F.greatest(rules.spreads * (F.col("upper") - F.col("lower")), margin)
    two_sided = signal.isin([spec.name for spec in rules.signals if spec.two_sided])
    thresholds = F.struct(
        F.when(two_sided, F.col("lower") - distance).otherwise(0.0).alias("low"),
        (F.col("upper") + distance).alias("high"),
    )
    scope_thresholds = (
        quartiles.filter(F.col("count") >= rules.least_documents)
        .groupBy("scope")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(signal, thresholds))).alias(
                "limits"
            )
        )
    )
    group_scopes = (
        group_sketches.select("group").distinct().withColumn("scope", F.explode(scopes))
    )
    candidates = lookup_join(group_scopes, scope_thresholds, ["scope"])
    return candidates.groupBy("group").agg(
        F.min_by("limits", "scope.width").alias("limits")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = materialize(compute_quality_metrics(docs))
    thresholds = materialize(
        compute_thresholds(sketch_signals(metrics, rules.signals), rules)
    )

    def is_outlier(measurement: Column) -> Column:
        bounds = F.try_element_at("limits", measurement["signal"])
        return ~measurement["value"].between(bounds["low"], bounds["high"])

    return (
        skewed_join(metrics, thresholds, ["group"], "left")
        .withColumn(
            "outliers", F.filter(_signal_values(rules.signals), is_outlier)["signal"]
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .drop("group", "limits")
    )


def _document_key() -> Column:
    return content_key("text", "lang", "source")


def _signal_values(signals: Sequence[QualitySignal]) -> Column:
    def compute_signal(signal: QualitySignal) -> Column:
        value = F.try_divide(signal.part, F.col(signal.whole) + signal.padding)
        return F.struct(F.lit(signal.name).alias("signal"), value.alias("value"))

    return F.array(*map(compute_signal, signals))


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. The sort is skipped if all their hashes are distinct.
    """
    starts = indices(F.size(text_words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(text_words, start + 1, REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_text, next_text = (
                F.get(sorted_ngrams, i + offset)["text"] for offset in (-1, 1)
            )
            return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.get(duplicate_starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return array_sum(F.transform(duplicate_starts, non_overlapping_length))

    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(starts)
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )
