"""Regex-based span detection and redaction, using only column expressions.

A *span* is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based and measured in code
points, and ``end`` is exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from trayline.llm.text import indices, let, array_scan

# A control character delimits matches. Existing occurrences are first replaced with a placeholder.
_FENCE, _STAND_IN = "\x01", "\x02"

# Seeking to a UTF-8 offset takes linear time, so text is first split into pages of this length.
_PAGE_SIZE = 256


@dataclass(frozen=True)
class SpanRule:
    """A rule that emits a span for each leftmost match of ``pattern`` that passes ``accepts``.

    A rejected match still consumes its text.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)

    def spans(self, text: Column) -> Column:
        """Return the array of spans that this rule matches in ``text``."""
        matches = F.filter(
            find_matches(text, self.pattern), lambda match: self.accepts(match["value"])
        )
        return F.transform(
            matches, lambda match: span(self.kind, match["start"], match["end"])
        )

    def describes(self, value: Column) -> Column:
        """Check whether ``value`` fully matches the pattern and passes ``accepts``."""
        return F.when(
            value.rlike(rf"\A(?:{self.pattern})\z"), self.accepts(value)
        ).otherwise(False)


def span(kind: str, start: Column, end: Column) -> Column:
    """Build a span struct."""
    return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a pattern, which must not match an empty string.

    Each match has ``start``, ``end``, ``value`` and ``before``, the text since the previous match.
    Null text yields an empty array.
    """

    def build_matches(parts: Column, offsets: Column) -> Column:
        return F.transform(
            indices(F.shiftright(F.size(parts), 1)),
            lambda i: F.struct(
                offsets[2 * i + 1].alias("start"),
                offsets[2 * i + 2].alias("end"),
                parts[2 * i + 1].alias("value"),
                parts[2 * i].alias("before"),
            ),
        )

    def locate_matches(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part: F.length(part))
        return let(
            array_scan(lengths, add), lambda offsets: build_matches(parts, offsets)
        )

    sanitized = F.replace(text, F.lit(_FENCE), F.lit(_STAND_IN))
    delimited = F.regexp_replace(sanitized, pattern, f"{_FENCE}$0{_FENCE}")
    return F.when(
        text.rlike(pattern), let(F.split(delimited, _FENCE), locate_matches)
    ).otherwise(F.array())


def find_rule_spans(text: Column, rules: Sequence[SpanRule]) -> Column:
    """Find the spans of all rules, sorted by start. Spans from different rules may overlap."""
    return sort_spans(F.concat(*(rule.spans(text) for rule in rules)))


def add_uncovered_spans(spans: Column, candidates: Column) -> Column:
    """Return ``spans`` plus the ``candidates`` not contained in any of them, sorted by start."""

    def tag_spans(span_array: Column, is_known: bool) -> Column:
        return F.transform(
            span_array, lambda s: s.withField("is_known", F.lit(is_known))
        )

    def drop_covered(sorted_spans: Column) -> Column:
        known_ends = F.transform(
            sorted_spans, lambda s: F.when(s.is_known, s.end).otherwise(0)
        )
        return let(
            array_scan(known_ends, F.greatest),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: s.is_known | (s.end > max_ends[i])
            ),
        )

    combined = F.concat(
        tag_spans(spans, True), tag_spans(F.coalesce(candidates, F.array()), False)
    )
    return F.transform(
        let(sort_spans(combined), drop_covered), lambda s: s.dropFields("is_known")
    )


def redact_spans(text: Column, *span_arrays: Column) -> Column:
    """Replace each span in ``text`` with its kind in brackets, such as ``[email]``.

    Accepts span arrays from multiple scans of the same text. Overlapping spans are merged and take
    the kind of the earliest one. Null text stays null, and a null array is treated as empty.
    """

    def replace_spans(spans: Column, max_ends: Column, pages: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_page, last_page = (
                (offset / _PAGE_SIZE).cast("int") for offset in (start, end)
            )
            page_text = F.concat_ws(
                "", F.slice(pages, first_page + 1, last_page - first_page + 1)
            )
            return F.substr(page_text, start % _PAGE_SIZE + 1, end - start)

        def render_segment(s: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[i], s.start), F.lit("["), s.kind, F.lit("]")
            )
            return F.when(s.start >= max_ends[i], segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, render_segment), suffix)

    def redact(spans: Column) -> Column:
        ends = array_scan(spans["end"], F.greatest)
        paged = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)
        result = let(
            ends,
            lambda max_ends: let(
                paged, lambda pages: replace_spans(spans, max_ends, pages)
            ),
        )
        return F.when(text.isNotNull() & (F.size(spans) > 0), result).otherwise(text)

    return let(
        sort_spans(F.concat(*(F.coalesce(spans, F.array()) for spans in span_arrays))),
        redact,
    )


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, preserving input order for ties."""
    keyed = F.transform(spans, lambda s, i: F.struct(s.start, i, s.alias("span")))
    return F.sort_array(keyed)["span"]


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )
