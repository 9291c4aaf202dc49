"""Consolidation of the attendance feeds and calculation of attendance counts."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.columns import with_pushdown_barrier, holds
from trayline.functions.counts import (
    finite_or_null,
    students_present,
    sum_or_zero,
    whole_absences,
)
from trayline.functions.dates import format_iso_date, parse_date
from trayline.functions.text import null_if_empty, replace_suffix
from trayline.operators.joins import lookup_join
from trayline.operators.keyed import first_per_key
from trayline.operators.salting import find_hot_keys
from trayline.sources.tables import require_columns

SCHOOL_DAY_KEYS = ("school_name", "att_date")


@dataclass(frozen=True)
class MergeRule:
    """A rule that merges schools in one feed by replacing suffix ``old_ending`` with ``new_ending``.

    The default covers feed 3, which reports middle schools separately although they eat and claim
    meals as part of the college preparatory school on the same campus.
    """

    feed: int = 3
    old_ending: str = " Middle School"
    new_ending: str = " College Preparatory"

    def school_name(self) -> Column:
        """Return a feed line's school name with the rule applied."""
        renamed = replace_suffix("school_name", self.old_ending, self.new_ending)
        return F.when(F.col("feed") == self.feed, renamed).otherwise(
            F.col("school_name")
        )

    def applies(self) -> Column:
        """Return whether a feed line belongs to either school of a merged pair. Never null."""
        name = F.col("school_name")
        matches_suffix = name.endswith(self.old_ending) | name.endswith(self.new_ending)
        return (F.col("feed") == self.feed) & holds(matches_suffix)

    def may_apply(self) -> Column:
        """Return a pre-filter that keeps all merged lines and can be pushed down to skip files."""
        return F.col("feed") == self.feed

    def mark(self, lines: DataFrame) -> DataFrame:
        """Add each line's ``merged_name``, which is null if its school is not merged."""
        return lines.withColumn(
            "merged_name", F.when(self.applies(), self.school_name())
        )


@dataclass(frozen=True)
class MergeList:
    """An explicit list of schools to merge: ``entries`` maps each ``feed`` and exact
    ``school_name`` to a ``merged_name``.

    Duplicate and incomplete entries are ignored. Conflicting names for one school raise an error.
    """

    entries: DataFrame

    def may_apply(self) -> Column:
        """Return an always-true pre-filter, since the list may reference any feed."""
        return F.lit(True)

    def mark(self, lines: DataFrame) -> DataFrame:
        """Add each line's ``merged_name``, which is null if its school is not merged."""
        keys = ["feed", "school_name"]
        min_name = F.min("merged_name")
        conflict_error = F.raise_error(
            F.concat(F.lit("Two merged names are listed for "), "school_name")
        )
        unique_name = F.when(min_name == F.max("merged_name"), min_name).otherwise(
            conflict_error
        )
        complete_entries = self.entries.dropna(subset=[*keys, "merged_name"])
        name_lookup = complete_entries.groupBy(keys).agg(
            unique_name.alias("merged_name")
        )
        return lookup_join(
            lines, name_lookup, keys, "left", find_hot_keys(lines, keys, "seq")
        )


MergeSpec = MergeRule | MergeList


def clean_feed_lines(feeds: DataFrame) -> DataFrame:
    """Parse each feed line's date, and convert empty names and non-finite absences to null.

    The source's attendance value is dropped: it is often wrong and is always recomputed.
    """
    require_columns(feeds.columns, ("membership", "absences"), "The attendance feed")
    return feeds.select(
        "seq",
        "feed",
        null_if_empty("school_name").alias("school_name"),
        with_pushdown_barrier(parse_date("att_date")).alias("att_date"),
        "membership",
        finite_or_null("absences").alias("absences"),
    )


def sum_merged_schools(marked_lines: DataFrame) -> DataFrame:
    """Aggregate by feed, merged school and date, keeping the lowest ``seq`` and summing counts."""
    return (
        marked_lines.filter(
            F.col("merged_name").isNotNull() & F.col("att_date").isNotNull()
        )
        .groupBy("feed", F.col("merged_name").alias("school_name"), "att_date")
        .agg(
            F.min("seq").alias("seq"),
            sum_or_zero("membership").alias("membership"),
            sum_or_zero("absences").alias("absences"),
            F.count("*").alias("line_count"),
        )
    )


def with_computed_attendance(lines: DataFrame) -> DataFrame:
    """Convert ``absences`` to a whole number, and add ``attendance`` as membership minus that."""
    return lines.withColumns(
        {
            "absences": whole_absences("absences"),
            "attendance": students_present("membership", "absences"),
        }
    )


def merge_schools(feeds: DataFrame, merge_spec: MergeSpec) -> DataFrame:
    """Convert raw feed lines to attendance records, each with its source ``line_count``.

    Unmerged schools keep one row per line. Absences are converted to whole numbers after the merge:
    1.25 and 1.25 sum to 2.5, which becomes 2.
    """
    marked_lines = merge_spec.mark(clean_feed_lines(feeds))
    columns = ("seq", "feed", *SCHOOL_DAY_KEYS, "membership", "absences")
    unmerged = marked_lines.filter(F.isnull("merged_name")).select(
        *columns, F.lit(1).alias("line_count")
    )
    merged = sum_merged_schools(marked_lines.filter(merge_spec.may_apply()))
    records = with_computed_attendance(unmerged.unionByName(merged))
    return records.select(*columns, "attendance", "line_count")


def consolidate_feeds(
    feeds: DataFrame, merge_spec: MergeSpec = MergeRule()
) -> DataFrame:
    """Return the attendance records from ``merge_schools`` in the schema that the audit stores."""
    return merge_schools(feeds, merge_spec).drop("line_count")


def build_campus_merge_list(campuses: DataFrame, feeds: Sequence[int]) -> MergeList:
    """Build a list that merges the middle school of each ``campus`` as the default rule would."""
    rule = MergeRule()
    names = [
        F.concat("campus", F.lit(suffix))
        for suffix in (rule.old_ending, rule.new_ending)
    ]
    entries = campuses.select(
        F.explode(F.array(*names)).alias("school_name"), names[1].alias("merged_name")
    )
    return MergeList(entries.withColumn("feed", F.explode(F.lit(list(feeds)))))


def precedence() -> Column:
    """Return the sort key for records of one school day: lowest feed, then lowest ``seq``.

    The key is a single wide decimal rather than a struct so that Spark can use hash aggregation.
    """
    return F.col("feed") * F.lit(Decimal(2**64)) + F.col("seq")


def deduplicate_school_days(
    attendance: DataFrame, keys: Sequence[str] = SCHOOL_DAY_KEYS
) -> DataFrame:
    """Keep the first record by precedence for each school and day, even if its counts are null.

    Records with a null name or date are dropped.
    """
    ranked = attendance.dropna(subset=list(keys)).withColumn("precedence", precedence())
    return first_per_key(ranked, keys, "precedence").drop("precedence")


def build_school_day_records(
    lines: DataFrame, rule: MergeRule = MergeRule()
) -> DataFrame:
    """Consolidate cleaned lines and keep the first record by precedence for each school and day.

    Equivalent to ``consolidate_feeds`` followed by ``deduplicate_school_days``, but with one scan
    and one shuffle instead of two: each day's first unmerged line and the sum of its merged lines
    are computed in the same aggregation and compared.
    """
    is_merged = F.col("is_merged")
    marked_lines = lines.dropna(subset=list(SCHOOL_DAY_KEYS)).withColumns(
        {
            "school_name": rule.school_name(),
            "is_merged": rule.applies(),
            "rank": F.when(~rule.applies(), precedence()),
        }
    )
    merged_aggs = {
        "feed": F.max(F.when(is_merged, F.col("feed"))),
        "seq": F.min(F.when(is_merged, F.col("seq"))),
        "membership": sum_or_zero("membership", where=is_merged),
        "absences": sum_or_zero("absences", where=is_merged),
    }
    # In the rule's feed, a school's lines are all merged or all unmerged, so comparing feeds suffices.
    merged_has_precedence = merged_aggs["feed"] == F.min("feed")
    # Aggregate each field separately so that unused columns are pruned before the shuffle.
    agg_exprs = (
        F.when(merged_has_precedence, value)
        .otherwise(F.min_by(field, "rank"))
        .alias(field)
        for field, value in merged_aggs.items()
    )
    return with_computed_attendance(
        marked_lines.groupBy(*SCHOOL_DAY_KEYS).agg(*agg_exprs)
    )


def with_iso_dates(
    df: DataFrame, date_column: str, extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Normalize the strings in ``date_column`` to ISO dates, or null if they cannot be parsed."""
    return df.withColumn(
        date_column, format_iso_date(parse_date(date_column, extra_formats))
    )
