"""Data quality checks for invalid, conflicting and missing records in the attendance feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayline.functions.columns import with_pushdown_barrier
from trayline.functions.counts import finite_or_null, students_present
from trayline.functions.dates import parse_date
from trayline.operators.joins import lookup_join
from trayline.plans.attendance.consolidation import SCHOOL_DAY_KEYS
from trayline.session import materialize

_SATURDAY = 5


def with_broken_rules(feeds: DataFrame) -> DataFrame:
    """Add ``broken_rules``: the names of the rules that a raw line violates, empty if it is valid.

    A comparison with null does not count as a violation.
    """
    day = F.col("_day")
    absences = finite_or_null("absences")
    name = F.col("school_name")
    membership = F.col("membership")
    rules = {
        "no_name": name.isNull() | (F.trim(name) == ""),
        "bad_date": day.isNull(),
        "weekend": F.weekday(day) >= _SATURDAY,
        "missing_count": membership.isNull() | absences.isNull(),
        "negative_count": (membership < 0) | (absences < 0),
        "absences_above_membership": absences > membership,
        "stored_mismatch": F.col("attendance")
        != students_present(membership, absences),
    }
    rule_results = [
        F.when(condition, rule).otherwise("") for rule, condition in rules.items()
    ]
    violations = F.array_remove(F.array(*rule_results), "")
    parsed_feeds = feeds.withColumn(
        "_day", with_pushdown_barrier(parse_date("att_date"))
    )
    return parsed_feeds.withColumn("broken_rules", violations).drop("_day")


def explode_rule_violations(checked_lines: DataFrame) -> DataFrame:
    """Explode ``broken_rules`` into one row per feed line and violated rule."""
    return checked_lines.select(
        "seq", "feed", F.explode("broken_rules").alias("rule_name")
    )


def find_conflicting_days(attendance: DataFrame) -> DataFrame:
    """Find school days with conflicting attendance values, treating null as a distinct value."""
    feed_stats = attendance.groupBy(*SCHOOL_DAY_KEYS, "feed").agg(
        F.count("*").alias("records"),
        F.count("attendance").alias("figures"),
        F.min_by("attendance", "seq").alias("first"),
        F.min("attendance").alias("lowest"),
        F.max("attendance").alias("highest"),
    )
    daily_stats = feed_stats.groupBy(*SCHOOL_DAY_KEYS).agg(
        F.sum("records").alias("row_count"),
        F.count("*").alias("feed_count"),
        F.min_by("first", "feed").alias("used_attendance"),
        F.min("lowest").alias("min_attendance"),
        F.max("highest").alias("max_attendance"),
        F.sum("figures").alias("figures"),
    )
    is_partly_null = (F.col("figures") > 0) & (F.col("figures") < F.col("row_count"))
    has_conflict = is_partly_null | (F.col("min_attendance") < F.col("max_attendance"))
    return (
        daily_stats.filter(has_conflict)
        .dropna(subset=list(SCHOOL_DAY_KEYS))
        .drop("figures")
    )


def find_reporting_gaps(attendance: DataFrame) -> DataFrame:
    """Find runs of consecutive school days on which a feed omitted one of its regular schools.

    Each feed has its own holidays, so its calendar is inferred: a school day is a date with at
    least half the feed's maximum daily school count. A school is regular if it is reported on at
    least half of these days. Gaps are derived from the reported days, without a full date spine.
    """
    reported_days = materialize(
        attendance.select("feed", *SCHOOL_DAY_KEYS).dropna().distinct()
    )
    calendars = materialize(_infer_feed_calendars(reported_days))
    school_window = Window.partitionBy("feed", "school_name")
    day_no = F.col("day_no")
    numbered_days = lookup_join(
        reported_days, calendars, ["feed", "att_date"]
    ).withColumns(
        {
            "reported_days": F.count("*").over(school_window),
            "last_reported_no": F.max(day_no).over(school_window),
            "missed_before": day_no
            - F.lag(day_no, 1, 0).over(school_window.orderBy(day_no))
            - 1,
            "missed_from": F.lag("day_after").over(school_window.orderBy(day_no)),
        }
    )
    missed_after = F.when(
        day_no == F.col("last_reported_no"), F.col("term_days") - day_no
    )
    gaps = F.array(
        _gap_struct(
            F.coalesce("missed_from", "term_start"),
            F.col("day_before"),
            F.col("missed_before"),
        ),
        _gap_struct(F.col("day_after"), F.col("term_end"), missed_after),
    )
    return (
        numbered_days.filter(2 * F.col("reported_days") >= F.col("term_days"))
        .select("feed", "school_name", F.inline(gaps))
        .filter(F.col("day_count") > 0)
    )


def _infer_feed_calendars(reported_days: DataFrame) -> DataFrame:
    """Number each feed's school days, adding the adjacent days and the term's bounds and length."""
    feed_window = Window.partitionBy("feed")
    date_window = feed_window.orderBy("att_date")
    daily_counts = reported_days.groupBy("feed", "att_date").count()
    return (
        daily_counts.withColumn("fullest", F.max("count").over(feed_window))
        .filter(2 * F.col("count") >= F.col("fullest"))
        .select(
            "feed",
            "att_date",
            F.row_number().over(date_window).alias("day_no"),
            F.lag("att_date").over(date_window).alias("day_before"),
            F.lead("att_date").over(date_window).alias("day_after"),
            F.min("att_date").over(feed_window).alias("term_start"),
            F.max("att_date").over(feed_window).alias("term_end"),
            F.count("*").over(feed_window).alias("term_days"),
        )
    )


def _gap_struct(first_date: Column, last_date: Column, day_count: Column) -> Column:
    return F.struct(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        day_count.cast("bigint").alias("day_count"),
    )
