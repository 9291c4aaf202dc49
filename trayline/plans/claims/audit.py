"""The audit rule: a claim's meal count must not exceed the school's attendance for that day.

In this module, ``claims`` holds cleaned claims and ``school_days`` has one attendance record per
school and day. Joins use exact school names, and null names or dates never match.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.columns import first_matching_label
from trayline.operators.joins import flag_matches, lookup_join
from trayline.operators.salting import find_hot_keys, find_hot_keys_per_key_set
from trayline.plans.claims.cleaning import CLAIM_COLUMNS, CLAIM_DAY_KEYS

OVER, WITHIN = "over", "within"


def is_over(count_column: str = "total_meal_count") -> Column:
    """Return whether ``count_column`` exceeds attendance, or null if either is null."""
    return F.col(count_column) > F.col("attendance")


def meals_over(count_column: str = "total_meal_count") -> Column:
    """Return ``count_column`` minus attendance."""
    return F.col(count_column) - F.col("attendance")


def find_hot_school_days(claims: DataFrame) -> list[int]:
    """Find the skewed school-day join keys that need salting."""
    return find_hot_keys(claims, CLAIM_DAY_KEYS, "seq")


def with_attendance(
    df: DataFrame,
    school_days: DataFrame,
    how: str = "inner",
    hot_keys: Collection[int] = (),
) -> DataFrame:
    """Add ``attendance`` by joining on ``school_name`` and ``sale_date``."""
    joined = lookup_join(
        df,
        _attendance_lookup(school_days),
        CLAIM_DAY_KEYS,
        how,
        hot_keys,
        carry_hash=False,
    )
    return joined.select(*df.columns, "attendance")


def filter_above_attendance(
    matched: DataFrame, count_column: str = "total_meal_count"
) -> DataFrame:
    """Keep rows where ``count_column`` exceeds ``attendance``, and add ``meals_over``."""
    return matched.filter(is_over(count_column)).withColumn(
        "meals_over", meals_over(count_column)
    )


def match_claims(
    claims: DataFrame, school_days: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join claims to their school day's ``attendance``, salting hot keys."""
    return with_attendance(claims, school_days, how, find_hot_school_days(claims))


def find_issues(claims: DataFrame, school_days: DataFrame) -> DataFrame:
    """Return the claims that individually exceed attendance, with ``meals_over``."""
    return filter_above_attendance(match_claims(claims, school_days))


def audited_claims(claims: DataFrame, school_days: DataFrame) -> DataFrame:
    """Return auditable claims with ``attendance`` and a ``status`` of ``over`` or ``within``."""
    auditable = match_claims(claims, school_days).dropna(
        subset=["total_meal_count", "attendance"]
    )
    return auditable.withColumn(
        "status", first_matching_label({OVER: is_over()}, WITHIN)
    )


def with_audit_status(claims: DataFrame, school_days: DataFrame) -> DataFrame:
    """Add each claim's ``status``: ``over``, ``within``, or the first reason it was not audited."""
    attendance_lookup = _attendance_lookup(school_days).withColumn(
        "day_reported", F.lit(True)
    )
    hot_days, hot_schools = find_hot_keys_per_key_set(
        claims, [CLAIM_DAY_KEYS, ["school_name"]], "seq"
    )
    matched = lookup_join(claims, attendance_lookup, CLAIM_DAY_KEYS, "left", hot_days)
    status_conditions = {
        "no_name": F.col("school_name").isNull(),
        "no_date": F.col("sale_date").isNull(),
        "unknown_school": ~F.col("school_reported"),
        "no_day": F.col("day_reported").isNull(),
        "no_attendance": F.col("attendance").isNull(),
        "no_count": F.col("total_meal_count").isNull(),
        OVER: is_over(),
    }
    flagged = flag_matches(
        matched, school_days, ["school_name"], "school_reported", hot_schools
    )
    status = first_matching_label(status_conditions, WITHIN).alias("status")
    return flagged.select(*CLAIM_COLUMNS, "attendance", status)


def _attendance_lookup(school_days: DataFrame) -> DataFrame:
    return school_days.select(
        "school_name", F.col("att_date").alias("sale_date"), "attendance"
    )
