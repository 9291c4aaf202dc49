"""Supplementary audits for cases the row-level audit misses: split claims, school name variants,
missing attendance, and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.functions.columns import (
    with_pushdown_barrier,
    first_matching_label,
    holds,
)
from trayline.functions.schools import school_key
from trayline.operators.joins import flag_matches, lookup_join
from trayline.operators.salting import find_hot_keys
from trayline.operators.timelines import forward_fill
from trayline.plans.attendance.consolidation import (
    SCHOOL_DAY_KEYS,
    deduplicate_school_days,
    precedence,
)
from trayline.plans.claims.audit import (
    filter_above_attendance,
    find_hot_school_days,
    is_over,
    with_attendance,
)
from trayline.plans.claims.cleaning import CLAIM_DAY_KEYS, SCHOOL_MEAL_KEYS
from trayline.session import materialize


def find_aggregate_issues(claims: DataFrame, school_days: DataFrame) -> DataFrame:
    """Find claim totals per school, day and meal type that exceed attendance.

    ``hidden`` is true when no individual claim in the group exceeds attendance.
    """
    meal_totals = (
        claims.filter(F.col("total_meal_count").isNotNull())
        .groupBy(*SCHOOL_MEAL_KEYS)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("total_meal_count").alias("claimed"),
            F.max("total_meal_count").alias("largest"),
        )
    )
    issues = filter_above_attendance(
        with_attendance(meal_totals, school_days), "claimed"
    )
    return issues.withColumn("hidden", ~is_over("largest")).drop("largest")


def find_issues_by_normalized_name(
    claims: DataFrame, school_days: DataFrame
) -> DataFrame:
    """Find over-claims by joining on the normalized school name, ``school_key``.

    Attendance records with the same key and date are deduplicated by precedence. ``newly_found``
    flags the issues that exact name matching misses.
    """
    join_keys = ["school_key", "sale_date"]
    normalized_name = with_pushdown_barrier(school_key("school_name"))
    school_days = materialize(
        school_days.select(*SCHOOL_DAY_KEYS, "feed", "seq", "attendance")
    )
    keyed_days = school_days.withColumn(
        "school_key", normalized_name
    ).withColumnRenamed("att_date", "sale_date")
    attendance_lookup = deduplicate_school_days(keyed_days, join_keys).select(
        *join_keys, "attendance"
    )
    keyed_claims = claims.withColumn("school_key", normalized_name)
    matched = lookup_join(
        keyed_claims,
        attendance_lookup,
        join_keys,
        hot_keys=find_hot_keys(keyed_claims, join_keys, "seq"),
    )
    issues = filter_above_attendance(matched).withColumnRenamed(
        "attendance", "keyed_attendance"
    )
    return with_attendance(
        issues, school_days, "left", find_hot_school_days(claims)
    ).select(
        "seq",
        "school_name",
        "school_key",
        "sale_date",
        "meal_type",
        "total_meal_count",
        F.col("keyed_attendance").alias("attendance"),
        "meals_over",
        (~holds(is_over())).alias("newly_found"),
    )


def audit_against_earlier_days(
    claims: DataFrame, school_days: DataFrame, max_days: int = 7
) -> DataFrame:
    """Audit known schools' claims that lack same-day attendance against the latest earlier value.

    Attendance is forward-filled for up to ``max_days``. Unmatched claims are returned with nulls.
    """
    attendance = school_days.select("school_name", "att_date", "attendance").dropna()
    filled_attendance = forward_fill(
        attendance, ["school_name"], "att_date", max_days, "sale_date"
    )
    valid_claims = claims.select("seq", *CLAIM_DAY_KEYS, "total_meal_count").dropna()
    gap_claims = lookup_join(
        valid_claims,
        filled_attendance,
        CLAIM_DAY_KEYS,
        "left",
        find_hot_school_days(claims),
    ).filter(~F.col("att_date").eqNullSafe(F.col("sale_date")))
    known_schools = school_days.select("school_name").distinct()
    return lookup_join(gap_claims, known_schools, ["school_name"]).select(
        *valid_claims.columns, "att_date", "attendance", is_over().alias("is_over")
    )


def compare_corrected_claims(claims: DataFrame, attendance: DataFrame) -> DataFrame:
    """Compare the first and last reported claim and attendance per school, day and meal type.

    ``outcome`` is ``open`` if both versions are over-claims, ``resolved`` if only the first is,
    and ``new`` if only the last is. ``attendance`` must contain all consolidated records.
    """
    claim_versions = claims.groupBy(*SCHOOL_MEAL_KEYS).agg(
        F.min_by("total_meal_count", "seq").alias("first_claimed"),
        F.max_by("total_meal_count", "seq").alias("last_claimed"),
    )
    attendance_versions = attendance.groupBy(
        "school_name", F.col("att_date").alias("sale_date")
    ).agg(
        F.min_by("attendance", precedence()).alias("first_attendance"),
        F.max_by("attendance", "seq").alias("last_attendance"),
    )
    first_is_over = F.col("first_claimed") > F.col("first_attendance")
    last_is_over = F.col("last_claimed") > F.col("last_attendance")
    outcome = first_matching_label(
        {"open": first_is_over & last_is_over, "resolved": first_is_over}, "new"
    )
    return (
        lookup_join(claim_versions, attendance_versions, CLAIM_DAY_KEYS)
        .filter(first_is_over | last_is_over)
        .select(
            *SCHOOL_MEAL_KEYS,
            "first_claimed",
            "first_attendance",
            "last_claimed",
            "last_attendance",
            outcome.alias("outcome"),
        )
    )


def find_days_without_claims(claims: DataFrame, school_days: DataFrame) -> DataFrame:
    """Find school days with students present and no claim.

    If ``ever_claims`` is false, the school name is probably spelt differently in the sales file.
    """
    attended_days = school_days.filter(F.col("attendance") > 0)
    claimed_days = claims.select(
        "school_name", F.col("sale_date").alias("att_date")
    ).distinct()
    unclaimed_days = lookup_join(
        attended_days, claimed_days, ["school_name", "att_date"], "left_anti"
    )
    return flag_matches(unclaimed_days, claims, ["school_name"], "ever_claims").select(
        "school_name", "att_date", "attendance", "ever_claims"
    )
