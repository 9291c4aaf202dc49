"""Claim audits and reports over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.claims import compliance, jobs, patterns, second_looks
from trayline.plans.programme import ProgrammeTables
from trayline.sources.tables import resolve_output_dir


def over_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims whose meal count exceeds the school's attendance for that day."""
    return ProgrammeTables(spark, data_dir).issues


def claim_audit_status(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish and return each claim's status: ``over``, ``within``, or why it was not audited.

    Unaudited claims are also written to a separate table.
    """
    tables = ProgrammeTables(spark, data_dir)
    output = resolve_output_dir(spark, data_dir, output)
    return jobs.store_audit_status(tables.claims, tables.school_days, output).read(
        "claim_status"
    )


def summed_over_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find over-claims per school, day and meal type, including those split across rows."""
    tables = ProgrammeTables(spark, data_dir)
    return second_looks.find_aggregate_issues(tables.claims, tables.school_days)


def over_claims_mapped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find over-claims after normalizing school names."""
    tables = ProgrammeTables(spark, data_dir)
    return second_looks.find_issues_by_normalized_name(
        tables.claims, tables.school_days
    )


def over_claims_carried_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit claims with no same-day attendance against values forward-filled up to seven days."""
    tables = ProgrammeTables(spark, data_dir)
    return second_looks.audit_against_earlier_days(tables.claims, tables.school_days)


def reaudit_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify over-claims as resolved, open or new after applying later corrections."""
    tables = ProgrammeTables(spark, data_dir)
    return second_looks.compare_corrected_claims(tables.claims, tables.attendance)


def unclaimed_school_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school days with students present but no claim, where reimbursement may be lost."""
    tables = ProgrammeTables(spark, data_dir)
    return second_looks.find_days_without_claims(tables.claims, tables.school_days)


def over_claim_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive audited days on which a school over-claimed."""
    return compliance.find_issue_streaks(
        ProgrammeTables(spark, data_dir).audited_claims
    )


def region_compliance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions each week by how often their claims exceed attendance."""
    tables = ProgrammeTables(spark, data_dir)
    return compliance.build_regional_scorecard(tables.claims, tables.school_days)


def meal_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the participation rate among students present, by region, day and meal type."""
    return compliance.participation(ProgrammeTables(spark, data_dir).audited_claims)


def approx_claim_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the ratio of claimed meals to attendance."""
    return compliance.estimate_ratio_quantiles(
        ProgrammeTables(spark, data_dir).audited_claims
    )


def claim_review_sample(
    spark: SparkSession, data_dir: str, *, size: int = 25, seed: int = 1
) -> DataFrame:
    """Draw a reproducible sample of audited claims per region and status for manual review."""
    return compliance.sample_for_review(
        ProgrammeTables(spark, data_dir).audited_claims, size, seed
    )


def claim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier claims per school and meal type, such as data entry errors."""
    return patterns.outliers(ProgrammeTables(spark, data_dir).claims)


def meal_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each school's daily meal counts with the 14-day trailing mean and the prior week."""
    return patterns.compute_trends(ProgrammeTables(spark, data_dir).claims)


def repeated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school meals claimed more than once, with the meal total from exact duplicates."""
    return patterns.find_repeated_claims(ProgrammeTables(spark, data_dir).claims)
