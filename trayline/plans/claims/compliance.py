"""Over-claim and participation metrics by school, region and period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayline.functions.counts import share, sum_or_zero
from trayline.functions.dates import week_monday
from trayline.operators.sampling import stratified_sample
from trayline.plans.claims.audit import is_over, match_claims, meals_over
from trayline.plans.claims.cleaning import CLAIM_DAY_KEYS

RATIO_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def find_issue_streaks(audited: DataFrame, min_days: int = 2) -> DataFrame:
    """Find each school's streaks of consecutive audited days with an over-claim.

    Days with no audited claims neither break nor extend a streak.
    """
    daily_totals = audited.groupBy(*CLAIM_DAY_KEYS).agg(
        F.count_if(is_over()).alias("issue_count"),
        sum_or_zero(meals_over(), where=is_over()).alias("meals_over"),
    )
    is_clean = F.col("issue_count") == 0
    school_window = Window.partitionBy("school_name").orderBy("sale_date")
    return (
        daily_totals.withColumn(
            "clean_days_before", F.count_if(is_clean).over(school_window)
        )
        .filter(~is_clean)
        .groupBy("school_name", "clean_days_before")
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.sum("issue_count").alias("issue_count"),
            F.sum("meals_over").alias("meals_over"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("clean_days_before")
    )


def build_regional_scorecard(claims: DataFrame, school_days: DataFrame) -> DataFrame:
    """Rank regions each week by the over-claim rate of their audited claims, highest first."""
    valid_claims = claims.dropna(subset=["region", "sale_date"])
    school_totals = (
        match_claims(valid_claims, school_days, "left")
        .groupBy("region", week_monday("sale_date").alias("week_monday"), "school_name")
        .agg(
            F.count("*").alias("claims"),
            F.count(is_over()).alias("audited"),
            F.count_if(is_over()).alias("issues"),
            sum_or_zero(meals_over(), where=is_over()).alias("excess"),
        )
    )
    region_totals = school_totals.groupBy("region", "week_monday").agg(
        F.sum("claims").alias("claim_count"),
        F.sum("audited").alias("audited_count"),
        F.sum("issues").alias("issue_count"),
        F.count_if(F.col("issues") > 0).alias("schools_with_issues"),
        F.sum("excess").alias("meals_over"),
        share(F.sum("issues"), F.sum("audited")).alias("issue_rate"),
    )
    rank = F.rank().over(
        Window.partitionBy("week_monday").orderBy(F.desc("issue_rate"))
    )
    return region_totals.withColumn(
        "week_rank", F.when(F.col("issue_rate").isNotNull(), rank)
    )


def participation(audited: DataFrame) -> DataFrame:
    """Compute meals claimed per student present, by region, day and meal type.

    Each school's attendance is counted once per group.
    """
    group_keys = ["region", "sale_date", "meal_type"]
    school_totals = (
        _filter_comparable_claims(audited)
        .groupBy(*group_keys, "school_name", "attendance")
        .agg(F.sum("total_meal_count").alias("claimed"))
    )
    region_totals = school_totals.groupBy(*group_keys).agg(
        F.count("*").alias("school_count"),
        F.sum("claimed").alias("claimed"),
        F.sum("attendance").alias("attendance"),
    )
    return region_totals.withColumn("participation", share("claimed", "attendance"))


def estimate_ratio_quantiles(audited: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of the ratio of claimed meals to attendance, by region and meal type.

    Each estimate is an observed ratio with a relative rank error within about ``1 / accuracy``.
    The sketches are merged across tasks and stay small regardless of group size.
    """
    ratio = F.col("total_meal_count") / F.col("attendance")
    quantiles = F.percentile_approx(ratio, list(RATIO_QUANTILES.values()), accuracy)
    return (
        _filter_comparable_claims(audited)
        .groupBy("region", "meal_type")
        .agg(F.count("*").alias("claim_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[i] for i, name in enumerate(RATIO_QUANTILES)}
        )
        .drop("quantiles")
    )


def sample_for_review(audited: DataFrame, size: int, seed: int) -> DataFrame:
    """Draw a stratified sample of ``size`` claims per region and status, with sampling weights."""
    columns = ["seq", "region", "status", *CLAIM_DAY_KEYS, "total_meal_count"]
    return stratified_sample(
        audited.select(*columns), ["region", "status"], "seq", size, seed
    )


def _filter_comparable_claims(audited: DataFrame) -> DataFrame:
    return audited.filter(F.col("attendance") > 0).dropna(
        subset=["region", "meal_type"]
    )
