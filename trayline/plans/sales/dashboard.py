"""Star schema for the meal dashboard.

All facts are additive, so a dashboard can sum them over any selection before computing ratios.
In this module, ``lines`` is the output of ``build_counted_lines`` for the sales ``tables``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.functions.counts import share, sum_or_zero
from trayline.functions.dates import month_start, week_monday
from trayline.functions.schools import school_name
from trayline.operators.joins import force_shuffle_join
from trayline.plans.claims.audit import meals_over
from trayline.plans.sales.extract import aggregate_meal_totals, summed_counts
from trayline.plans.sales.reports import compute_daily_counts
from trayline.plans.sales.tables import SalesTables


def meal_facts(
    lines: DataFrame, tables: SalesTables, school_days: DataFrame
) -> DataFrame:
    """Aggregate meals by site, day and meal type, adding attendance where available.

    ``participation`` is meals per student present; ``meals_over`` is meals in excess of attendance.
    """
    daily_counts = compute_daily_counts(tables, lines)
    # Each school day has at most a few rows, so the attendance join needs no skew handling. Build
    # the school name column after the join to avoid shuffling campus and site twice.
    join_condition = [
        school_name() == F.col("school_name"),
        F.col("sale_date") == F.col("att_date"),
    ]
    with_attendance = daily_counts.join(
        force_shuffle_join(school_days), join_condition, "left"
    ).select(school_name().alias("school_name"), *daily_counts.columns, "attendance")
    excess_meals = F.when(
        F.col("attendance").isNotNull(), F.greatest(meals_over(), F.lit(0))
    )
    return with_attendance.withColumns(
        {
            "participation": share("total_meal_count", "attendance"),
            "meals_over": excess_meals,
        }
    )


def regional_weeks(facts: DataFrame) -> DataFrame:
    """Roll up facts by region, week and meal type. Participation uses only days with attendance."""
    has_attendance = F.col("attendance") > 0
    weekly_totals = facts.groupBy(
        "state", "region", week_monday("sale_date").alias("week_monday"), "meal_type"
    ).agg(
        *summed_counts(),
        sum_or_zero("total_meal_count", where=has_attendance).alias(
            "meals_with_attendance"
        ),
        sum_or_zero("attendance", where=has_attendance).alias("attendance"),
        F.count_if(F.col("meals_over") > 0).alias("services_over"),
        sum_or_zero("meals_over").alias("meals_over"),
    )
    return weekly_totals.withColumn(
        "participation", share("meals_with_attendance", "attendance")
    )


def menu_months(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Aggregate meals by region, month, meal type and menu item."""
    lines = lines.withColumn("month_start", month_start("sale_date"))
    return aggregate_meal_totals(
        lines, tables, ["state", "region", "month_start", "meal_type", "menu_item"]
    )


def build_school_dimension(facts: DataFrame) -> DataFrame:
    """Return sites that served meals, with their hierarchy and first and last serving dates."""
    return facts.groupBy("school_name", "campus", "site", "region", "state").agg(
        F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date")
    )


def build_date_dimension(facts: DataFrame) -> DataFrame:
    """Return distinct serving dates with their weekday, week and month."""
    dates = facts.select("sale_date").distinct()
    return dates.withColumns(
        {
            "weekday": F.dayname("sale_date"),
            "week_monday": week_monday("sale_date"),
            "month_start": month_start("sale_date"),
        }
    )
