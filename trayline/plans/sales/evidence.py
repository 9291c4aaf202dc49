"""Sales by menu item for managers to review in response to a notice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.operators.joins import flag_matches
from trayline.plans.sales.extract import (
    COUNT_COLUMNS,
    build_counted_lines,
    aggregate_meal_totals,
)
from trayline.plans.sales.tables import SalesTables
from trayline.session import materialize

CAMPUS_DAY_KEYS = ["campus", "sale_date"]


def summarise_flagged_day_sales(issues: DataFrame, tables: SalesTables) -> DataFrame:
    """Aggregate sales by site, meal type and menu item for each campus and day with an issue.

    All sites are included because a meal may have been recorded at the wrong one. ``questioned``
    flags the site and meal type named in an issue. A flagged day without sales gets one
    placeholder row with zero counts.
    """
    # Wrapping the keys in a struct makes the meal type comparison null-safe.
    meal_key = F.struct("site", "meal_type").alias("meal")
    issue_keys = materialize(issues.select(*CAMPUS_DAY_KEYS, meal_key).distinct())
    flagged_days = issue_keys.select(CAMPUS_DAY_KEYS).distinct()

    group_keys = [*CAMPUS_DAY_KEYS, "site", "meal_type", "menu_item"]
    filtered_tables = tables.on_campus_days(flagged_days)
    totals = materialize(
        aggregate_meal_totals(
            build_counted_lines(filtered_tables), filtered_tables, group_keys
        ).select("*", meal_key)
    )
    totals_with_flag = flag_matches(
        totals, issue_keys, [*CAMPUS_DAY_KEYS, "meal"], "questioned"
    )
    days_without_sales = flagged_days.join(
        totals, CAMPUS_DAY_KEYS, "left_anti"
    ).withColumn("questioned", F.lit(True))
    summary = totals_with_flag.unionByName(
        days_without_sales, allowMissingColumns=True
    ).fillna(0, list(COUNT_COLUMNS))
    return summary.select(*group_keys, *COUNT_COLUMNS, "questioned")
