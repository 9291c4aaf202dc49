"""Aggregations of the meal extract for reimbursement, auditing and menu planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayline.functions.columns import first_matching_label
from trayline.functions.counts import share, sum_or_zero
from trayline.functions.dates import month_start
from trayline.functions.schools import school_name
from trayline.operators.joins import estimate_join_partitions, union_all
from trayline.operators.salting import find_hot_keys, salted_sums
from trayline.plans.claims.audit import filter_above_attendance, with_attendance
from trayline.plans.claims.cleaning import SCHOOL_MEAL_KEYS
from trayline.plans.sales.extract import (
    BULK,
    COUNT_COLUMNS,
    PERSON,
    bulk_lines,
    build_counted_lines,
    aggregate_meal_totals,
    person_lines,
    summed_counts,
)
from trayline.plans.sales.tables import SalesTables
from trayline.sources.tables import create_literal_df

DAILY_KEYS = ("campus", "site", "region", "state", "sale_date", "meal_type")
HIERARCHY = ("state", "region", "campus", "site")


def compute_daily_counts(
    tables: SalesTables, lines_df: DataFrame | None = None
) -> DataFrame:
    """Count meals per site, day and meal type, split by price category and by entry method.

    Pass ``lines_df`` to reuse a precomputed result of ``build_counted_lines(tables)``.
    """
    counts_by_method = {
        name: F.when(F.col("entry_method") == method, F.col("total_meal_count"))
        for name, method in (("bulk_count", BULK), ("person_count", PERSON))
    }
    lines_df = build_counted_lines(tables) if lines_df is None else lines_df
    return aggregate_meal_totals(
        lines_df.withColumns(counts_by_method),
        tables,
        DAILY_KEYS,
        [*COUNT_COLUMNS, *counts_by_method],
    )


def aggregate_school_meals(tables: SalesTables) -> DataFrame:
    """Aggregate meal counts to the claim grain: school name, day and meal type."""
    meals_df = aggregate_meal_totals(
        build_counted_lines(tables),
        tables,
        ["campus", "site", "sale_date", "meal_type"],
    )
    school_meals_df = meals_df.withColumn("school_name", school_name()).dropna(
        subset=["school_name"]
    )
    return school_meals_df.select(*SCHOOL_MEAL_KEYS, *COUNT_COLUMNS)


def find_served_above_attendance(
    tables: SalesTables, school_days: DataFrame
) -> DataFrame:
    """Return school meals whose point-of-sale count exceeds attendance."""
    return filter_above_attendance(
        with_attendance(_served_meal_counts(tables), school_days), "served"
    )


def compute_monthly_claim(tables: SalesTables, school_days: DataFrame) -> DataFrame:
    """Sum meals per school, month and meal type, capping each day's allowed count at attendance.

    Negative attendance is treated as 0. Days with no attendance data are not capped and are
    counted in ``unchecked_days``.
    """
    meal_count = F.col("total_meal_count")
    attendance = F.col("attendance")
    excess = meal_count - F.when(attendance < 0, 0).otherwise(attendance)
    return (
        with_attendance(aggregate_school_meals(tables), school_days, "left")
        .groupBy(
            "school_name", month_start("sale_date").alias("month_start"), "meal_type"
        )
        .agg(
            F.count("*").alias("serving_days"),
            F.count_if(attendance.isNull()).alias("unchecked_days"),
            *summed_counts(),
            sum_or_zero(excess, where=excess > 0).alias("disallowed_count"),
        )
        .withColumn("allowed_count", meal_count - F.col("disallowed_count"))
    )


def reconcile_claims(claims_df: DataFrame, tables: SalesTables) -> DataFrame:
    """Return school meals whose claimed and served counts differ or exist in only one source."""
    claimed = F.col("claimed")
    served = F.col("served")
    claimed_df = claims_df.select(
        *SCHOOL_MEAL_KEYS, F.zeroifnull("total_meal_count").alias("claimed")
    )
    unmatched_conditions = {
        "claim_only": served.isNull(),
        "sales_only": claimed.isNull(),
    }
    combined_df = union_all([claimed_df, _served_meal_counts(tables)]).dropna(
        subset=list(SCHOOL_MEAL_KEYS)
    )
    sum_exprs = [F.sum(claimed).alias("claimed"), F.sum(served).alias("served")]
    num_partitions = estimate_join_partitions(
        claims_df, tables.bulk_summary_sales, tables.person_sales_detail
    )
    hot_keys = (
        find_hot_keys(claims_df, SCHOOL_MEAL_KEYS, "seq") if num_partitions else ()
    )
    return (
        salted_sums(combined_df, SCHOOL_MEAL_KEYS, sum_exprs, num_partitions, hot_keys)
        .filter(~claimed.eqNullSafe(served))
        .withColumn("difference", F.zeroifnull(claimed) - F.zeroifnull(served))
        .withColumn("finding", first_matching_label(unmatched_conditions, "differs"))
    )


def rollup(tables: SalesTables) -> DataFrame:
    """Roll up sale and meal counts by ``depth``: 4 site, 3 campus, 2 region, 1 state, 0 overall.

    Each sale belongs to exactly one site, so distinct sales are counted once and then summed.
    """
    measures = ["sale_count", *COUNT_COLUMNS]
    sale_totals_df = union_all(
        lines_df.groupBy("sale_id", "school_id", "site").agg(*summed_counts())
        for lines_df in (bulk_lines(tables), person_lines(tables))
    )
    site_totals_df = aggregate_meal_totals(
        sale_totals_df.withColumn("sale_count", F.lit(1)), tables, HIERARCHY, measures
    )
    # A rollup of empty input returns no rows, so add a placeholder to guarantee a grand total.
    placeholder_df = create_literal_df(
        site_totals_df.sparkSession, [(0,)], "sale_count bigint"
    )
    depth = (len(HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth")
    return (
        union_all([site_totals_df, placeholder_df])
        .rollup(*HIERARCHY)
        .agg(depth, *(sum_or_zero(name).alias(name) for name in measures))
        .filter((F.col("depth") == 0) | (F.col("sale_count") > 0))
        .select("depth", *HIERARCHY, *measures)
    )


def get_top_menu_items(tables: SalesTables, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` menu items per region and meal type, with their share of its meals."""
    keys = ["region", "meal_type", "menu_item"]
    item_totals_df = (
        aggregate_meal_totals(
            build_counted_lines(tables), tables, keys, ["total_meal_count"]
        )
        .withColumnRenamed("total_meal_count", "meals")
        .dropna(subset=keys)
        .filter(F.col("meals") > 0)
    )
    window = Window.partitionBy("region", "meal_type")
    ranked_df = item_totals_df.select(
        "region",
        "meal_type",
        F.row_number()
        .over(window.orderBy(F.desc("meals"), "menu_item"))
        .alias("item_rank"),
        "menu_item",
        "meals",
        share("meals", F.sum("meals").over(window)).alias("share"),
    )
    return ranked_df.filter(F.col("item_rank") <= top_n)


def _served_meal_counts(tables: SalesTables) -> DataFrame:
    return aggregate_school_meals(tables).select(
        *SCHOOL_MEAL_KEYS, F.col("total_meal_count").alias("served")
    )
