"""Report why sale lines are excluded from the meal extract.

Headers and lines are validated separately, so the join carries an id and an exclusion reason
instead of all the validated columns.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.columns import first_matching_label, holds
from trayline.functions.counts import sum_or_zero
from trayline.operators.salting import salted_join
from trayline.plans.sales.extract import (
    BULK,
    PERSON,
    is_reimbursable,
    has_valid_sale_count,
    is_student_price,
    build_location_lookup,
)
from trayline.plans.sales.tables import SalesTables
from trayline.sources.tables import get_code_lookup


def count_by_reason(tables: SalesTables) -> DataFrame:
    """Count lines and meals by entry method and first exclusion reason (``counted`` if none)."""
    return _count_bulk_reasons(tables).unionByName(_count_person_reasons(tables))


def _count_bulk_reasons(tables: SalesTables) -> DataFrame:
    sales_with_location_flag = _with_location_flag(
        tables.bulk_sales, tables, tables.hot_bulk_schools
    )
    sales = _with_lookup_flags(
        sales_with_location_flag, tables, "meal_type", "menu_item"
    )
    header_reason = first_matching_label(
        _header_exclusion_rules("transaction_date") | _item_exclusion_rules()
    )
    lines = _with_lookup_flags(tables.bulk_summary_sales, tables, "price_type")
    line_reason = first_matching_label({"not_student": ~is_student_price()})
    return _count_lines(
        BULK,
        sales.select("bulk_sale_id", header_reason),
        lines.select("bulk_sale_id", line_reason, "meal_count"),
        tables.hot_bulk_sales,
    )


def _count_person_reasons(tables: SalesTables) -> DataFrame:
    column_renames = {"buyer_school_id": "school_id", "buyer_grade_id": "grade_id"}
    sales = tables.person_sales.withColumnsRenamed(column_renames)
    sales = _with_location_flag(sales, tables, tables.hot_till_schools)
    header_reason = first_matching_label(
        _header_exclusion_rules("sale_date") | {"no_grade": _is_unmatched("grade")}
    )
    lines = _with_lookup_flags(
        tables.person_sales_detail, tables, "meal_type", "menu_item", "price_type"
    )
    line_reason = first_matching_label(
        _item_exclusion_rules()
        | {"not_student": ~is_student_price(), "void": ~holds(has_valid_sale_count())}
    )
    return _count_lines(
        PERSON,
        _with_lookup_flags(sales, tables, "grade").select(
            "person_sale_id", header_reason
        ),
        lines.select("person_sale_id", line_reason, "sale_count"),
        tables.hot_person_sales,
    )


def _header_exclusion_rules(date_col: str) -> dict[str, Column]:
    return {
        "no_date": F.col(date_col).isNull(),
        "no_location": _is_unmatched("location"),
    }


def _item_exclusion_rules() -> dict[str, Column]:
    return {
        "no_meal_type": _is_unmatched("meal_type"),
        "no_menu_item": _is_unmatched("menu_item"),
        "not_reimbursable": ~is_reimbursable(),
    }


def _count_lines(
    entry_method: str, sales: DataFrame, lines: DataFrame, hot_sale_ids: Collection[int]
) -> DataFrame:
    sales = sales.toDF("sale_id", "sale_fault").select("*", _found("header"))
    lines = lines.toDF("sale_id", "line_fault", "meals")
    reason = F.coalesce(
        F.when(_is_unmatched("header"), "no_header"),
        "sale_fault",
        "line_fault",
        F.lit("counted"),
    )
    return (
        salted_join(lines, sales, ["sale_id"], hot_sale_ids, "left")
        .groupBy(F.lit(entry_method).alias("entry_method"), reason.alias("reason"))
        .agg(F.count("*").alias("line_count"), sum_or_zero("meals").alias("meals"))
    )


def _with_location_flag(
    sales: DataFrame, tables: SalesTables, hot_school_ids: Collection[int]
) -> DataFrame:
    location_flags = build_location_lookup(tables.schools, tables.code_lists).select(
        "school_id", _found("location")
    )
    return salted_join(sales, location_flags, ["school_id"], hot_school_ids, "left")


def _with_lookup_flags(df: DataFrame, tables: SalesTables, *kinds: str) -> DataFrame:
    for kind in kinds:
        extra_cols = ["is_reimbursable"] if kind == "menu_item" else []
        lookup = get_code_lookup(tables.code_lists, kind, *extra_cols).select(
            "*", _found(kind)
        )
        df = df.join(lookup, f"{kind}_id", "left")
    return df


def _found(target: str) -> Column:
    return F.lit(True).alias(f"{target}_found")


def _is_unmatched(target: str) -> Column:
    return F.col(f"{target}_found").isNull()
