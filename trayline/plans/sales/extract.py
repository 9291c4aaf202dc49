"""Extract reimbursable student meals from bulk and person sales into a common schema.

A line is eligible if its sale has a date, its menu item is reimbursable, it has a student price
type, and all its foreign keys resolve. A code with a null label still resolves. String comparisons
are case-insensitive.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.columns import holds
from trayline.functions.counts import sum_or_zero
from trayline.functions.schools import site_from_grade, site_from_menu_item
from trayline.operators.joins import (
    broadcast_or_shuffle,
    is_small,
    force_shuffle_join,
    union_all,
)
from trayline.operators.salting import salted_join, salted_sums
from trayline.plans.sales.tables import SERVING_DAY_KEYS, SalesTables
from trayline.session import run_in_parallel
from trayline.sources.tables import get_code_lookup

# Point-of-sale codes: the student price type, the sentinel count for a voided line, and the
# ``is_meal`` value for each price category.
STUDENT_PRICE_TYPE = "STUDENT"
VOID_COUNT = -1
PRICE_CATEGORIES = {"free_count": 1, "reduced_count": 2, "paid_count": 3}

# A row of two ids is about a tenth the size of a row with location names.
MAX_BROADCAST_PLACE_IDS = 1_000_000

BULK, PERSON = "Bulk", "Person"
LOCATION_COLUMNS = ("campus", "region", "state")
COUNT_COLUMNS = (*PRICE_CATEGORIES, "total_meal_count")
EXTRACT_COLUMNS = (
    "sale_id",
    "campus",
    "site",
    "region",
    "state",
    "sale_date",
    "meal_type",
    "menu_item",
    *COUNT_COLUMNS,
    "entry_method",
)


def is_reimbursable() -> Column:
    """Check whether a menu item is flagged as reimbursable. Never null."""
    return holds(F.col("is_reimbursable") == 1)


def is_student_price() -> Column:
    """Check whether the price type is a student price type. Never null."""
    return holds(F.lower("price_type") == STUDENT_PRICE_TYPE.lower())


def has_valid_sale_count() -> Column:
    """Check that a till line has a count and is not voided. Negative refund counts are valid."""
    return F.col("sale_count") != VOID_COUNT


def summed_counts() -> list[Column]:
    """Return non-null sum expressions for the four count columns, preserving their names."""
    return [sum_or_zero(name).alias(name) for name in COUNT_COLUMNS]


def get_reimbursable_items(code_lists: DataFrame) -> DataFrame:
    """Return the menu items eligible for reimbursement."""
    items = get_code_lookup(code_lists, "menu_item", "is_reimbursable")
    return items.filter(is_reimbursable()).drop("is_reimbursable")


def filter_student_prices(lines: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Keep only lines with a student price type."""
    student_prices = get_code_lookup(code_lists, "price_type").filter(
        is_student_price()
    )
    return lines.join(student_prices, "price_type_id", "left_semi").select(
        *lines.columns
    )


def build_location_lookup(schools: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Map ``school_id`` to ``campus``, ``region`` and ``state``, dropping unmatched schools."""
    regions = get_code_lookup(code_lists, "region", "state_id")
    regions_with_state = regions.join(get_code_lookup(code_lists, "state"), "state_id")
    return schools.join(regions_with_state, "region_id").select(
        "school_id", *LOCATION_COLUMNS
    )


def with_location(
    rows: DataFrame,
    schools: DataFrame,
    code_lists: DataFrame,
    hot_school_ids: Collection[int] = (),
) -> DataFrame:
    """Add ``campus``, ``region`` and ``state`` by ``school_id``, dropping unmatched rows."""
    joined = salted_join(
        rows, build_location_lookup(schools, code_lists), ["school_id"], hot_school_ids
    )
    return joined.select(*rows.columns, *LOCATION_COLUMNS)


def build_bulk_headers(bulk_sales: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return dated, reimbursable bulk sales with labels, deriving the site from the menu item."""
    items = get_reimbursable_items(code_lists).withColumn(
        "site", site_from_menu_item("menu_item")
    )
    return (
        bulk_sales.filter(F.col("transaction_date").isNotNull())
        .join(items, "menu_item_id")
        .join(get_code_lookup(code_lists, "meal_type"), "meal_type_id")
        .select(
            F.col("bulk_sale_id").alias("sale_id"),
            "school_id",
            "site",
            F.col("transaction_date").cast("date").alias("sale_date"),
            "meal_type",
            "menu_item",
        )
    )


def build_bulk_headers_with_location(tables: SalesTables) -> DataFrame:
    """Return the output of ``build_bulk_headers`` with location columns added."""
    headers = build_bulk_headers(tables.bulk_sales, tables.code_lists)
    return with_location(
        headers, tables.schools, tables.code_lists, tables.hot_bulk_schools
    )


def bulk_lines(tables: SalesTables) -> DataFrame:
    """Return eligible bulk lines without location columns. All bulk meals count as free."""
    return _join_bulk_lines(
        build_bulk_headers(tables.bulk_sales, tables.code_lists), tables
    )


def build_till_headers(person_sales: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return person sales with a date and a known grade, deriving the site from the grade."""
    grades = get_code_lookup(code_lists, "grade").select(
        F.col("grade_id").alias("buyer_grade_id"),
        site_from_grade("grade").alias("site"),
    )
    return (
        person_sales.filter(F.col("sale_date").isNotNull())
        .join(grades, "buyer_grade_id")
        .withColumn("sale_date", F.col("sale_date").cast("date"))
        .withColumnsRenamed(
            {"person_sale_id": "sale_id", "buyer_school_id": "school_id"}
        )
        .drop("buyer_grade_id")
    )


def build_till_items(
    person_sales_detail: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return till lines that pass the line-level checks, with counts split by price category.

    The total includes lines with any ``is_meal`` code, so the categories may not sum to it.
    """
    category_counts = [
        F.when(F.col("is_meal") == code, F.col("sale_count")).otherwise(0).alias(name)
        for name, code in PRICE_CATEGORIES.items()
    ]
    return (
        filter_student_prices(
            person_sales_detail.filter(has_valid_sale_count()), code_lists
        )
        .join(get_reimbursable_items(code_lists), "menu_item_id")
        .join(get_code_lookup(code_lists, "meal_type"), "meal_type_id")
        .select(
            F.col("person_sale_id").alias("sale_id"),
            "meal_type",
            "menu_item",
            *category_counts,
            F.col("sale_count").alias("total_meal_count"),
        )
    )


def person_lines(tables: SalesTables) -> DataFrame:
    """Return eligible till lines without location columns."""
    return _join_person_lines(_select_till_sales(tables), tables)


def build_counted_lines(tables: SalesTables) -> DataFrame:
    """Union the eligible lines from both entry methods, without location columns."""
    return _union_entry_methods(tables, bulk_lines, person_lines)


def bulk_rows(tables: SalesTables) -> DataFrame:
    """Build one extract row per bulk line as entered, so a sale may have multiple rows."""
    if tables.hot_bulk_sales and not is_small(tables.school_count):
        # A second shuffle by school would reintroduce the skew from hot sale ids.
        return _join_bulk_lines(
            build_bulk_headers_with_location(tables), tables
        ).select(*EXTRACT_COLUMNS)
    return _to_extract_rows(bulk_lines(tables), tables)


def person_rows(tables: SalesTables) -> DataFrame:
    """Build one extract row per person sale, meal type label and menu item label."""
    group_keys = [
        name
        for name in EXTRACT_COLUMNS
        if name not in (*COUNT_COLUMNS, *LOCATION_COLUMNS)
    ]
    lines, _ = _assign_place_ids(person_lines(tables), tables, LOCATION_COLUMNS)
    totals = lines.groupBy(F.col("place_id").alias("school_id"), *group_keys).agg(
        *summed_counts()
    )
    return _to_extract_rows(totals, tables)


def build_meal_extract(tables: SalesTables) -> DataFrame:
    """Build the extract for all sales in ``tables``. Pre-filter them to select a period or region.

    Locations are joined last to avoid shuffling campus, region and state with the sales.
    """
    return _union_entry_methods(tables, bulk_rows, person_rows)


def aggregate_meal_totals(
    lines: DataFrame,
    tables: SalesTables,
    keys: Sequence[str],
    measures: Sequence[str] = COUNT_COLUMNS,
) -> DataFrame:
    """Sum ``measures`` over eligible lines, grouped by any of the extract's dimension columns.

    Lines are aggregated by ``place_id`` before location names are joined, so they are shuffled
    once and without those strings. At campus-day grain the output grows with the input, so the
    partition count scales with the line count. Coarser grains have few groups and rely on partial
    aggregation before the shuffle.
    """
    lines_with_place_id, places = _assign_place_ids(
        lines, tables, [name for name in LOCATION_COLUMNS if name in keys]
    )
    non_location_keys = [key for key in keys if key not in LOCATION_COLUMNS]
    sum_exprs = [sum_or_zero(name).alias(name) for name in measures]
    num_partitions = tables.line_tasks if {"campus", "sale_date"} <= set(keys) else None
    hot_days = tables.hot_serving_days if num_partitions else ()
    totals = salted_sums(
        lines_with_place_id,
        ["place_id", *non_location_keys],
        sum_exprs,
        num_partitions,
        hot_days,
        SERVING_DAY_KEYS,
    )
    if num_partitions and not is_small(tables.school_count):
        totals, places = (
            df.repartition(num_partitions, "place_id") for df in (totals, places)
        )
    joined = totals.join(broadcast_or_shuffle(places, tables.school_count), "place_id")
    return joined.select("*", "place.*").select(*keys, *measures)


def _union_entry_methods(
    tables: SalesTables, *builders: Callable[[SalesTables], DataFrame]
) -> DataFrame:
    """Union the builders' results, planning in parallel because each one scans for hot keys."""
    return union_all(
        run_in_parallel(
            tables.spark, *(partial(builder, tables) for builder in builders)
        )
    )


def _assign_place_ids(
    lines: DataFrame, tables: SalesTables, labels: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return lines with a known location, tagged with ``place_id``, and the ``place`` lookup.

    Schools with the same values in ``labels`` share a ``place_id``: their minimum ``school_id``.
    """
    schools = build_location_lookup(tables.schools, tables.code_lists).withColumn(
        "place", F.struct(*labels)
    )
    places = schools.groupBy("place").agg(F.min("school_id").alias("place_id"))
    place_ids = schools.join(force_shuffle_join(places), "place").select(
        "school_id", "place_id"
    )
    if tables.school_count <= MAX_BROADCAST_PLACE_IDS:
        return lines.join(F.broadcast(place_ids), "school_id"), places
    lines_with_place_id = salted_join(
        lines,
        force_shuffle_join(place_ids),
        ["school_id"],
        tables.hot_line_schools,
        tasks=tables.line_tasks,
    )
    return lines_with_place_id, places


def _to_extract_rows(rows: DataFrame, tables: SalesTables) -> DataFrame:
    """Convert lines or totals to extract rows, shuffling by school only if the lookup is large."""
    schools = build_location_lookup(tables.schools, tables.code_lists)
    lookup = broadcast_or_shuffle(schools, tables.school_count)
    hot_school_ids = () if is_small(tables.school_count) else tables.hot_line_schools
    return salted_join(rows, lookup, ["school_id"], hot_school_ids).select(
        *EXTRACT_COLUMNS
    )


def _join_bulk_lines(headers: DataFrame, tables: SalesTables) -> DataFrame:
    lines = filter_student_prices(tables.bulk_summary_sales, tables.code_lists).select(
        F.col("bulk_sale_id").alias("sale_id"),
        F.col("meal_count").alias("free_count"),
        F.lit(0).cast("bigint").alias("reduced_count"),
        F.lit(0).cast("bigint").alias("paid_count"),
        F.col("meal_count").alias("total_meal_count"),
    )
    joined = salted_join(
        lines, headers, ["sale_id"], tables.hot_bulk_sales, "inner", tables.bulk_tasks
    )
    return joined.withColumn("entry_method", F.lit(BULK))


def _select_till_sales(tables: SalesTables) -> DataFrame:
    headers = build_till_headers(tables.person_sales, tables.code_lists)
    return headers.select("sale_id", "school_id", "site", "sale_date")


def _join_person_lines(sales: DataFrame, tables: SalesTables) -> DataFrame:
    items = build_till_items(tables.person_sales_detail, tables.code_lists)
    joined = salted_join(
        items, sales, ["sale_id"], tables.hot_person_sales, "inner", tables.person_tasks
    )
    return joined.withColumn("entry_method", F.lit(PERSON))
