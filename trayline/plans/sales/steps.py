"""Individual steps of the meal extract pipeline, each run against the full source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.defaults import REPORT_END, REPORT_REGION, REPORT_START
from trayline.plans.sales import extract
from trayline.plans.sales.tables import Period, SalesTables
from trayline.sources.tables import read_table


def stored_bulk_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bulk sale headers."""
    return read_table(spark, data_dir, "bulk_sales")


def sales_in_period(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = REPORT_START,
    end: date = REPORT_END
) -> DataFrame:
    """Return bulk sales dated from ``start`` to ``end``, inclusive."""
    return stored_bulk_sales(spark, data_dir).filter(
        Period(start, end).covers("transaction_date")
    )


def sales_in_region(
    spark: SparkSession, data_dir: str, *, region: str | None = REPORT_REGION
) -> DataFrame:
    """Return bulk sales in ``region``, or all bulk sales if it is ``None``."""
    tables = SalesTables.read(spark, data_dir)
    return tables.in_region(region).bulk_sales.select(*tables.bulk_sales.columns)


def reimbursable_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return till lines with a reimbursable menu item."""
    tables = SalesTables.read(spark, data_dir)
    items_df = extract.get_reimbursable_items(tables.code_lists)
    lines_df = tables.person_sales_detail.join(items_df, "menu_item_id")
    return lines_df.select("person_sale_id", "menu_item", "sale_count")


def rung_up_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return till lines that are not voided and have a non-null sale count."""
    return read_table(spark, data_dir, "person_sales_detail").filter(
        extract.has_valid_sale_count()
    )


def student_bulk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bulk lines with a student price type."""
    tables = SalesTables.read(spark, data_dir)
    return extract.filter_student_prices(tables.bulk_summary_sales, tables.code_lists)


def bulk_sale_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the site of each reportable bulk sale from its menu item."""
    tables = SalesTables.read(spark, data_dir)
    headers_df = extract.build_bulk_headers(tables.bulk_sales, tables.code_lists)
    return headers_df.select("sale_id", "menu_item", "site")


def till_sale_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the site of each dated person sale from its grade."""
    tables = SalesTables.read(spark, data_dir)
    return extract.build_till_headers(tables.person_sales, tables.code_lists).select(
        "sale_id", "site"
    )


def located_bulk_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich reportable bulk sales with campus, region, state, meal type and menu item."""
    return extract.build_bulk_headers_with_location(SalesTables.read(spark, data_dir))


def till_lines_with_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible till lines with the school, site and date from their sale header."""
    return extract.person_lines(SalesTables.read(spark, data_dir))


def price_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the free, reduced, paid and total meal counts over each person sale's eligible lines."""
    tables = SalesTables.read(spark, data_dir)
    items_df = extract.build_till_items(tables.person_sales_detail, tables.code_lists)
    return items_df.groupBy("sale_id").agg(*extract.summed_counts())


def bulk_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's bulk sale rows for all dates."""
    return extract.bulk_rows(SalesTables.read(spark, data_dir))


def person_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's person sale rows for all dates."""
    return extract.person_rows(SalesTables.read(spark, data_dir))


def whole_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full extract of bulk and person sales for all dates and regions."""
    return extract.build_meal_extract(SalesTables.read(spark, data_dir))
