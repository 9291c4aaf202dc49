"""Query entry points for the meal extract and sales reports."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from trayline.functions.dates import load_windows
from trayline.plans.claims.audit import find_issues
from trayline.plans.claims.cleaning import clean_claims
from trayline.plans.defaults import REPORT_END, REPORT_REGION, REPORT_START
from trayline.plans.programme import ProgrammeTables
from trayline.plans.sales import evidence, exclusions, jobs, reports, trays
from trayline.plans.sales.jobs import ExtractCall
from trayline.plans.sales.tables import SalesTables
from trayline.sources.tables import resolve_output_dir, read_table

# One call per scenario: single region, all regions, missing end date, and reversed date range.
ACCEPTANCE_CALLS = {
    1: ExtractCall(REPORT_REGION, REPORT_START, REPORT_END),
    2: ExtractCall(None, REPORT_START, REPORT_END),
    3: ExtractCall(None, REPORT_START, None),
    4: ExtractCall(None, REPORT_END, REPORT_START),
}
MONTHLY_CUTOFFS = (datetime(2024, 4, 1), datetime(2024, 5, 1))


def sales_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = REPORT_START,
    end: date | None = REPORT_END,
    region: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write and return the report of reimbursable student meals for a date range."""
    call = ExtractCall(region, start, end)
    return jobs.write_extract(
        spark, data_dir, call, resolve_output_dir(spark, data_dir, output)
    )


def sales_extract_region(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = REPORT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Write and return the meal report for one region, matched case-insensitively."""
    return sales_extract(spark, data_dir, region=region, output=output)


def sales_extract_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    calls: Mapping[int, ExtractCall] = ACCEPTANCE_CALLS,
    output: str | None = None,
) -> DataFrame:
    """Process a batch of extract requests and return the status and control totals of each."""
    output = resolve_output_dir(spark, data_dir, output)
    return jobs.process_extract_calls(
        SalesTables.read(spark, data_dir), calls, output
    ).read("calls")


def incremental_extract_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = MONTHLY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Load the extract incrementally and return a daily summary of the stored data.

    The last load runs twice to simulate a scheduler retry, which must be a no-op.
    """
    tables = SalesTables.read(spark, data_dir)
    output = resolve_output_dir(spark, data_dir, output)
    windows = load_windows(cutoffs)
    for window in windows:
        jobs.load_extract(tables, window, output)
    return jobs.summarise_stored_extract(jobs.load_extract(tables, windows[-1], output))


def issue_menu_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each campus's sales on its over-claimed days by site, meal type and menu item."""
    tables = ProgrammeTables(spark, data_dir)
    claims_df = clean_claims(tables.table("meal_claims"), "campus", "site")
    return evidence.summarise_flagged_day_sales(
        find_issues(claims_df, tables.school_days), tables.sales
    )


def extract_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sale lines included in the extract and those excluded for each reason."""
    return exclusions.count_by_reason(SalesTables.read(spark, data_dir))


def extract_over_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit point-of-sale data for served meal counts that exceed daily attendance."""
    tables = ProgrammeTables(spark, data_dir)
    return reports.find_served_above_attendance(tables.sales, tables.school_days)


def claim_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies between claimed meal counts and point-of-sale records."""
    tables = ProgrammeTables(spark, data_dir)
    return reports.reconcile_claims(tables.claims, tables.sales)


def daily_meal_counts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return the daily fact table of meal counts per school and meal type."""
    output = resolve_output_dir(spark, data_dir, output)
    snapshot = jobs.store_daily_counts(SalesTables.read(spark, data_dir), output)
    return snapshot.read("daily_meal_counts")


def monthly_reimbursement_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly claims by school, meal and price category, capped at daily attendance."""
    tables = ProgrammeTables(spark, data_dir)
    return reports.compute_monthly_claim(tables.sales, tables.school_days)


def meal_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up meal counts by site, campus, region and state, with a grand total."""
    return reports.rollup(SalesTables.read(spark, data_dir))


def top_menu_items(spark: SparkSession, data_dir: str, *, places: int = 5) -> DataFrame:
    """Return the most served reimbursable menu items per region and meal type."""
    return reports.get_top_menu_items(SalesTables.read(spark, data_dir), places)


def menu_item_pairs(
    spark: SparkSession, data_dir: str, *, min_trays: int = 5
) -> DataFrame:
    """Find menu items frequently bought together at the till, for menu and stock planning."""
    lines_df = read_table(spark, data_dir, "person_sales_detail")
    return trays.find_frequent_item_pairs(lines_df, min_trays)


def approx_menu_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct till sales and campuses for each menu item, per month and overall."""
    tables = SalesTables.read(spark, data_dir)
    return trays.estimate_item_reach(tables.person_sales, tables.person_sales_detail)


def meal_insights_dataset(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the dashboard tables and return the meal and attendance facts per school day."""
    tables = ProgrammeTables(spark, data_dir)
    output = resolve_output_dir(spark, data_dir, output)
    return jobs.store_dashboard(tables.sales, tables.school_days, output).read(
        "meal_facts"
    )
