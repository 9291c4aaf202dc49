"""CLI command handlers. Each function's parameters define the command's options."""

import inspect
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from trayline import catalog
from trayline.functions.dates import LoadWindow
from trayline.plans.access import jobs as access_jobs
from trayline.plans.access.directory import Directory, read_roles
from trayline.plans.attendance import jobs as attendance_jobs
from trayline.plans.attendance.consolidation import MergeList, MergeRule
from trayline.plans.claims import jobs as claim_jobs
from trayline.plans.notices import jobs as notice_jobs
from trayline.plans.programme import ProgrammeTables
from trayline.plans.sales import jobs as sales_jobs
from trayline.plans.sales.tables import SalesTables
from trayline.sources.delimited import COMMA, Records, read_delimited
from trayline.sources.schemas import MERGE_LIST_FILE
from trayline.sources.store import Snapshot, publish
from trayline.sources.tables import resolve_output_dir, read_table
from trayline.streaming import access, attendance, claims, tills
from trayline.streaming.runner import read_parquet_stream

Feeds = Sequence[tuple[int, str]]

# Streaming job name -> (start function, streaming source tables, static input loader).
STREAMS = {
    "over-claims": (
        claims.start_audit,
        ["meal_claims"],
        lambda tables: [tables.school_days],
    ),
    "claim-dedup": (claims.start_deduplication, ["meal_claims"], lambda tables: []),
    "claim-alerts": (
        claims.start_running_alerts,
        ["meal_claims"],
        lambda tables: [tables.school_days],
    ),
    "attendance": (attendance.start_upsert, ["attendance_feeds"], lambda tables: []),
    "school-days": (
        attendance.start_two_sided_audit,
        ["meal_claims", "attendance_feeds"],
        lambda tables: [],
    ),
    "till-counts": (
        tills.start_hourly_counts,
        ["person_sales", "person_sales_detail"],
        lambda tables: [tables.table("schools"), tables.table("code_lists")],
    ),
    "sessions": (tills.start_sessions, ["person_sales"], lambda tables: []),
    "access": (
        access.start_sync,
        ["access_requests"],
        lambda tables: [Directory.read(tables.spark, tables.data_dir)],
    ),
}

# Change logs written by the streaming jobs, keyed by the name of their current-state table.
STREAMED_TABLES = {
    "latest_attendance": attendance.LATEST_ATTENDANCE_LOG,
    "school_days": attendance.SCHOOL_DAYS_LOG,
    "running_totals": claims.RUNNING_TOTALS_LOG,
    "hourly_counts": tills.HOURLY_COUNTS_LOG,
    "users": access.USERS_LOG,
    "role_assignments": access.ASSIGNMENTS_LOG,
}


def audit(
    spark: SparkSession,
    sales: str,
    contacts: str,
    feed: Feeds,
    output: str,
    run_date: date,
    merge: MergeRule = MergeRule(),
    merge_list: str | None = None,
    records: Records = Records.ONE_PER_LINE,
) -> None:
    """Audit a sales file against attendance feeds and write a notice per over-claiming school."""
    files = notice_jobs.AuditFiles(sales, contacts, dict(feed), records)
    merge_strategy = merge
    if merge_list is not None:
        merge_strategy = MergeList(
            read_delimited(spark, merge_list, MERGE_LIST_FILE, COMMA, records)
        )
    snapshot = notice_jobs.run_compliance_audit(
        spark, files, output, run_date, merge_strategy
    )
    snapshot.read("totals").show(100, truncate=False)


def clean_sales(
    spark: SparkSession,
    sales: str,
    output: str,
    records: Records = Records.ONE_PER_LINE,
) -> None:
    """Convert a sales file to claims with a school name and an ISO date."""
    claim_jobs.clean_sales_file(spark, sales, output, records)


def load_feeds(
    spark: SparkSession,
    feed: Feeds,
    output: str,
    records: Records = Records.ONE_PER_LINE,
) -> None:
    """Load attendance files with different schemas into one typed table."""
    snapshot = attendance_jobs.load_feeds(spark, dict(feed), output, records)
    snapshot.read("load_report").show(100, truncate=False)


def rewrite_dates(
    spark: SparkSession,
    feed: Feeds,
    output: str,
    date_format: Sequence[str] = (),
    records: Records = Records.ONE_PER_LINE,
) -> None:
    """Rewrite attendance files with ISO dates, changing nothing else."""
    attendance_jobs.rewrite_dates(spark, dict(feed), output, date_format, records)


def rewrite_file_dates(
    spark: SparkSession,
    file: str,
    date_column: str,
    output: str,
    separator: str = COMMA,
    date_format: Sequence[str] = (),
    records: Records = Records.ONE_PER_LINE,
) -> None:
    """Rewrite any delimited file as TSV, converting one column to ISO dates."""
    attendance_jobs.rewrite_file_dates(
        spark, file, separator, date_column, output, date_format, records
    )


def extract(
    spark: SparkSession,
    data: str,
    start: date,
    end: date,
    output: str,
    region: str | None = None,
) -> None:
    """Write the report of reimbursable student meals for a date range."""
    extract_params = sales_jobs.ExtractCall(region, start, end)
    sales_jobs.write_extract(
        spark, data, extract_params, resolve_output_dir(spark, data, output)
    )


def load_extract(
    spark: SparkSession,
    data: str,
    output: str,
    posted_before: datetime,
    posted_from: datetime | None = None,
) -> None:
    """Incrementally load the sales posted within a time window into a stored extract."""
    window = LoadWindow(posted_from, posted_before)
    output = resolve_output_dir(spark, data, output)
    sales_jobs.load_extract(SalesTables.read(spark, data), window, output)


def weekly_review(
    spark: SparkSession, data: str, output: str, week: Sequence[date] | None = None
) -> None:
    """Backfill the weekly claim review, or reprocess selected weeks."""
    tables = ProgrammeTables(spark, data)
    output = resolve_output_dir(spark, data, output)
    notice_jobs.backfill_weekly_review(tables.issues, tables.contacts, output, week)


def sync_access(
    spark: SparkSession,
    data: str,
    output: str,
    run_time: datetime,
    previous: str | None = None,
) -> None:
    """Apply the access requests to the users and their roles."""
    if previous is None:
        directory = Directory.read(spark, data)
    else:
        roles_df = read_roles(spark, data)
        directory = access_jobs.read_published_directory(
            Snapshot(spark, previous), roles_df
        )
    requests_df = read_table(spark, data, "access_requests")
    access_jobs.sync_directory(
        requests_df, directory, resolve_output_dir(spark, data, output), run_time
    )


def add_exceptions(spark: SparkSession, data: str, output: str, load: str) -> None:
    """Append the exception requests to the role exceptions table."""
    requests_df = read_table(spark, data, "access_requests")
    access_jobs.append_exceptions(
        requests_df, resolve_output_dir(spark, data, output), load
    )


def report(spark: SparkSession, name: str, data: str, output: str) -> None:
    """Run a report or step from the catalog and publish its output as the 'result' table."""
    queries = catalog.reports() | catalog.steps()
    if name not in queries:
        raise ValueError(f"There is no report called {name}; 'list' shows them all")
    output = resolve_output_dir(spark, data, output)
    accepts_output = "output" in inspect.signature(queries[name]).parameters
    result_df: DataFrame = queries[name](
        spark, data, **({"output": output} if accepts_output else {})
    )
    with publish(spark, output) as draft:
        draft.replace("result", result_df)


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    data: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Run a streaming job over the Parquet files that arrive in <inbox>/<table>/."""
    start_query, source_tables, load_static_inputs = STREAMS[job]
    streams = [
        read_parquet_stream(spark, f"{inbox}/{table}", table) for table in source_tables
    ]
    static_inputs = load_static_inputs(ProgrammeTables(spark, data))
    start_query(
        *streams, *static_inputs, resolve_output_dir(spark, data, output), interval
    ).awaitTermination()


def show(spark: SparkSession, output: str, table: str | None = None) -> None:
    """Show the first rows of a published table, or list unused folders if no table is given."""
    snapshot = Snapshot(spark, output)
    if table in STREAMED_TABLES and table not in snapshot:
        STREAMED_TABLES[table].read(snapshot).show(truncate=60)
    elif table:
        snapshot.read(table).show(truncate=60)
    else:
        for folder in snapshot.unused_folders():
            print(f"unused: {folder}")


COMMANDS = (
    audit,
    clean_sales,
    load_feeds,
    rewrite_dates,
    rewrite_file_dates,
    extract,
    load_extract,
    weekly_review,
    sync_access,
    add_exceptions,
    report,
    stream,
    show,
)
