"""Individual steps of the notice pipeline, each run against the full source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.operators.joins import union_all
from trayline.operators.ordered import with_group_row_number
from trayline.plans.defaults import RUN_DATE
from trayline.plans.notices import composing, jobs, routing, wording
from trayline.plans.programme import ProgrammeTables
from trayline.session import materialize
from trayline.sources.documents import read_document_lines
from trayline.sources.tables import resolve_output_dir


def listed_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts eligible to receive notices, with the job title phrase they matched."""
    contacts = ProgrammeTables(spark, data_dir).contacts
    return union_all(
        routing.filter_contacts_by_title(contacts, title).withColumn(
            "title_phrase", F.lit(title)
        )
        for title in (routing.CAMPUS_MANAGER_TITLE, routing.REGIONAL_MANAGER_TITLE)
    )


def campus_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claiming school with the first cafeteria manager whose campus is in its name."""
    tables = ProgrammeTables(spark, data_dir)
    schools = routing.get_claiming_schools(tables.claim_origins)
    with_managers = routing.with_campus_manager(
        schools, routing.campus_directory(tables.contacts)
    )
    return with_managers.select("school_name", "campus_manager.*")


def regional_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claiming school with the first regional manager of its region."""
    tables = ProgrammeTables(spark, data_dir)
    schools = routing.get_claiming_schools(tables.claim_origins)
    with_managers = routing.with_regional_manager(schools, tables.contacts)
    return with_managers.select("school_name", "region", "regional_manager.*")


def notice_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the To and CC recipients for each school that receives a notice."""
    tables = ProgrammeTables(spark, data_dir)
    routed = routing.with_recipients(
        composing.summarise_issues(tables.issues), tables.contacts
    )
    return routed.filter(composing.has_addressee()).select(
        "school_name", *routing.ADDRESS_COLUMNS
    )


def issues_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each school's issues in the order they appear in its notice."""
    issues = materialize(ProgrammeTables(spark, data_dir).issues)
    return with_group_row_number(issues, ["school_name"], "seq", "line_no")


def issue_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each school's issues as HTML table rows, numbered in notice order."""
    return composing.render_numbered_issue_rows(
        materialize(ProgrammeTables(spark, data_dir).issues)
    )


def first_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notice's region and start date, taken from the school's first issue."""
    return _load_issue_summaries(spark, data_dir).select(
        "school_name", "region", "week_start"
    )


def review_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day review period used to name each school's notice."""
    return _load_issue_summaries(spark, data_dir).select(
        "school_name", "week_start", "week_end"
    )


def notice_deadlines(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the issue count and resolution deadline for each school."""
    deadline = wording.deadline(run_date).alias("deadline")
    return _load_issue_summaries(spark, data_dir).select(
        "school_name", "issue_count", deadline
    )


def notice_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject line and document name for each school with issues."""
    return _load_issue_summaries(spark, data_dir).select(
        "school_name", "subject", "document_name"
    )


def notice_bodies(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Preview each notice as numbered HTML fragments without writing any documents."""
    tables = ProgrammeTables(spark, data_dir)
    issues = materialize(tables.issues)
    headings = composing.build_notice_headings(issues, tables.contacts, run_date)
    return composing.render_body_fragments(
        materialize(headings.filter(composing.has_addressee())), issues
    )


def stored_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None
) -> DataFrame:
    """Write the notices, then count the issues listed in each school's file."""
    tables = ProgrammeTables(spark, data_dir)
    output = resolve_output_dir(spark, data_dir, output)
    stored = jobs.store_notices(tables.issues, tables.contacts, output, run_date)
    issue_count = F.sum(F.regexp_count("line", F.lit("<tr><td>"))).alias(
        "listed_issues"
    )
    counts_by_document = (
        read_document_lines(spark, stored.path("documents"))
        .groupBy("document_key")
        .agg(issue_count)
    )
    notices = stored.read("notices").join(counts_by_document, "document_key", "left")
    return notices.select("school_name", "document_name", "listed_issues")


def _load_issue_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return composing.summarise_issues(ProgrammeTables(spark, data_dir).issues)
