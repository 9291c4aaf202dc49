"""Notice generation and routing queries over the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.defaults import FEED_NUMBERS, RUN_DATE
from trayline.plans.notices import composing, jobs, routing
from trayline.plans.notices.totals import compute_control_totals
from trayline.plans.programme import ProgrammeTables
from trayline.session import materialize
from trayline.sources.tables import resolve_output_dir


def claim_notices(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None
) -> DataFrame:
    """Route, render and store one claim review notice per school that has issues."""
    tables = ProgrammeTables(spark, data_dir)
    output = resolve_output_dir(spark, data_dir, output)
    snapshot = jobs.store_notices(tables.issues, tables.contacts, output, run_date)
    return composing.with_body(snapshot.read("notices"), snapshot.read("issues"))


def notice_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None
) -> DataFrame:
    """Queue the notices in the outbox for a mailer, and return the messages for ``run_date``.

    The job runs twice to simulate a scheduler retry, which must not add duplicates.
    """
    tables = ProgrammeTables(spark, data_dir)
    output = resolve_output_dir(spark, data_dir, output)
    issues = materialize(tables.issues)
    headings = composing.build_notice_headings(issues, tables.contacts, run_date)
    notices = materialize(headings.filter(composing.has_addressee()))
    jobs.queue_messages(notices, issues, output, run_date)
    snapshot = jobs.queue_messages(notices, issues, output, run_date)
    return snapshot.read("outbox", [run_date]).drop("run_date")


def audit_run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None
) -> DataFrame:
    """Store and return the audit's control totals: rows per input, issues, notices and gaps."""
    tables = ProgrammeTables(spark, data_dir)
    output = resolve_output_dir(spark, data_dir, output)
    totals = compute_control_totals(
        claims=tables.table("meal_claims"),
        contacts=tables.contacts,
        feeds=tables.table("attendance_feeds"),
        feed_numbers=FEED_NUMBERS,
        attendance=tables.attendance,
        headings=composing.build_notice_headings(
            tables.issues, tables.contacts, run_date
        ),
    )
    snapshot = jobs.store_totals(totals, output, run_date)
    return snapshot.read("run_totals", [run_date]).drop("run_date")


def weekly_claim_review(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill one routed notice heading per school and calendar week, partitioned by week."""
    tables = ProgrammeTables(spark, data_dir)
    output = resolve_output_dir(spark, data_dir, output)
    return jobs.backfill_weekly_review(tables.issues, tables.contacts, output).read(
        "weekly_review"
    )


def manager_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's To and CC notice counts and top over-claiming school."""
    tables = ProgrammeTables(spark, data_dir)
    headings = routing.with_recipients(
        composing.summarise_issues(tables.issues), tables.contacts
    )
    return composing.build_manager_digest(headings.filter(composing.has_addressee()))


def school_contact_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipients for every claiming school, including schools with no contact."""
    tables = ProgrammeTables(spark, data_dir)
    return routing.with_recipients(
        routing.get_claiming_schools(tables.claim_origins), tables.contacts
    )


def ambiguous_campus_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools whose name contains multiple campus names, which could misroute a notice."""
    tables = ProgrammeTables(spark, data_dir)
    return routing.find_ambiguous_matches(tables.claim_origins, tables.contacts)
