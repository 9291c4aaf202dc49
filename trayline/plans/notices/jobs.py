"""The end-to-end compliance audit, and jobs that publish its individual outputs."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.dates import week_monday
from trayline.operators.joins import lookup_join
from trayline.operators.ordered import with_group_row_number
from trayline.plans.attendance.consolidation import (
    MergeRule,
    MergeSpec,
    consolidate_feeds,
    deduplicate_school_days,
)
from trayline.plans.attendance.feeds import read_feeds, write_feeds
from trayline.plans.claims.audit import find_issues
from trayline.plans.claims.cleaning import SCHOOL_MEAL_KEYS, clean_claims
from trayline.plans.notices import composing
from trayline.plans.notices.totals import ObservedCounts, compute_control_totals
from trayline.session import run_in_parallel, materialize
from trayline.sources.delimited import COMMA, Records, read_delimited, write_delimited
from trayline.sources.documents import document_key, write_documents
from trayline.sources.locations import require_no_path_overlap
from trayline.sources.schemas import CONTACTS, SALES_FILE
from trayline.sources.store import Transaction, Snapshot, publish

SKIPPED_COLUMNS = ("school_name", "region", "issue_count")


@dataclass(frozen=True)
class AuditFiles:
    """Audit input paths, each a file or directory. Lower feed numbers take precedence."""

    sales: str
    contacts: str
    feeds: Mapping[int, str]
    records: Records = Records.ONE_PER_LINE


def run_compliance_audit(
    spark: SparkSession,
    files: AuditFiles,
    output: str,
    run_date: date,
    merge_rule: MergeSpec = MergeRule(),
) -> Snapshot:
    """Audit the sales file against the feeds, and write a notice for each over-claiming school.

    Publishes in one transaction: ``cleaned_sales`` and ``cleaned_feeds`` as delimited text, the
    HTML ``documents``, and the tables ``issues``, ``notices``, ``schools_without_contact`` and
    ``totals``. A missing feed is treated as empty; missing sales, contacts or columns are an error.
    """
    require_no_path_overlap(
        spark, output, [files.sales, files.contacts, *files.feeds.values()]
    )
    read_csv = partial(read_delimited, spark, separator=COMMA, records=files.records)
    counts = ObservedCounts(files.feeds.keys())

    def load_attendance() -> tuple[DataFrame, DataFrame]:
        lines = counts.materialize(
            "feeds", read_feeds(spark, files.feeds, files.records).lines
        )
        return lines, counts.materialize(
            "attendance", consolidate_feeds(lines, merge_rule)
        )

    # Materialize the inputs: text is slow to parse, and each is read several times.
    claims, contacts, (feeds, attendance) = run_in_parallel(
        spark,
        lambda: counts.materialize(
            "claims", clean_claims(read_csv(files.sales, SALES_FILE))
        ),
        lambda: counts.materialize("contacts", read_csv(files.contacts, CONTACTS)),
        load_attendance,
    )
    issues = find_issues(claims, deduplicate_school_days(attendance))

    with publish(spark, output) as txn:
        headings, *_ = run_in_parallel(
            spark,
            lambda: _write_notices_draft(txn, issues, contacts, run_date),
            lambda: write_delimited(claims, txn.new_folder("cleaned_sales")),
            lambda: write_feeds(attendance, txn.new_folder("cleaned_feeds")),
        )
        totals = compute_control_totals(
            claims=claims,
            contacts=contacts,
            feeds=feeds,
            feed_numbers=files.feeds.keys(),
            attendance=attendance,
            headings=headings,
            counts=counts,
        )
        txn.replace("totals", totals)
    return txn


def issue_report(snapshot: Snapshot) -> DataFrame:
    """Return each published issue with its notice line number and delivery details."""
    delivery_cols = ["to_email", "cc_email", "subject", "document_name"]
    numbered = with_group_row_number(
        snapshot.read("issues"), ["school_name"], "seq", "line_no"
    )
    notices = snapshot.read("notices").select("school_name", *delivery_cols)
    return lookup_join(numbered, notices, ["school_name"], "left").select(
        "seq",
        *SCHOOL_MEAL_KEYS,
        "total_meal_count",
        "attendance",
        "meals_over",
        "line_no",
        *delivery_cols
    )


def store_notices(
    issues: DataFrame, contacts: DataFrame, output: str, run_date: date
) -> Snapshot:
    """Publish ``documents``, ``notices``, ``issues`` and ``schools_without_contact``."""
    with publish(issues.sparkSession, output) as txn:
        _write_notices_draft(txn, issues, contacts, run_date)
    return txn


def queue_messages(
    notices: DataFrame, issues: DataFrame, output: str, run_date: date
) -> Snapshot:
    """Append a run's notices to the ``outbox`` table for a separate mailer to send.

    Idempotent: schools that already have a message for ``run_date`` are skipped. Notices with an
    addressee but no email go to ``undeliverable``. Both inputs are read several times; they may be
    the ``notices`` and ``issues`` tables published by an audit.
    """
    has_email = F.col("to_email").isNotNull()
    with publish(issues.sparkSession, output) as txn:
        pending = notices.filter(has_email)
        if "outbox" in txn:
            pending = pending.join(
                txn.read("outbox", [run_date]), "school_name", "left_anti"
            )
        if "outbox" not in txn or not pending.isEmpty():
            messages = composing.notices_to_messages(
                composing.with_body(pending, issues)
            )
            txn.append("outbox", _with_run_date(messages, run_date), "run_date")
        undeliverable = _with_run_date(notices.filter(~has_email), run_date)
        txn.replace_partitions("undeliverable", undeliverable, "run_date", [run_date])
    return txn


def store_totals(totals: DataFrame, output: str, run_date: date) -> Snapshot:
    """Write control totals to ``run_totals``, overwriting the ``run_date`` partition."""
    with publish(totals.sparkSession, output) as txn:
        txn.replace_partitions(
            "run_totals", _with_run_date(totals, run_date), "run_date", [run_date]
        )
    return txn


def backfill_weekly_review(
    issues: DataFrame,
    contacts: DataFrame,
    output: str,
    weeks: Collection[date] | None = None,
) -> Snapshot:
    """Backfill the ``weekly_review`` table, which is partitioned by week.

    A fingerprint of each week's issues is stored with it. By default, all new or changed weeks with
    issues are processed in one pass, so it is safe to run mid-week, after late claims or after an
    interruption. If ``weeks`` (Monday dates) is given, exactly those are rebuilt or cleared.
    """
    if any(week.weekday() for week in weeks or ()):
        raise ValueError("Name each week by its Monday")
    monday = week_monday("sale_date")
    issues = materialize(
        issues if weeks is None else issues.filter(monday.isin(list(weeks)))
    )
    fingerprint = F.concat_ws("/", F.count("*"), F.bit_xor(F.xxhash64(*issues.columns)))
    fingerprints = dict(issues.groupBy(monday).agg(fingerprint).collect())
    with publish(issues.sparkSession, output) as txn:
        stored_fingerprints = txn.notes.setdefault("weekly_review", {})
        if weeks is None:
            weeks = [
                week
                for week in fingerprints
                if fingerprints[week] != stored_fingerprints.get(str(week))
            ]
        review = composing.build_weekly_headings(
            issues.filter(monday.isin(list(weeks))), contacts
        )
        txn.replace_partitions("weekly_review", review, "week_monday", weeks)
        stored_fingerprints.update(
            {str(week): fingerprints.get(week) for week in weeks}
        )
    return txn


def _write_notices_draft(
    txn: Transaction, issues: DataFrame, contacts: DataFrame, run_date: date
) -> DataFrame:
    """Write the issues and their derived outputs. Return all headings, with or without addressee."""
    txn.replace("issues", issues)
    issues = txn.read("issues")
    headings = materialize(composing.build_notice_headings(issues, contacts, run_date))
    notices = headings.filter(composing.has_addressee())
    skipped = headings.filter(~composing.has_addressee()).select(*SKIPPED_COLUMNS)
    keyed_notices = notices.withColumn("document_key", document_key("document_name"))
    lines = composing.render_document_lines(keyed_notices, issues, "document_key")
    run_in_parallel(
        txn.spark,
        lambda: write_documents(lines, txn.new_folder("documents")),
        lambda: txn.replace("notices", keyed_notices),
        lambda: txn.replace("schools_without_contact", skipped),
    )
    return headings


def _with_run_date(df: DataFrame, run_date: date) -> DataFrame:
    return df.withColumn("run_date", F.lit(run_date))
