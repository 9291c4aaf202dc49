"""Tests for the end-to-end compliance audit and the jobs that persist notices."""

import html
import re
from collections import defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.conftest import Stopped
from tests.sample_files import write_sample_files
from trayline.plans.attendance.consolidation import MergeRule
from trayline.plans.defaults import RUN_DATE
from trayline.plans.notices import jobs, queries, steps
from trayline.plans.notices.composing import NOTICE_COLUMNS
from trayline.plans.programme import ProgrammeTables
from trayline.plans.statements import SqlStatementRegistry
from trayline.sources.documents import read_document_lines
from trayline.sources.store import Snapshot
from trayline.sources.tables import MissingColumnsError

SQL = SqlStatementRegistry()
CELL_COLUMNS = (
    "school_name",
    "meal_type",
    "sale_date",
    "total_meal_count",
    "attendance",
    "meals_over",
)


def parse_table_cells(markup):
    rows = re.findall("<tr><td>(.*?)</td></tr>", markup, re.DOTALL)
    cells = [row.split("</td><td>") for row in rows]
    assert not any("<" in cell for row in cells for cell in row)
    return [[html.unescape(cell) for cell in row] for row in cells]


def expected_cells(data_dir):
    cells = defaultdict(list)
    for issue in sorted(
        fetch_sql_rows(data_dir, SQL["over_claims"]), key=lambda issue: issue["seq"]
    ):
        row = ["" if issue[name] is None else str(issue[name]) for name in CELL_COLUMNS]
        cells[issue["school_name"]].append(row)
    return cells


def documents(snapshot):
    """Return the text of each stored document, keyed by its name in the notices table."""
    names = dict(
        snapshot.read("notices").select("document_key", "document_name").collect()
    )
    files = list(Path(snapshot.path("documents")).glob("document_key=*/part-*"))
    assert len(files) == len(names)
    return {
        names[file.parent.name.partition("=")[2]]: file.read_bytes().decode()
        for file in files
    }


def concat_chunks_by_school(chunks_df):
    """Concatenate each school's chunks in order, ending each chunk with a newline."""
    texts = defaultdict(str)
    for school, _, text in sorted(chunks_df.collect()):
        texts[school] += text + "\n"
    return texts


@pytest.fixture
def files(tmp_path):
    return write_sample_files(tmp_path / "input")


def test_audit_detects_routes_and_stores_issues_from_dirty_input(spark, files, output):
    snapshot = jobs.run_compliance_audit(spark, files, output, RUN_DATE)

    report = jobs.issue_report(snapshot).orderBy("seq").collect()
    assert [
        (r.school_name[:5], r.line_no, r.attendance, r.meals_over) for r in report
    ] == [
        ("Alder", 1, 301, 69),
        ("Alder", 2, 322, 29),
        ("Alder", 3, 318, 61),
        ("Birch", 1, 249, 9),
        ("Birch", 2, 262, 20),
        ("Birch", 3, 245, 13),
        ("Cedar", 1, 301, 3),
        ("Dogwo", 1, 334, 3),
        ("Elm C", 1, 298, 1),
    ]
    assert {row.school_name[:5]: (row.to_email, row.cc_email) for row in report} == {
        "Alder": ("ana@example.org", "sam@example.org"),
        "Birch": ("ben@example.org", "max@example.org"),
        "Cedar": ("sam@example.org", "sam@example.org"),
        "Dogwo": ("dee@example.org", None),
        "Elm C": (None, None),
    }
    birch_subject = (
        "Weekly Claim Review Birch College Preparatory (2024-04-18 to 2024-04-24)"
    )
    assert (report[3].subject, report[-1].subject) == (birch_subject, None)
    assert set(documents(snapshot)) == {
        "email_preview_Alder College Preparatory_2024-04-15.html",
        "email_preview_Birch College Preparatory_2024-04-18.html",
        "email_preview_Cedar Academy_2024-04-16.html",
        "email_preview_Dogwood, East/West College Preparatory_2024-04-15.html",
    }
    skipped = snapshot.read("schools_without_contact").collect()
    assert skipped == [("Elm College Preparatory", "WEST", 1)]
    assert dict(snapshot.read("totals").collect()) == {
        "sales_loaded": 13,
        "contacts_loaded": 7,
        "feed_1_loaded": 4,
        "feed_2_loaded": 0,
        "feed_3_loaded": 2,
        "feed_5_loaded": 6,
        "attendance_consolidated": 11,
        "issues": 9,
        "schools_with_issues": 5,
        "notices": 4,
        "schools_without_contact": 1,
    }
    (merged_file,) = Path(snapshot.path("cleaned_feeds")).glob("feed=3/*.csv")
    _, record = merged_file.read_text().splitlines()
    assert record == "5\tElm College Preparatory\t2024-04-15\t300\t2\t298"


def test_audit_is_atomic_and_idempotent(spark, files, output, stop_at_commit):
    original_docs = documents(jobs.run_compliance_audit(spark, files, output, RUN_DATE))
    stop_at_commit()
    with pytest.raises(Stopped):
        jobs.run_compliance_audit(
            spark, files, output, date(2025, 1, 1), MergeRule(feed=9)
        )
    assert documents(Snapshot(spark, output)) == original_docs
    rerun = jobs.run_compliance_audit(spark, files, output, RUN_DATE)
    assert documents(rerun) == original_docs and rerun.read("issues").count() == 9


def test_audit_runs_on_remote_file_system(spark, files, remote):
    feeds = {
        feed: f"{remote}/input/{Path(path).name}" for feed, path in files.feeds.items()
    }
    files = jobs.AuditFiles(
        f"{remote}/input/sales.csv", f"{remote}/input/contacts.csv", feeds
    )
    jobs.run_compliance_audit(spark, files, f"{remote}/output", RUN_DATE)
    snapshot = Snapshot(spark, f"{remote}/output")
    keys_df = (
        read_document_lines(spark, snapshot.path("documents"))
        .select("document_key")
        .distinct()
    )
    assert_same_rows(
        keys_df.collect(), snapshot.read("notices").select("document_key").collect()
    )
    assert keys_df.count() == 4


def test_audit_without_feeds_finds_no_issues(spark, files, output):
    snapshot = jobs.run_compliance_audit(
        spark, replace(files, feeds={}), output, RUN_DATE
    )
    assert jobs.issue_report(snapshot).isEmpty() and documents(snapshot) == {}


def test_totals_count_empty_duplicate_and_invalid_date_rows(spark, files, output):
    # Synthetic input with empty rows, duplicates and unparseable dates.
    sales = "Seq,Campus,Site,Region,SaleDate,MealType,TotalMealCount\n1,,,,,,\n"
    Path(files.sales).write_text(sales + "2,Elm,Academy,WEST,never,Lunch,5\n" * 2)
    Path(files.contacts).write_text("Seq,Name,Email,Campus,Region,JobTitle\n")
    header = "SEQ\tSCHOOLNAME\tATTDATE\tMEMBERSHIP\tABSENCES\n"
    to_merge = (
        "1\tElm Middle School\t2024-04-15\t9\t1\n" * 2
        + "2\tElm Middle School\tnever\t9\t1\n"
    )
    Path(files.feeds[3]).write_text(header + to_merge + "3\t\t\t\t\n")
    Path(files.feeds[1]).write_text(header)
    feeds = {feed: files.feeds[feed] for feed in (1, 2, 3)}

    snapshot = jobs.run_compliance_audit(
        spark, replace(files, feeds=feeds), output, RUN_DATE
    )
    totals = dict(snapshot.read("totals").collect())
    assert len(totals) == 10 and {
        metric: count for metric, count in totals.items() if count
    } == {
        "sales_loaded": 3,
        "feed_3_loaded": 4,
        "attendance_consolidated": 2,
    }
    snapshot = jobs.run_compliance_audit(
        spark, replace(files, feeds={2: feeds[2]}), output, RUN_DATE
    )
    totals = dict(snapshot.read("totals").collect())
    assert (totals["feed_2_loaded"], totals["attendance_consolidated"]) == (0, 0)


def test_audit_rejects_invalid_inputs_before_writing(spark, files, output):
    for missing_input in ({"sales": files.feeds[2]}, {"contacts": files.feeds[2]}):
        with pytest.raises(FileNotFoundError):
            jobs.run_compliance_audit(
                spark, replace(files, **missing_input), output, RUN_DATE
            )
    with pytest.raises(ValueError, match="overlaps"):
        jobs.run_compliance_audit(spark, files, files.sales, RUN_DATE)
    Path(files.feeds[2]).write_text("SCHOOLNAME\tATTDATE\tMEMBERSHIP\n")
    with pytest.raises(MissingColumnsError, match="absences"):
        jobs.run_compliance_audit(spark, files, output, RUN_DATE)
    assert not Path(output).exists()


def test_notices_have_expected_content_and_match_stored_documents(
    spark, data_dir, output
):
    notices = queries.claim_notices(spark, data_dir, output=output).collect()
    headers = fetch_sql_rows(data_dir, SQL["addressed_notices"])
    expected = [[header[name] for name in NOTICE_COLUMNS] for header in headers]
    assert_same_rows([notice[:-1] for notice in notices], expected)

    cells = expected_cells(data_dir)
    for notice in notices:
        assert parse_table_cells(notice.body) == cells[notice.school_name]
        assert f"Hello {html.escape(notice.to_name)}," in notice.body
        assert (
            "2024-06-23 at 8:00 A.M." in notice.body and notice.body.count("<li>") == 4
        )
        cc_names = re.findall("<p>cc: (.*)</p>", notice.body)
        assert cc_names == ([html.escape(notice.cc_name)] if notice.cc_name else [])
    bodies = {notice.school_name: notice.body for notice in notices}
    assert sorted(documents(Snapshot(spark, output)).values()) == sorted(
        bodies.values()
    )
    assert concat_chunks_by_school(steps.notice_bodies(spark, data_dir)) == bodies


def test_issue_rows_preserve_sales_file_order(spark, odd_dir):
    tables = concat_chunks_by_school(steps.issue_table_rows(spark, odd_dir)).items()
    assert {
        school: parse_table_cells(rows) for school, rows in tables
    } == expected_cells(odd_dir)


def test_rerun_overwrites_documents(spark, odd_dir, empty_dir, output):
    queries.claim_notices(spark, odd_dir, output=output)
    queries.claim_notices(spark, empty_dir, output=output)
    assert documents(Snapshot(spark, output)) == {}


def test_outbox_queues_each_message_once_per_run_date(spark, data_dir, output):
    notices = queries.claim_notices(spark, data_dir).collect()
    expected = [
        (
            n.school_name,
            n.to_email,
            n.cc_email,
            ",".join(filter(None, [n.to_email, n.cc_email])),
        )
        + (n.subject, n.body)
        for n in notices
        if n.to_email
    ]
    for _ in range(2):
        assert_same_rows(
            queries.notice_outbox(spark, data_dir, output=output).collect(), expected
        )
    assert Snapshot(spark, output).read("undeliverable").count() == len(notices) - len(
        expected
    )
    queries.notice_outbox(spark, data_dir, run_date=date(2024, 6, 23), output=output)
    assert Snapshot(spark, output).read("outbox").count() == 2 * len(expected)


def test_totals_overwrite_only_their_run_date(spark, odd_dir, empty_dir, output):
    queries.audit_run_summary(spark, odd_dir, run_date=date(2024, 6, 9), output=output)
    queries.audit_run_summary(spark, odd_dir, output=output)
    queries.audit_run_summary(spark, empty_dir, output=output)
    sales_totals_df = (
        Snapshot(spark, output).read("run_totals").filter("metric = 'sales_loaded'")
    )
    counts = dict(sales_totals_df.select("run_date", "row_count").collect())
    assert counts == {date(2024, 6, 9): 900, RUN_DATE: 0}


def test_backfill_resumes_and_can_reprocess_a_single_week(spark, odd_dir, output):
    tables = ProgrammeTables(spark, odd_dir)
    week = date(2024, 4, 1)
    early_issues_df = tables.issues.filter("sale_date < '2024-04-08'")
    partial = jobs.backfill_weekly_review(early_issues_df, tables.contacts, output)
    complete = jobs.backfill_weekly_review(tables.issues, tables.contacts, output)
    assert set(partial.folders("weekly_review")) < set(
        complete.folders("weekly_review")
    )
    assert_matches_sql(
        complete.read("weekly_review"), odd_dir, SQL["weekly_claim_review"]
    )

    cleared = jobs.backfill_weekly_review(
        early_issues_df.limit(0), tables.contacts, output, [week]
    )
    assert complete.partitions("weekly_review") - cleared.partitions(
        "weekly_review"
    ) == {week}
    assert set(cleared.folders("weekly_review")) < set(
        complete.folders("weekly_review")
    )
    with pytest.raises(ValueError, match="Monday"):
        jobs.backfill_weekly_review(
            early_issues_df, tables.contacts, output, [date(2024, 4, 2)]
        )


def test_backfill_reprocesses_partially_reviewed_week(spark, odd_dir, output):
    tables = ProgrammeTables(spark, odd_dir)
    assert tables.issues.filter("sale_date = '2024-04-18'").count() > 0
    through_wednesday_df = tables.issues.filter("sale_date < '2024-04-18'")
    jobs.backfill_weekly_review(through_wednesday_df, tables.contacts, output)
    complete = jobs.backfill_weekly_review(tables.issues, tables.contacts, output)
    assert_matches_sql(
        complete.read("weekly_review"), odd_dir, SQL["weekly_claim_review"]
    )
