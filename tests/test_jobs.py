"""Tests for the outputs the attendance, claim and sales jobs write besides the rows they return."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.conftest import Stopped
from tests.odd_rows import generate_edge_case_tables, read_rows, write_tables
from tests.sample_files import write_sample_files
from trayline.functions.dates import LoadWindow, load_windows
from trayline.plans.attendance import jobs as attendance_jobs
from trayline.plans.attendance.consolidation import (
    MergeList,
    MergeRule,
    consolidate_feeds,
    merge_schools,
)
from trayline.plans.attendance.feeds import read_feeds
from trayline.plans.attendance.queries import (
    consolidate_attendance,
    merge_listed_schools,
)
from trayline.plans.attendance.steps import lines_to_merge
from trayline.plans.claims import jobs as claim_jobs
from trayline.plans.claims.queries import claim_audit_status
from trayline.plans.sales import jobs as sales_jobs
from trayline.plans.sales import queries as sales_queries
from trayline.plans.sales.extract import EXTRACT_COLUMNS
from trayline.plans.sales.tables import MissingDateError, Period, SalesTables
from trayline.plans.statements import SqlStatementRegistry
from trayline.sources.delimited import COMMA, TAB, Records
from trayline.sources.store import Snapshot
from trayline.sources.tables import MissingColumnsError, create_literal_df, read_table

SQL = SqlStatementRegistry()
MERGE_LIST_SCHEMA = "feed int, school_name string, merged_name string"


def read_csv_lines(directory):
    return [file.read_text().splitlines() for file in Path(directory).glob("*.csv")]


def test_merge_rule_is_configurable(spark):
    names = ["Elm Middle School", "Elm College Prep", "Elm ACADEMY"]
    feeds_df = spark.createDataFrame(
        [(seq, 7, name, "2024-04-15", 100, 1.75) for seq, name in enumerate(names)],
        ["seq", "feed", "school_name", "att_date", "membership", "absences"],
    )
    merged_df = consolidate_feeds(
        feeds_df, MergeRule(7, " Middle School", " College Prep")
    )
    attendance_by_school = dict(merged_df.select("school_name", "attendance").collect())
    assert attendance_by_school == {"Elm College Prep": 196, "Elm ACADEMY": 98}
    with pytest.raises(MissingColumnsError, match="membership"):
        consolidate_feeds(feeds_df.drop("membership"))


def test_merge_list_merges_only_listed_schools_per_feed(spark):
    rows = [
        (1, "Elm Low"),
        (1, "Elm High"),
        (1, "Oak Low"),
        (2, "Elm Low"),
        (3, "Elm Low"),
    ]
    feeds_df = spark.createDataFrame(
        [
            (seq, feed, name, "2024-04-15", 100, 1.25)
            for seq, (feed, name) in enumerate(rows)
        ],
        ["seq", "feed", "school_name", "att_date", "membership", "absences"],
    )
    entries = [(1, "Elm Low", "Elm"), (1, "Elm High", "Elm"), (2, "Elm Low", "Elm")] * 2
    merged_df = merge_schools(
        feeds_df, MergeList(create_literal_df(spark, entries, MERGE_LIST_SCHEMA))
    )
    assert sorted(
        merged_df.select("seq", "school_name", "attendance", "line_count").collect()
    ) == [
        (0, "Elm", 198, 2),
        (2, "Oak Low", 99, 1),
        (3, "Elm", 99, 1),
        (4, "Elm Low", 99, 1),
    ]
    conflicting_merges = MergeList(
        create_literal_df(spark, [*entries, (1, "Elm Low", "Oak")], MERGE_LIST_SCHEMA)
    )
    with pytest.raises(Exception, match="Two merged names are listed for Elm Low"):
        merge_schools(feeds_df, conflicting_merges).collect()


def test_lines_to_merge_flags_listed_schools(spark, odd_dir):
    merges = MergeList(
        create_literal_df(spark, [(5, "Oak Academy", "Oak")], MERGE_LIST_SCHEMA)
    )
    flagged_df = lines_to_merge(spark, odd_dir, merges=merges).select(
        "seq", "is_merged"
    )
    assert dict(flagged_df.collect()) == {
        row["seq"]: (row["feed"], row["school_name"]) == (5, "Oak Academy")
        for row in read_rows(odd_dir, "attendance_feeds")
    }


@pytest.mark.parametrize("query", [consolidate_attendance, merge_listed_schools])
@pytest.mark.parametrize("column", ["membership", "absences"])
def test_rejects_feed_table_missing_count_column(spark, tmp_path, query, column):
    data_dir = write_tables(tmp_path, generate_edge_case_tables(seed=1))
    feeds_path = tmp_path / "attendance_feeds.parquet"
    pq.write_table(pq.read_table(feeds_path).drop_columns(column), feeds_path)
    with pytest.raises(MissingColumnsError, match=column):
        query(spark, data_dir)


def test_rejects_feed_with_wrong_delimiter(spark, tmp_path, output):
    (tmp_path / "feed.txt").write_text(
        "SCHOOLNAME,ATTDATE,MEMBERSHIP\nOak,2024-04-15,5\n"
    )
    with pytest.raises(MissingColumnsError, match="no known column"):
        attendance_jobs.load_feeds(spark, {1: str(tmp_path / "feed.txt")}, output)


def test_feeds_without_seq_are_numbered_after_max_existing_seq(spark, tmp_path):
    paths = write_sample_files(tmp_path / "in").feeds
    Path(paths[2]).write_text(
        "SEQ\tSCHOOLNAME\tATTDATE\tMEMBERSHIP\tABSENCES\n3\tOak\t\t\t\n"
    )
    lines_df = read_feeds(spark, paths).lines.select("seq", "feed")
    assert sorted(lines_df.collect()) == list(
        enumerate([2] + [1] * 4 + [3] * 2 + [5] * 6, 3)
    )


@pytest.mark.parametrize(
    "records, rewritten",
    [
        ("", ""),
        (
            '007,4/15/2024,1," a ""b"", c ",4/15/2024,\n,soon,,,,\n',
            '007\t2024-04-15\t1\t" a ""b"", c "\t4/15/2024\t\n""\t\t\t\t\t\n',
        ),
    ],
)
def test_rewrite_file_dates_changes_only_date_column(
    spark, tmp_path, records, rewritten
):
    header = "SCHOOLID, Day,Qty.Sold,Note,note,\n"
    path = tmp_path / "any.csv"
    path.write_text(header + records)
    for delimiter, name in ((COMMA, "once"), (TAB, "twice")):
        path = attendance_jobs.rewrite_file_dates(
            spark, path, delimiter, "Day", tmp_path / name
        )
        (file,) = Path(path).glob("part-*")
        assert file.read_text() == header.replace(",", "\t") + rewritten


def test_rewrite_file_dates_validates_arguments_before_writing(spark, tmp_path, output):
    sales_path = write_sample_files(tmp_path / "in").sales
    with pytest.raises(MissingColumnsError, match="Day"):
        attendance_jobs.rewrite_file_dates(spark, sales_path, COMMA, "Day", output)
    with pytest.raises(FileNotFoundError):
        attendance_jobs.rewrite_file_dates(
            spark, f"{sales_path}.old", COMMA, "SaleDate", output
        )
    with pytest.raises(ValueError, match="overlaps"):
        attendance_jobs.rewrite_file_dates(
            spark, sales_path, COMMA, "SaleDate", sales_path
        )
    assert not Path(output).exists()


def test_load_feeds_reports_missing_feed(spark, tmp_path, output):
    snapshot = attendance_jobs.load_feeds(
        spark, write_sample_files(tmp_path / "in").feeds, output
    )
    report = snapshot.read("load_report").drop("path").collect()
    assert report == [(1, True, 4), (2, False, 0), (3, True, 2), (5, True, 6)]


def test_rewrite_dates_is_idempotent(spark, odd_dir, tmp_path):
    feeds_df = read_table(spark, odd_dir, "attendance_feeds")
    first_paths = attendance_jobs.store_with_iso_dates(feeds_df, str(tmp_path / "once"))
    mode = Records.AS_WRITTEN
    second_paths = attendance_jobs.rewrite_dates(
        spark, first_paths, str(tmp_path / "twice"), records=mode
    )
    assert_same_rows(
        *(
            read_feeds(spark, paths, mode).lines.collect()
            for paths in (first_paths, second_paths)
        )
    )
    with pytest.raises(ValueError, match="overlaps"):
        attendance_jobs.rewrite_dates(spark, first_paths, first_paths[3])


def test_every_feed_line_is_either_clean_or_quarantined(spark, odd_dir, output):
    feeds_df = read_table(spark, odd_dir, "attendance_feeds")
    snapshot = attendance_jobs.quarantine_bad_lines(feeds_df, output)
    quarantined_df = snapshot.read("quarantined_lines")
    combined_df = snapshot.read("clean_lines").union(
        quarantined_df.drop("broken_rules")
    )
    assert_same_rows(combined_df.collect(), feeds_df.collect())
    total_violations = quarantined_df.agg(F.sum(F.size("broken_rules"))).first()
    assert snapshot.read("rule_counts").agg(F.sum("count")).first() == total_violations


def test_clean_sales_file_overwrites_previous_output(spark, tmp_path, output):
    sales_path = write_sample_files(tmp_path / "in").sales
    for _ in range(2):
        assert claim_jobs.clean_sales_file(spark, sales_path, output).count() == 13
    ((header, first_row, *_),) = read_csv_lines(
        Snapshot(spark, output).path("cleaned_sales")
    )
    assert header == "seq,school_name,region,sale_date,meal_type,total_meal_count"
    assert first_row == "1,Alder College Preparatory,SOUTH,2024-04-15,Lunch,370"


def test_unaudited_claims_are_written_to_separate_table(spark, odd_dir, output):
    claims = claim_audit_status(spark, odd_dir, output=output).collect()
    unaudited = [claim for claim in claims if claim.status not in ("over", "within")]
    assert_same_rows(
        Snapshot(spark, output).read("unaudited_claims").collect(), unaudited
    )


def test_extract_requires_both_dates_before_reading(spark, tmp_path):
    for missing_arg in ("start", "end"):
        with pytest.raises(MissingDateError):
            sales_queries.sales_extract(
                spark, str(tmp_path / "absent"), **{missing_arg: None}
            )


def test_period_end_date_is_inclusive(spark):
    sales_df = spark.createDataFrame(
        [(datetime(2024, 4, 19, 10),)], "sold timestamp_ntz"
    )
    assert (
        sales_df.filter(
            Period(date(2024, 4, 17), date(2024, 4, 19)).covers("sold")
        ).count()
        == 1
    )


def test_region_filter_is_case_insensitive_and_empty_for_unknown_region(spark, odd_dir):
    lowercase_df = sales_queries.sales_extract_region(spark, odd_dir, region="nval")
    assert_matches_sql(lowercase_df, odd_dir, SQL["sales_extract_region"])
    assert sales_queries.sales_extract_region(spark, odd_dir, region="NVAL ").isEmpty()


def test_reports_are_written_only_for_accepted_calls(spark, small_dir, output):
    calls = sales_queries.sales_extract_calls(spark, small_dir, output=output).collect()
    snapshot = Snapshot(spark, output)
    assert not Path(output, "report_3").exists()
    for call in (call for call in calls if call.status == "ok"):
        files = read_csv_lines(snapshot.path(f"report_{call.call_no}"))
        assert {lines[0] for lines in files} == {",".join(EXTRACT_COLUMNS)}
        assert sum(len(lines) - 1 for lines in files) == call.row_count


def test_batch_of_only_invalid_calls_returns_rejected_status(spark, odd_dir):
    calls = {9: sales_jobs.ExtractCall(None, None, None)}
    (result,) = sales_queries.sales_extract_calls(spark, odd_dir, calls=calls).collect()
    assert (result.call_no, result.status, result.row_count) == (9, "rejected", None)


def test_load_extract_is_restartable_and_idempotent(
    spark, odd_dir, output, stop_at_commit
):
    tables = SalesTables.read(spark, odd_dir)
    first_window, second_window = load_windows([datetime(2024, 4, 17)])
    initial_files = set(
        sales_jobs.load_extract(tables, first_window, output)
        .read("extract")
        .inputFiles()
    )
    stop_at_commit()
    with pytest.raises(Stopped):
        sales_jobs.load_extract(tables, second_window, output)
    for window in (second_window, second_window, first_window):
        snapshot = sales_jobs.load_extract(tables, window, output)

    assert snapshot.labels == [first_window.label, second_window.label]
    assert initial_files < set(snapshot.read("extract").inputFiles())
    assert_matches_sql(snapshot.read("extract"), odd_dir, SQL["whole_extract"])
    with pytest.raises(ValueError, match="overlaps"):
        sales_jobs.load_extract(tables, LoadWindow(end=datetime(2024, 4, 2)), output)


def test_dashboard_tables_are_consistent(spark, odd_dir, output):
    facts_df = sales_queries.meal_insights_dataset(spark, odd_dir, output=output)
    snapshot = Snapshot(spark, output)
    totals = {
        snapshot.read(table).agg(F.sum("total_meal_count")).first()[0]
        for table in ("meal_facts", "regional_weeks", "menu_months")
    }
    assert len(totals) == 1
    assert (
        snapshot.read("dates").count()
        == facts_df.select("sale_date").distinct().count()
    )
    sites_df = facts_df.select("campus", "site", "region", "state").distinct()
    assert snapshot.read("schools").count() == sites_df.count()
