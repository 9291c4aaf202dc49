"""End-to-end tests for the CLI."""

from pathlib import Path

import pytest

from tests.odd_rows import read_rows, write_rows
from tests.sample_files import write_sample_files
from trayline.cli import main
from trayline.commands import STREAMED_TABLES, STREAMS
from trayline.sources.store import Snapshot


def run(*args):
    return main([str(arg) for arg in args])


def test_list_describes_reports_and_steps(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"over_claims", "whole_extract"} <= set(descriptions)


def test_file_commands_publish_and_print_output_paths(spark, tmp_path, output, capsys):
    files = write_sample_files(tmp_path / "input")
    feeds = [f"--feed={number}={path}" for number, path in files.feeds.items()]
    inputs = ["--sales", files.sales, "--contacts", files.contacts, *feeds]
    merge_rule = "3:Middle School:College Preparatory"
    options = ["--merge", merge_rule, "--run-date", "2024-06-16", "--output", output]
    assert run("audit", *inputs, *options) == 0
    documents_path = Snapshot(spark, output).path("documents")
    assert f"documents: {documents_path}" in capsys.readouterr().out
    assert len(list(Path(documents_path).glob("document_key=*"))) == 4

    assert run("clean-sales", "--sales", files.sales, "--output", output) == 0
    assert run("load-feeds", *feeds, "--output", output) == 0
    assert run("rewrite-dates", *feeds, "--output", output) == 0
    file_args = [
        "--file",
        files.sales,
        "--date-column",
        "SaleDate",
        "--records",
        "multi-line",
    ]
    assert run("rewrite-file-dates", *file_args, "--output", output) == 0
    assert run("show", "--output", output) == 0
    assert f"unused: {output}/cleaned_sales/" in capsys.readouterr().out


def test_audit_merges_only_the_listed_schools(spark, tmp_path, output):
    files = write_sample_files(tmp_path / "input")
    merge_list_path = tmp_path / "merges.csv"
    merge_list_path.write_text(
        "Feed,SchoolName,MergedName\n3,Elm Middle School,Fir Academy\n"
    )
    inputs = [
        "--sales",
        files.sales,
        "--contacts",
        files.contacts,
        f"--feed=3={files.feeds[3]}",
    ]
    options = [
        "--merge-list",
        merge_list_path,
        "--run-date",
        "2024-06-16",
        "--output",
        output,
    ]
    assert run("audit", *inputs, *options) == 0
    issues_df = Snapshot(spark, output).read("issues").select("seq", "attendance")
    assert sorted(issues_df.collect()) == [(9, 199), (10, 199), (11, 99)]


@pytest.mark.parametrize(
    "command, table",
    [
        ("extract --start 2024-04-17 --end 2024-04-19 --region nval", "report"),
        ("load-extract --posted-before 2024-04-15", "extract"),
        ("weekly-review --week 2024-04-15", "weekly_review"),
        ("add-exceptions --load april", "role_exceptions"),
        ("report --name over_claims", "result"),
        ("report --name claim_audit_status", "unaudited_claims"),
    ],
)
def test_table_commands_publish(spark, odd_dir, output, command, table):
    assert run(*command.split(), "--data", odd_dir, "--output", output) == 0
    assert table in Snapshot(spark, output)


def test_sync_can_start_from_previous_output(spark, odd_dir, output):
    path_args = ["--data", odd_dir, "--output", output]
    command = ["sync-access", *path_args, "--run-time", "2024-06-16 08:00"]
    assert run(*command) == 0
    user_count = Snapshot(spark, output).read("users").count()
    assert run(*command, "--previous", output) == 0
    assert Snapshot(spark, output).read("users").count() == user_count


@pytest.mark.parametrize("job", STREAMS)
def test_every_stream_can_be_started(spark, odd_dir, tmp_path, output, job):
    for table in STREAMS[job][1]:
        write_rows(tmp_path / table / "0.parquet", table, read_rows(odd_dir, table))
    path_args = ["--inbox", tmp_path, "--data", odd_dir, "--output", output]
    assert run("stream", "--job", job, *path_args) == 0
    assert len(Snapshot(spark, output).labels) == 1
    for name, table in STREAMED_TABLES.items():
        if table.name in Snapshot(spark, output):
            assert run("show", "--output", output, "--table", name) == 0


def test_invalid_arguments_print_error_messages(spark, odd_dir, output, capsys):
    assert (
        run("report", "--name", "over_claims", "--data", odd_dir, "--output", odd_dir)
        == 1
    )
    assert "overlaps" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run("extract", "--start", "2024-04-17", "--data", odd_dir, "--output", output)
    assert "--end" in capsys.readouterr().err
