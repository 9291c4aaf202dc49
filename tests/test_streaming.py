"""Tests that streaming and batch results match, with failures injected before and after commits."""

from collections import Counter
from datetime import timedelta
from itertools import batched, chain
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.odd_rows import read_rows, write_rows
from tests.one_by_one import replay_access_requests
from trayline.commands import STREAMS
from trayline.plans.access.directory import Directory
from trayline.plans.access.requests import SYNC
from trayline.plans.defaults import RUN_TIME
from trayline.plans.programme import ProgrammeTables
from trayline.plans.sales.extract import COUNT_COLUMNS
from trayline.plans.statements import SqlStatementRegistry
from trayline.sources.store import Transaction, Snapshot, publish
from trayline.sources.tables import create_literal_df
from trayline.streaming import access, attendance, claims, logs, tills
from trayline.streaming.runner import read_parquet_stream

SQL = SqlStatementRegistry()
FAILURE_POINTS = [None, "before the commit", "after the commit", None]
SMALL_ROW_COUNT = 10
by_seq = itemgetter("seq")


@pytest.fixture
def data(spark, odd_dir):
    return ProgrammeTables(spark, odd_dir)


@pytest.fixture
def run(spark, odd_dir, tmp_path, output, stop_at_commit, monkeypatch):
    """Return a runner that streams tables in micro-batches, each sorted by an optional column.

    The logs are compacted in the third batch. The fourth has one row per table and must write at
    most ``SMALL_ROW_COUNT`` rows.
    """
    monkeypatch.setattr(logs, "BATCHES_PER_FOLD", 3)

    def run_micro_batches(start_query, **sort_columns):
        batches = {}
        for table, sort_column in sort_columns.items():
            rows = read_rows(odd_dir, table)
            rows = sorted(rows, key=itemgetter(sort_column)) if sort_column else rows
            batches[table] = chain(batched(rows[:-1], -(-len(rows) // 3)), [rows[-1:]])

        def process_available():
            streams = [
                read_parquet_stream(spark, tmp_path / table, table)
                for table in sort_columns
            ]
            start_query(*streams, output).awaitTermination()

        for batch_id, failure_point in enumerate(FAILURE_POINTS):
            for table, remaining in batches.items():
                write_rows(
                    tmp_path / table / f"{batch_id}.parquet",
                    table,
                    list(next(remaining)),
                )
            if failure_point:
                stop_at_commit(after=failure_point == "after the commit")
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    process_available()
            process_available()
        snapshot = Snapshot(spark, output)
        assert snapshot.version == len(FAILURE_POINTS) and len(snapshot.labels) == 1
        last_batch_files = Path(output).glob(
            f"*/run={snapshot.version:06d}-*/**/*.parquet"
        )
        assert (
            sum(pq.read_metadata(file).num_rows for file in last_batch_files)
            <= SMALL_ROW_COUNT
        )
        assert not any(
            "run=000001" in path for name in snapshot for path in snapshot.folders(name)
        )
        return snapshot

    return run_micro_batches


def test_streaming_audit_matches_batch_audit(run, data):
    def start_query(claims_stream, output_dir):
        return claims.start_audit(claims_stream, data.school_days, output_dir)

    snapshot = run(start_query, meal_claims=None)
    assert_same_rows(snapshot.read("issues").collect(), data.issues.collect())


def test_claims_are_deduplicated_across_batches(run, data):
    snapshot = run(claims.start_deduplication, meal_claims=None)
    cleaned_claims = data.claims.collect()
    rejected_seqs = {
        row.seq for row in cleaned_claims if None in (row.school_name, row.sale_date)
    }
    distinct_claims = {
        row[1:] for row in cleaned_claims if row.seq not in rejected_seqs
    }
    assert_same_rows(snapshot.read("claims").collect(), distinct_claims)
    assert sorted(
        row.seq for row in snapshot.read("rejected_claims").collect()
    ) == sorted(rejected_seqs)


def test_alerts_once_when_running_meal_total_exceeds_attendance(run, data, odd_dir):
    def start_query(claims_stream, output_dir):
        return claims.start_running_alerts(claims_stream, data.school_days, output_dir)

    line_counts = Counter()
    meal_totals = Counter()
    alerts = {}
    for claim in sorted(fetch_sql_rows(odd_dir, SQL["audited_claims"]), key=by_seq):
        key = claim["school_name"], claim["sale_date"], claim["meal_type"]
        line_counts[key] += 1
        meal_totals[key] += claim["total_meal_count"]
        if meal_totals[key] > claim["attendance"]:
            alert_values = (
                claim["seq"],
                line_counts[key],
                meal_totals[key],
                claim["attendance"],
            )
            alerts.setdefault(key, key + alert_values)
    assert_same_rows(
        run(start_query, meal_claims="seq").read("alerts").collect(), alerts.values()
    )


def test_upsert_keeps_highest_seq_per_feed_and_school_day(run, odd_dir):
    snapshot = run(attendance.start_upsert, attendance_feeds=None)
    latest = {}
    versions = Counter()
    rejected_count = 0
    for line in sorted(fetch_sql_rows(odd_dir, SQL["feed_lines"]), key=by_seq):
        key, membership = (line["feed"], line["school_name"], line["att_date"]), line[
            "membership"
        ]
        absent = None if line["absences"] is None else round(line["absences"])
        present = None if None in (membership, absent) else membership - absent
        versions[key] += 1
        rejected_count += None in key
        latest[key] = (*key, line["seq"], membership, absent, present, versions[key])
    expected = [row for key, row in latest.items() if None not in key]
    assert_same_rows(
        attendance.LATEST_ATTENDANCE_LOG.read(snapshot).collect(), expected
    )
    assert snapshot.read("rejected_lines").count() == rejected_count


def test_school_days_are_updated_by_late_claims_or_attendance(run, odd_dir):
    snapshot = run(
        attendance.start_two_sided_audit, meal_claims=None, attendance_feeds=None
    )
    excess_by_day = {}
    for claim in fetch_sql_rows(odd_dir, SQL["claim_audit_status"]):
        if claim["status"] not in ("no_name", "no_date"):
            meal_count, present = claim["total_meal_count"], claim["attendance"]
            excess = meal_count - present if claim["status"] == "over" else 0
            excess_by_day.setdefault(
                (claim["school_name"], claim["sale_date"], present), []
            ).append(excess)
    expected = [
        (school, day, len(excess), present, sum(map(bool, excess)), sum(excess))
        + ("waiting" if present is None else "over" if any(excess) else "clear",)
        for (school, day, present), excess in excess_by_day.items()
    ]
    assert_same_rows(attendance.SCHOOL_DAYS_LOG.read(snapshot).collect(), expected)


def test_hourly_counts_include_lines_arriving_before_or_after_header(
    run, data, odd_dir
):
    def start_query(headers_stream, lines_stream, output_dir):
        lookups = (data.sales.schools, data.sales.code_lists)
        return tills.start_hourly_counts(
            headers_stream, lines_stream, *lookups, output_dir
        )

    posted_at_by_sale = {
        row["person_sale_id"]: row["posted_at"]
        for row in read_rows(odd_dir, "person_sales")
    }
    hourly_counts = {}
    for row in fetch_sql_rows(odd_dir, SQL["person_extract_rows"]):
        hour = posted_at_by_sale[row["sale_id"]].replace(
            minute=0, second=0, microsecond=0
        )
        counts = hourly_counts.setdefault(
            (row["campus"], row["meal_type"], hour), Counter()
        )
        counts.update({name: row[name] for name in COUNT_COLUMNS})
    snapshot = run(start_query, person_sales=None, person_sales_detail=None)
    expected = [(*key, *counts.values()) for key, counts in hourly_counts.items()]
    assert_same_rows(tills.HOURLY_COUNTS_LOG.read(snapshot).collect(), expected)
    pending_sale_ids = {
        row.person_sale_id for row in tills.PENDING_LINES_LOG.read(snapshot).collect()
    }
    assert pending_sale_ids and pending_sale_ids.isdisjoint(posted_at_by_sale)


def test_sessions_span_batches(run, odd_dir):
    sessions, open_sessions = [], {}
    for sale in sorted(read_rows(odd_dir, "person_sales"), key=itemgetter("posted_at")):
        school, posted_at = sale["buyer_school_id"], sale["posted_at"]
        gap = (
            posted_at - open_sessions[school][-1]["posted_at"]
            if school in open_sessions
            else timedelta.max
        )
        if gap > timedelta(minutes=15):
            open_sessions[school] = []
            sessions.append((school, open_sessions[school]))
        open_sessions[school].append(sale)
    expected = [
        (school, sales[0]["posted_at"], sales[-1]["posted_at"], len(sales))
        + (
            sum(
                s["sale_date"] < s["posted_at"].date() for s in sales if s["sale_date"]
            ),
        )
        for school, sales in sessions
        if school is not None
    ]
    snapshot = run(tills.start_sessions, person_sales="posted_at")
    assert_same_rows(tills.read_all_sessions(snapshot).collect(), expected)


def test_streaming_sync_matches_sequential_replay(spark, run, data, odd_dir):
    initial_directory = Directory.read(spark, odd_dir)

    def start_query(requests_stream, output_dir):
        return access.start_sync(
            requests_stream, initial_directory, output_dir, clock=lambda: RUN_TIME
        )

    snapshot = run(start_query, access_requests="seq")
    accounts_df = access.read_current_directory(
        snapshot, initial_directory.roles
    ).accounts_with_roles()
    assert_same_rows(
        accounts_df.collect(), replay_access_requests(odd_dir).rows_with_roles()
    )
    rejected_df = SYNC.rejected(data.table("access_requests"))
    assert_same_rows(
        snapshot.read("rejected_requests").collect(), rejected_df.collect()
    )


def test_rejects_output_committed_by_another_query(spark, odd_dir, tmp_path, output):
    Transaction(spark, output).commit("another-query/0")
    write_rows(
        tmp_path / "inbox/0.parquet", "person_sales", read_rows(odd_dir, "person_sales")
    )
    query = tills.start_sessions(
        read_parquet_stream(spark, tmp_path / "inbox", "person_sales"), output
    )
    with pytest.raises(StreamingQueryException, match="progress folder is gone"):
        query.awaitTermination()


@pytest.mark.parametrize(
    "job, order",
    [("sessions", "posted_at"), ("claim-alerts", "seq"), ("access", "seq")],
)
def test_rejects_out_of_order_batch(spark, data, odd_dir, tmp_path, output, job, order):
    start_query, (table,), get_static_inputs = STREAMS[job]
    first, *_, last = sorted(read_rows(odd_dir, table), key=itemgetter(order))

    def process_row(row, filename):
        write_rows(tmp_path / table / filename, table, [row])
        stream = read_parquet_stream(spark, tmp_path / table, table)
        start_query(stream, *get_static_inputs(data), output).awaitTermination()

    process_row(last, "0.parquet")
    with pytest.raises(StreamingQueryException, match=f"has a {order} below"):
        process_row(first, "1.parquet")
    assert Snapshot(spark, output).version == 1


def test_log_compaction_limits_directory_count(spark, output, monkeypatch):
    monkeypatch.setattr(logs, "BATCHES_PER_FOLD", 2)
    totals_log = logs.LogTable("totals", logs.sum_by_key(["key"]))
    for batch in range(1, 14):
        with publish(spark, output) as txn:
            totals_log.add(
                txn,
                create_literal_df(spark, [(batch % 2, batch)], "key int, sum bigint"),
            )
        assert len(txn.folders("totals")) == batch.bit_count()
    assert sorted(totals_log.read(Snapshot(spark, output)).collect()) == [
        (0, 42),
        (1, 49),
    ]


@pytest.mark.parametrize("values", [[], [None], [1, 1, None, None, 2]])
def test_keys_are_counted_without_extra_scan(spark, monkeypatch, values):
    entries_df = create_literal_df(spark, [(1,), (3,), (None,)], "key int")
    keys_df = create_literal_df(spark, [(value,) for value in [*values, 0]], "key int")
    monkeypatch.setattr(
        type(keys_df), "count", lambda _: pytest.fail("The keys were read again")
    )
    key_set = logs.Keys.of(keys_df.repartition(2).filter("key IS DISTINCT FROM 0"))
    assert key_set.count == len(set(values))
    assert {row.key for row in key_set.pick(entries_df, "key").collect()} == {
        1,
        None,
    } & set(values)
