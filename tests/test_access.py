"""Tests for batch sync parity with the sequential reference, and for persisted job output."""

from collections import Counter
from datetime import date

import pytest

from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.conftest import Stopped
from tests.odd_rows import (
    code_lists,
    generate_edge_case_tables,
    read_rows,
    write_tables,
)
from tests.one_by_one import SYNC_TIME, OneByOne, replay_access_requests
from trayline.operators.ordered import GROUP_ROWS_SETTING
from trayline.plans.access import jobs, queries, steps
from trayline.plans.access.directory import Directory
from trayline.plans.defaults import RUN_DATE, RUN_TIME
from trayline.plans.statements import SqlStatementRegistry
from trayline.sources.store import Snapshot
from trayline.sources.tables import read_table

CAFETERIA = 501
SUPPORT = 502
AGENT = 503
NO_ACCESS = 504

# Synthetic test user and email address.
EMAIL = "robin@example.org"


def request(seq, name, title, email=EMAIL):
    values = {"display_name": name, "email": email, "job_title": title}
    return {"seq": seq, "request_type": "sync", **values}


def write_data_dir(tmp_path, **tables):
    return write_tables(tmp_path / "data", {"code_lists": code_lists(), **tables})


@pytest.fixture(params=["whole groups", "groups cut and salted"])
def either_way(request, configure):
    if request.param != "whole groups":
        configure({GROUP_ROWS_SETTING: "2"})
        request.getfixturevalue("salt_everything")


JOB_HISTORY_REQUESTS = [
    request(1, "Robin", "Cafeteria Manager"),
    request(2, "Robin Vale", "Cafeteria Manager"),
    request(3, "Robin Vale", "Special Diet Manager"),
    {"seq": 4, "request_type": "exception", "email": EMAIL, "role_id": SUPPORT},
    request(5, "Robin Vale", "Regional Manager"),
]


@pytest.mark.parametrize(
    "count, name, title, role",
    [
        (1, "Robin", "Cafeteria Manager", CAFETERIA),
        (2, "Robin Vale", "Cafeteria Manager", CAFETERIA),
        (3, "Robin Vale", "Special Diet Manager", AGENT),
        (5, "Robin Vale", "Regional Manager", AGENT),
    ],
)
def test_sync_upserts_user_and_retains_agent_role(
    spark, tmp_path, count, name, title, role
):
    result_df = queries.sync_user_access(
        spark, write_data_dir(tmp_path, access_requests=JOB_HISTORY_REQUESTS[:count])
    )
    assert result_df.collect() == [(1, name, EMAIL, title, SYNC_TIME, 1, role)]


def test_nulls_skip_field_updates_but_null_title_revokes_access(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path,
        app_users=[{"user_id": 1, "email": EMAIL, "job_title": "Cafeteria Manager"}],
        role_assignments=[
            {"role_assignment_id": 1, "role_id": CAFETERIA, "user_id": 1}
        ],
        access_requests=[request(1, "Robin", None, EMAIL.upper())],
    )
    expected = (1, None, EMAIL, "Cafeteria Manager", None, 1, NO_ACCESS)
    assert queries.sync_user_access(spark, input_dir).collect() == [expected]


def test_new_user_does_not_inherit_deleted_user_roles(spark, tmp_path, output):
    input_dir = write_data_dir(
        tmp_path,
        role_assignments=[{"role_assignment_id": 7, "role_id": AGENT, "user_id": 1}],
        access_requests=[
            request(1, "Robin", "Cook"),
            request(2, "Robin", "Cafeteria Manager"),
        ],
    )
    requests_df, directory = read_table(
        spark, input_dir, "access_requests"
    ), Directory.read(spark, input_dir)
    for seq in (1, 2):
        directory = jobs.sync_directory(
            requests_df.filter(f"seq = {seq}"), directory, output, RUN_TIME
        )
    assert [row[-2:] for row in directory.accounts_with_roles().collect()] == [
        (8, CAFETERIA)
    ]
    assignments = sorted(directory.assignments.collect())
    assert assignments == [(7, AGENT, 1, True), (8, CAFETERIA, 1, False)]


def test_assignments_stay_orphaned_when_output_is_reused_as_input(
    spark, tmp_path, output
):
    input_dir = write_data_dir(
        tmp_path,
        role_assignments=[{"role_assignment_id": 7, "role_id": AGENT, "user_id": 1}],
        access_requests=[request(1, "Robin", "Cafeteria Manager")],
    )
    first_run_rows = queries.sync_user_access(spark, input_dir, output=output).collect()
    snapshot = Snapshot(spark, output)
    rerun_dir = tmp_path / "later"
    rerun_dir.mkdir()
    (rerun_dir / "app_users.parquet").symlink_to(snapshot.path("users"))
    (rerun_dir / "role_assignments.parquet").symlink_to(
        snapshot.path("role_assignments")
    )
    for name in ("code_lists", "access_requests"):
        (rerun_dir / f"{name}.parquet").symlink_to(f"{input_dir}/{name}.parquet")
    assert queries.sync_user_access(spark, str(rerun_dir)).collect() == first_run_rows
    assert [row[-2:] for row in first_run_rows] == [(8, CAFETERIA)]


def test_batch_sync_matches_sequential_reference(spark, data_dir, either_way):
    result_df = queries.sync_user_access(spark, data_dir)
    assert_same_rows(
        result_df.collect(), replay_access_requests(data_dir).rows_with_roles()
    )


@pytest.mark.parametrize(
    "seed, absent", [(2, "No Access"), (3, "Agent"), (4, "Cafeteria Manager")]
)
def test_missing_role_is_reported_and_never_assigned(
    spark, tmp_path, output, seed, absent
):
    codes = [
        code for code in code_lists() if (code["label"] or "").lower() != absent.lower()
    ]
    input_dir = write_tables(
        tmp_path / "data", generate_edge_case_tables(seed) | {"code_lists": codes}
    )
    result_df = queries.sync_user_access(spark, input_dir, output=output)
    assert_same_rows(
        result_df.collect(), replay_access_requests(input_dir).rows_with_roles()
    )
    assert Snapshot(spark, output).read("missing_roles").collect() == [(absent,)]


def test_sync_steps_match_sequential_reference(spark, odd_dir):
    expected = replay_access_requests(odd_dir)
    existing = [account for account in expected.accounts.values() if not account.is_new]
    inserted = [account for account in expected.accounts.values() if account.is_new]

    def get_assignments(accounts):
        return [
            (*item, account.user_id)
            for account in accounts
            for item in account.roles.items()
        ]

    def run_step(step):
        return step(spark, odd_dir).drop("owner_deleted").collect()

    assert_same_rows(
        run_step(steps.updated_users), [account.row for account in existing]
    )
    assert_same_rows(
        run_step(steps.inserted_users), [account.row for account in inserted]
    )
    assert_same_rows(
        run_step(steps.updated_assignments),
        get_assignments(existing) + expected.ownerless,
    )
    assert_same_rows(run_step(steps.inserted_assignments), get_assignments(inserted))
    modified_times = [
        (account.user_id, account.modified_on) for account in existing + inserted
    ]
    assert_same_rows(run_step(steps.modification_stamps), modified_times)


def test_change_log_records_each_request_once_across_reruns(
    spark, data_dir, output, either_way
):
    queries.access_change_log(spark, data_dir, output=output)
    rerun_df = queries.access_change_log(spark, data_dir, output=output)
    assert_same_rows(rerun_df.collect(), replay_access_requests(data_dir).log)


def test_title_history_includes_every_version(spark, data_dir, either_way):
    expected = []
    for account in replay_access_requests(data_dir).accounts.values():
        to_seqs = [from_seq for _, _, from_seq in account.versions[1:]] + [None]
        for version_number, (version, to_seq) in enumerate(
            zip(account.versions, to_seqs), 1
        ):
            expected.append((account.user_id, version_number, *version, to_seq))
    assert_same_rows(queries.user_title_history(spark, data_dir).collect(), expected)


def test_role_transition_counts_cover_all_users_after_sync(spark, data_dir):
    before = OneByOne(data_dir)
    after = replay_access_requests(data_dir)

    def get_role_label(account):
        if account is None or not account.roles:
            return "(none)"
        label = before.labels.get(account.first_role)
        return "(unknown)" if label is None else label

    transitions = Counter(
        (
            account.is_new,
            get_role_label(before.accounts.get(user_id)),
            get_role_label(account),
        )
        for user_id, account in after.accounts.items()
    )
    result_df = queries.role_transition_counts(spark, data_dir)
    assert_same_rows(
        result_df.collect(), [(*key, count) for key, count in transitions.items()]
    )


def test_latest_active_exception_overrides_assigned_role(spark, data_dir):
    exceptions = fetch_sql_rows(
        data_dir, SqlStatementRegistry()["append_role_exceptions"]
    )
    active_by_email = {
        entry["email"].lower(): (entry["exception_id"], entry["role_id"])
        for entry in sorted(exceptions, key=lambda entry: entry["exception_id"])
        if (entry["expiration_date"] or date.max) >= RUN_DATE
    }
    expected = [
        (account.user_id, account.first_role)
        + active_by_email.get(
            account.email and account.email.lower(), (None, account.first_role)
        )
        for account in replay_access_requests(data_dir).accounts.values()
    ]
    assert_same_rows(queries.effective_roles(spark, data_dir).collect(), expected)


def test_contacts_are_provisioned_like_requests(spark, data_dir):
    requests = [
        request(
            row["seq"],
            row["name"] or None,
            row["job_title"] or None,
            row["email"] or None,
        )
        for row in read_rows(data_dir, "contacts")
    ]
    accounts = OneByOne(data_dir).apply_all(requests).accounts.values()
    expected = [
        row
        for account in accounts
        if account.requested
        for row in account.rows_with_roles
    ]
    assert_same_rows(
        queries.sync_access_from_contacts(spark, data_dir).collect(), expected
    )


def test_rejected_requests_are_stored_with_reason(spark, tmp_path, output):
    requests = [
        request(1, "Robin", "Cook", None),
        request(2, "é" * 101, "Cook"),
        request(3, "é" * 100, "Cook"),
    ]
    queries.sync_user_access(
        spark, write_data_dir(tmp_path, access_requests=requests), output=output
    )
    rejected_df = (
        Snapshot(spark, output).read("rejected_requests").select("seq", "reason")
    )
    assert sorted(rejected_df.collect()) == [
        (1, "email_missing"),
        (2, "display_name_too_long"),
    ]


def test_interrupted_sync_leaves_both_tables_unchanged(
    spark, tmp_path, output, stop_at_commit
):
    initial_dir = write_data_dir(
        tmp_path / "first", access_requests=JOB_HISTORY_REQUESTS[:1]
    )
    queries.sync_user_access(spark, initial_dir, output=output)
    stop_at_commit()
    with pytest.raises(Stopped):
        queries.sync_user_access(
            spark,
            write_data_dir(tmp_path, access_requests=JOB_HISTORY_REQUESTS),
            output=output,
        )
    snapshot = Snapshot(spark, output)
    assert snapshot.read("users").first().display_name == "Robin"
    assert snapshot.read("role_assignments").first().role_id == CAFETERIA


def test_append_role_exceptions_is_idempotent_on_retry(
    spark, odd_dir, output, stop_at_commit
):
    for after_commit in (False, True):
        stop_at_commit(after_commit)
        with pytest.raises(Stopped):
            queries.append_role_exceptions(spark, odd_dir, output=output)
    actual = queries.append_role_exceptions(spark, odd_dir, output=output).collect()
    expected = fetch_sql_rows(odd_dir, SqlStatementRegistry()["append_role_exceptions"])
    assert_same_rows(actual, [row.values() for row in expected])
    request_count = sum(
        row["request_type"] == "exception"
        for row in read_rows(odd_dir, "access_requests")
    )
    assert Snapshot(spark, output).read(
        "rejected_requests"
    ).count() == request_count - len(actual)
