"""Streaming sync of access requests to the user directory."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trayline.plans.access.directory import Directory, email_key
from trayline.plans.access.jobs import report_missing_roles
from trayline.plans.access.requests import SYNC
from trayline.plans.access.sync import plan_sync
from trayline.session import materialize
from trayline.sources.store import Transaction, Snapshot
from trayline.streaming.logs import Keys, LogTable, latest_by_key, with_batch_number
from trayline.streaming.runner import require_batch_order, start_transactional_query

USERS_LOG = LogTable("user_versions", latest_by_key("user_id"))
ASSIGNMENTS_LOG = LogTable("assignment_versions", latest_by_key("role_assignment_id"))
REJECTED_REQUESTS_LOG = LogTable("rejected_requests")


def start_sync(
    requests: DataFrame,
    initial: Directory,
    output: str,
    interval: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Sync requests to ``USERS_LOG`` and ``ASSIGNMENTS_LOG``, starting from ``initial``.

    Batches must arrive in ``seq`` order or the query fails. The resulting rows and IDs match those
    of a single sync over all requests. Invalid requests go to ``REJECTED_REQUESTS_LOG``. The first
    batch writes the full user directory; later batches write only changed rows. ``clock`` supplies
    each batch's timestamp.
    """
    report_missing_roles(initial.roles)

    def apply_requests(batch: DataFrame, txn: Transaction) -> None:
        require_batch_order(batch, txn, "seq")
        is_first_batch = USERS_LOG.name not in txn
        before = (
            initial
            if is_first_batch
            else _lookup_accounts_by_email(batch, txn, initial.roles)
        )
        plan = plan_sync(batch, before, clock(), txn.notes.get("largest_ids"))
        txn.notes["largest_ids"] = plan.largest_ids_after()
        upserts = (
            plan.after() if is_first_batch else _get_changed_rows(before, plan.after())
        )
        with txn.together():
            USERS_LOG.add(txn, with_batch_number(upserts.users, txn))
            ASSIGNMENTS_LOG.add(txn, with_batch_number(upserts.assignments, txn))
            REJECTED_REQUESTS_LOG.add(txn, SYNC.rejected(batch))

    return start_transactional_query(requests, output, apply_requests, interval)


def read_current_directory(snapshot: Snapshot, roles: DataFrame) -> Directory:
    """Return the user directory as of ``snapshot``."""
    return Directory(USERS_LOG.read(snapshot), ASSIGNMENTS_LOG.read(snapshot), roles)


def _lookup_accounts_by_email(
    batch: DataFrame, snapshot: Snapshot, roles: DataFrame
) -> Directory:
    """Return users and assignments for the batch's emails. Syncs never change these join keys."""
    emails = Keys.of(batch.select(email_key().alias("email_key")).dropna())
    users = materialize(
        USERS_LOG.current(emails.pick(USERS_LOG.entries(snapshot), email_key()))
    )
    assignment_entries = Keys.of(users.select("user_id")).pick(
        ASSIGNMENTS_LOG.entries(snapshot), "user_id"
    )
    return Directory(
        users, materialize(ASSIGNMENTS_LOG.current(assignment_entries)), roles
    )


def _get_changed_rows(before: Directory, after: Directory) -> Directory:
    users = after.users.subtract(before.users)
    return Directory(users, after.assignments.subtract(before.assignments), after.roles)
