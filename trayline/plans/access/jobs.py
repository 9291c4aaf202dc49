"""Jobs that publish the synced directory, its change log and the exception register."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.plans.access.directory import Directory
from trayline.plans.access.exceptions import build_exception_entries
from trayline.plans.access.history import change_log
from trayline.plans.access.requests import EXCEPTION, SYNC, missing_roles
from trayline.plans.access.sync import plan_sync
from trayline.sources.store import Transaction, Snapshot, publish
from trayline.sources.tables import create_literal_df

log = logging.getLogger(__name__)


def sync_directory(
    requests: DataFrame, directory: Directory, output: str, run_time: datetime
) -> Directory:
    """Apply the sync requests, then publish and return the new directory.

    ``users``, ``role_assignments``, ``rejected_requests`` and ``missing_roles`` are committed
    atomically. The output rows and ids are deterministic.
    """
    spark = requests.sparkSession
    missing = [(name,) for name in report_missing_roles(directory.roles)]
    with publish(spark, output) as txn, txn.together():
        write_directory_draft(txn, plan_sync(requests, directory, run_time).after())
        txn.replace("rejected_requests", SYNC.rejected(requests))
        txn.replace(
            "missing_roles", create_literal_df(spark, missing, "role_name string")
        )
    return read_published_directory(txn, directory.roles)


def report_missing_roles(roles: DataFrame) -> list[str]:
    """Return the title-derived roles missing from ``roles``, logging a warning if there are any."""
    missing = missing_roles(roles)
    if missing:
        log.warning("The role list lacks: %s", ", ".join(missing))
    return missing


def write_directory_draft(txn: Transaction, directory: Directory) -> None:
    """Stage a directory's users and assignments in a transaction."""
    txn.replace("users", directory.users)
    txn.replace("role_assignments", directory.assignments)


def read_published_directory(snapshot: Snapshot, roles: DataFrame) -> Directory:
    """Read the directory published by a sync, for use as input to the next one."""
    return Directory(snapshot.read("users"), snapshot.read("role_assignments"), roles)


def append_change_log(
    requests: DataFrame, directory: Directory, output: str
) -> Snapshot:
    """Append each request's changes to ``change_log``, skipping requests already logged."""
    entries = change_log(requests, directory)
    with publish(requests.sparkSession, output) as txn:
        existing_entries = txn.read_or_empty("change_log", entries.schema)
        txn.append("change_log", entries.join(existing_entries, "seq", "left_anti"))
    return txn


def append_exceptions(requests: DataFrame, output: str, load_label: str) -> Snapshot:
    """Append one labelled load to ``role_exceptions``, creating the table if it does not exist.

    Invalid requests go to ``rejected_requests``. The append is atomic and idempotent: a load whose
    label is already recorded is skipped.
    """
    snapshot = Snapshot(requests.sparkSession, output)
    if load_label in snapshot.labels:
        log.info("The load %s is already in the register", load_label)
        return snapshot
    with publish(requests.sparkSession, output, load_label) as txn, txn.together():
        max_id = None
        if "role_exceptions" in txn:
            max_id = txn.read("role_exceptions").agg(F.max("exception_id")).first()[0]
        txn.append("role_exceptions", build_exception_entries(requests, max_id or 0))
        txn.append("rejected_requests", EXCEPTION.rejected(requests))
    return txn
