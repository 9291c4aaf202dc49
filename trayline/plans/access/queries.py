"""Access provisioning and reviews over the stored tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trayline.functions.dates import load_windows
from trayline.plans.access import exceptions, history, jobs, review
from trayline.plans.access.directory import Directory, read_roles
from trayline.plans.access.requests import SYNC, classify_requests, contacts_to_requests
from trayline.plans.access.sync import plan_sync
from trayline.plans.defaults import RUN_TIME
from trayline.sources.store import Snapshot
from trayline.sources.tables import resolve_output_dir, read_table

# Boundaries between consecutive load windows of the exception register.
REGISTER_CUTOFFS = (datetime(2024, 4, 15),)


def sync_user_access(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Upsert users by e-mail, set their roles from job titles, and store the new directory."""
    output = resolve_output_dir(spark, data_dir, output)
    before = Directory.read(spark, data_dir)
    after = jobs.sync_directory(
        _read_requests(spark, data_dir), before, output, run_time
    )
    return after.accounts_with_roles()


def sync_access_from_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Provision and return an account and role for each contact in the manager directory."""
    output = resolve_output_dir(spark, data_dir, output)
    requests = contacts_to_requests(read_table(spark, data_dir, "contacts"))
    after = jobs.sync_directory(
        requests, Directory.read(spark, data_dir), output, run_time
    )
    primary_accounts = after.first_accounts().select(*after.users.columns)
    contact_users = review.filter_users_by_email(
        primary_accounts, SYNC.accepted(requests)
    )
    return replace(after, users=contact_users).accounts_with_roles()


def classify_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sync request, derive its role, and match it to an existing user, if any."""
    users = read_table(spark, data_dir, "app_users")
    return classify_requests(
        _read_requests(spark, data_dir), users, read_roles(spark, data_dir)
    )


def access_change_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store and return the log of changes made by each access request."""
    output = resolve_output_dir(spark, data_dir, output)
    directory = Directory.read(spark, data_dir)
    return jobs.append_change_log(
        _read_requests(spark, data_dir), directory, output
    ).read("change_log")


def user_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each user's name and job title across the requests."""
    users = read_table(spark, data_dir, "app_users")
    return history.user_versions(_read_requests(spark, data_dir), users)


def role_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a sync and count the users for each role transition."""
    plan = plan_sync(
        _read_requests(spark, data_dir), Directory.read(spark, data_dir), RUN_TIME
    )
    return review.count_role_transitions(plan.before, plan.after())


def append_role_exceptions(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = REGISTER_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Append the exception requests one load window at a time, and return the stored register."""
    output = resolve_output_dir(spark, data_dir, output)
    requests = _read_requests(spark, data_dir)
    for window in load_windows(cutoffs):
        jobs.append_exceptions(
            requests.filter(window.covers("requested_at")), output, window.label
        )
    return Snapshot(spark, output).read("role_exceptions")


def effective_roles(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each synced user's role on the run date. Unexpired exceptions take precedence."""
    requests = _read_requests(spark, data_dir)
    after = plan_sync(requests, Directory.read(spark, data_dir), run_time).after()
    register = exceptions.build_register(requests, load_windows(REGISTER_CUTOFFS))
    return exceptions.resolve_effective_roles(after, register, run_time.date())


def user_access_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored accounts, assignments and exception count for each requested e-mail."""
    return review.look_up_user_access(
        _read_requests(spark, data_dir), Directory.read(spark, data_dir)
    )


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored roles that do not match the job title, including those a sync never revokes."""
    return review.find_role_mismatches(Directory.read(spark, data_dir))


def duplicate_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate accounts by e-mail. They keep their roles, as a sync matches only the first."""
    users = read_table(spark, data_dir, "app_users")
    return review.find_duplicate_accounts(
        users, read_table(spark, data_dir, "role_assignments")
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_requests")
