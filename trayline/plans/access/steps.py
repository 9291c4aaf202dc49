"""The individual steps of an access sync, as read-only queries over the full stored tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.roles import role_from_title
from trayline.plans.access.directory import Directory, read_roles
from trayline.plans.access.requests import SYNC, classify_requests, with_title_role
from trayline.plans.access.review import filter_users_by_email
from trayline.plans.access.sync import SyncPlan, plan_sync
from trayline.plans.defaults import RUN_TIME
from trayline.sources.tables import read_table


def earned_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sync request's role from its job title."""
    requests = SYNC.among(_read_requests(spark, data_dir))
    return requests.select(
        "seq", "job_title", role_from_title("job_title").alias("role_name")
    )


def earned_role_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each sync request's role to a role id."""
    resolved = with_title_role(
        SYNC.among(_read_requests(spark, data_dir)), read_roles(spark, data_dir)
    )
    return resolved.select("seq", "role_name", "role_id")


def target_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored user's target role from their title, unless an Agent role overrides it."""
    directory = Directory.read(spark, data_dir)
    permanent_roles = directory.standing_roles().select("user_id", "permanent_role_id")
    users = with_title_role(directory.users, directory.roles).join(
        permanent_roles, "user_id", "left"
    )
    return users.select(
        "user_id",
        F.col("role_id").alias("title_role_id"),
        "permanent_role_id",
        F.coalesce("permanent_role_id", "role_id").alias("target_role_id"),
    )


def requests_by_known_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each accepted sync request matches a stored user."""
    directory = Directory.read(spark, data_dir)
    classified = classify_requests(
        _read_requests(spark, data_dir), directory.users, directory.roles
    )
    is_known = F.col("user_id").isNotNull().alias("is_known")
    return classified.filter("accepted").select("seq", "user_id", is_known)


def requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored users whose e-mail appears in any request."""
    return filter_users_by_email(
        read_table(spark, data_dir, "app_users"), _read_requests(spark, data_dir)
    )


def requested_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored assignments of users whose e-mail appears in any request."""
    directory = replace(
        Directory.read(spark, data_dir), users=requested_users(spark, data_dir)
    )
    assignments = directory.accounts_with_roles().dropna(subset=["role_assignment_id"])
    return assignments.select("email", "user_id", "role_assignment_id", "role_id")


def updated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored users with the requests applied."""
    return _build_sync_plan(spark, data_dir).updated_users()


def updated_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored assignments with the requests applied."""
    return _build_sync_plan(spark, data_dir).updated_assignments()


def new_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user id assigned to each new e-mail, and the ``first_seq`` that orders the ids."""
    plan = _build_sync_plan(spark, data_dir)
    user_id = (F.col("arrival_no") + plan.last_user_id).alias("user_id")
    return plan.arrivals.select("email_key", "first_seq", user_id)


def inserted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users inserted by the requests."""
    return _build_sync_plan(spark, data_dir).inserted_users()


def inserted_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assignments inserted by the requests."""
    return _build_sync_plan(spark, data_dir).inserted_assignments()


def modification_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's post-sync ``modified_on``: the run's time of day if inserted or updated."""
    return (
        _build_sync_plan(spark, data_dir).after().users.select("user_id", "modified_on")
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_requests")


def _build_sync_plan(spark: SparkSession, data_dir: str) -> SyncPlan:
    return plan_sync(
        _read_requests(spark, data_dir), Directory.read(spark, data_dir), RUN_TIME
    )
