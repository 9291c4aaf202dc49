"""The sync audit trail: a per-request change log and each user's version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.operators.joins import lookup_join, union_all
from trayline.operators.ordered import (
    last_non_null,
    with_global_row_number,
    total,
    with_preceding_aggregates,
)
from trayline.plans.access.directory import Directory
from trayline.plans.access.requests import find_hot_emails
from trayline.plans.access.sync import replay_requests
from trayline.session import materialize


def change_log(requests: DataFrame, directory: Directory) -> DataFrame:
    """Return one row per accepted sync request, including no-ops."""
    return _steps_with_ids(requests, directory).select(
        "seq",
        "user_id",
        "inserted",
        F.col("new_name").isNotNull().alias("name_changed"),
        F.col("new_title").isNotNull().alias("title_changed"),
        "old_role_id",
        "new_role_id",
    )


def user_versions(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of user names and titles, with validity ranges in ``seq``.

    Version 1 is the existing or inserted row. ``from_seq`` is null for an existing row, and
    ``to_seq`` is null for the current version.
    """
    steps = _steps_with_ids(requests, Directory.without_roles(users))
    inserted = steps.filter("inserted").select(
        "user_id",
        "origin.display_name",
        "origin.job_title",
        F.col("seq").alias("from_seq"),
    )
    initial_versions = union_all(
        [users.select("user_id", "display_name", "job_title"), inserted]
    )

    updates = with_preceding_aggregates(
        materialize(steps.dropna("all", subset=["new_name", "new_title"])),
        ["user_id"],
        "seq",
        earlier_edits=total(F.lit(1)),
        kept_name=last_non_null("new_name"),
        kept_title=last_non_null("new_title"),
    )
    updated_versions = updates.select(
        "user_id",
        (F.zeroifnull("earlier_edits") + 2).cast("int").alias("version_no"),
        F.coalesce("new_name", "kept_name", "origin.display_name").alias(
            "display_name"
        ),
        F.coalesce("new_title", "kept_title", "origin.job_title").alias("job_title"),
        F.col("seq").alias("from_seq"),
    )
    version_ends = updated_versions.select(
        "user_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("from_seq").alias("to_seq"),
    )
    versions = updated_versions.unionByName(
        initial_versions.withColumn("version_no", F.lit(1))
    )
    return lookup_join(versions, version_ends, ["user_id", "version_no"], "left")


def _steps_with_ids(requests: DataFrame, directory: Directory) -> DataFrame:
    """Return the sync steps with generated ids filled in for new users."""
    steps = materialize(replay_requests(requests, directory))
    last_user_id, _ = directory.largest_ids()
    new_ids = with_global_row_number(
        steps.filter("inserted"), "seq", "new_user_id", after=last_user_id
    )
    lookup = new_ids.select("email_key", "new_user_id")
    joined = lookup_join(
        steps, lookup, ["email_key"], "left", find_hot_emails(requests)
    )
    return joined.withColumn("user_id", F.coalesce("user_id", "new_user_id"))
