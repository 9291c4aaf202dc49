"""Batch upsert of sync requests, equivalent to applying them sequentially.

A request matches a user by e-mail, or inserts a new user with one assignment. For an existing user:

- name and title are each updated if the old and new values are non-null and differ, ignoring case;
- the role is derived from the request's title, except that **the Agent role is permanent**
  regardless of title; role exceptions are ignored;
- if the user's first assignment has a different non-null role, all their assignments are updated to
  the new role; a user without assignments gets none.

Last-write-wins deduplication would give the wrong result. However, each step depends only on the
account's initial state and a few running aggregates over the e-mail's earlier requests, so all steps
can be computed in parallel, even for a hot key such as a shared mailbox with a third of the requests.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.roles import is_permanent_role
from trayline.functions.text import differs_ignoring_case
from trayline.operators.joins import lookup_join
from trayline.operators.ordered import (
    first_non_null,
    last_non_null,
    with_global_row_number,
    with_preceding_aggregates,
)
from trayline.plans.access.directory import OWNER_DELETED, Directory, email_key
from trayline.plans.access.requests import SYNC, find_hot_emails, with_title_role
from trayline.session import run_in_parallel, materialize
from trayline.sources.schemas import APP_USERS

# Format of ``modified_on``: a time of day without a date.
TIMESTAMP_FORMAT = "%H:%M:%S.%f"


def replay_requests(requests: DataFrame, directory: Directory) -> DataFrame:
    """Return one row per accepted sync request, describing the changes it makes.

    ``user_id`` is null for users that the batch inserts. ``origin`` is the account's name, title
    and first role as stored or inserted. ``new_name`` and ``new_title`` are null unless the request
    updates them. ``old_role_id`` and ``new_role_id`` are the first assignment's role before and
    after the request.
    """
    attributes = F.struct("display_name", "job_title", "role_id")
    accounts = (
        directory.first_accounts()
        .join(directory.standing_roles(), "user_id", "left")
        .select("email_key", "user_id", "permanent_role_id", attributes.alias("stored"))
    )
    keyed_requests = SYNC.accepted(requests).withColumn("email_key", email_key())
    requests_with_roles = with_title_role(keyed_requests, directory.roles)
    running_state = with_preceding_aggregates(
        requests_with_roles,
        ["email_key"],
        "seq",
        first_call=first_non_null(attributes),
        last_name=last_non_null("display_name"),
        last_title=last_non_null("job_title"),
        last_role_id=last_non_null("role_id"),
        granted_role_id=first_non_null(
            F.when(is_permanent_role("role_name"), F.col("role_id"))
        ),
    )
    joined = lookup_join(
        running_state, accounts, ["email_key"], "left", find_hot_emails(requests)
    )
    steps = joined.withColumn("origin", F.coalesce("stored", "first_call", attributes))

    is_first = F.col("first_call").isNull()
    old_role = F.when(is_first, F.col("stored.role_id")).otherwise(
        _resolve_final_role("last_role_id")
    )
    return steps.select(
        "seq",
        "email",
        "email_key",
        "user_id",
        "origin",
        (is_first & F.col("user_id").isNull()).alias("inserted"),
        _updated_value("display_name", "last_name").alias("new_name"),
        _updated_value("job_title", "last_title").alias("new_title"),
        old_role.alias("old_role_id"),
        _resolve_final_role("role_id", "last_role_id").alias("new_role_id"),
    )


@dataclass(frozen=True)
class SyncPlan:
    """The net changes that a batch makes to the ``before`` directory.

    ``changes`` has one row per affected e-mail. ``arrivals`` is the subset for new users,
    numbered from 1 as ``arrival_no`` in the order of their first requests.
    """

    before: Directory
    changes: DataFrame
    arrivals: DataFrame
    last_user_id: int
    last_assignment_id: int
    stamp: str

    def updated_users(self) -> DataFrame:
        """Return the stored users after the batch. Reverted changes still update ``modified_on``."""
        text_changes = self.changes.select("user_id", "new_name", "new_title")
        updates = text_changes.dropna("all", subset=["new_name", "new_title"])
        timestamped_updates = updates.withColumn("new_stamp", F.lit(self.stamp))
        final_values = {
            "display_name": F.coalesce("new_name", "display_name"),
            "job_title": F.coalesce("new_title", "job_title"),
            "modified_on": F.coalesce("new_stamp", "modified_on"),
        }
        users = self.before.users.join(timestamped_updates, "user_id", "left")
        return users.withColumns(final_values).select(*APP_USERS.names)

    def inserted_users(self) -> DataFrame:
        """Return the new users after the batch, with sequential ids above the largest stored id."""
        return self.arrivals.select(
            (F.col("arrival_no") + self.last_user_id).alias("user_id"),
            F.coalesce("new_name", "origin.display_name").alias("display_name"),
            "email",
            F.coalesce("new_title", "origin.job_title").alias("job_title"),
            F.lit(self.stamp).alias("modified_on"),
        )

    def updated_assignments(self) -> DataFrame:
        """Return the stored assignments after the batch.

        Orphaned assignments keep their values and are flagged so that no new user inherits them.
        """
        role_changes = self.changes.filter("role_changed").select(
            "user_id", "new_role_id"
        )
        owners = self.before.users.select("user_id", F.lit(True).alias("has_owner"))
        owners = owners.join(role_changes, "user_id", "left")
        is_orphaned = self.before.owner_deleted() | F.col("has_owner").isNull()
        return lookup_join(self.before.assignments, owners, ["user_id"], "left").select(
            "role_assignment_id",
            F.coalesce(F.when(~is_orphaned, F.col("new_role_id")), "role_id").alias(
                "role_id"
            ),
            "user_id",
            is_orphaned.alias(OWNER_DELETED),
        )

    def inserted_assignments(self) -> DataFrame:
        """Return one assignment per new user, with their role after the batch."""
        return self.arrivals.select(
            (F.col("arrival_no") + self.last_assignment_id).alias("role_assignment_id"),
            F.col("new_role_id").alias("role_id"),
            (F.col("arrival_no") + self.last_user_id).alias("user_id"),
            F.lit(False).alias(OWNER_DELETED),
        )

    def largest_ids_after(self) -> tuple[int, int]:
        """Return the largest user id and assignment id after the batch."""
        insert_count = self.changes.filter(F.col("user_id").isNull()).count()
        return self.last_user_id + insert_count, self.last_assignment_id + insert_count

    def after(self) -> Directory:
        """Return the full directory after the batch."""
        return Directory(
            self.updated_users().unionByName(self.inserted_users()),
            self.updated_assignments().unionByName(self.inserted_assignments()),
            self.before.roles,
        )


def plan_sync(
    requests: DataFrame,
    directory: Directory,
    run_time: datetime,
    largest_ids: Sequence[int] | None = None,
) -> SyncPlan:
    """Compute the net directory changes from applying the accepted sync requests in ``seq`` order.

    ``directory`` may be just the subset referenced by the requests, provided that ``largest_ids``
    comes from the full directory.
    """
    role_changed = F.col("old_role_id") != F.col("new_role_id")
    text_changed = F.coalesce("new_name", "new_title").isNotNull()
    net_changes = (
        replay_requests(requests, directory)
        .filter(F.col("inserted") | text_changed | role_changed)
        .groupBy("email_key", "user_id")
        .agg(
            F.any_value("origin").alias("origin"),
            F.min("seq").alias("first_seq"),
            F.min_by("email", "seq").alias("email"),
            last_non_null("new_name").of_group("seq").alias("new_name"),
            last_non_null("new_title").of_group("seq").alias("new_title"),
            F.max_by("new_role_id", "seq").alias("new_role_id"),
            F.bool_or(role_changed).alias("role_changed"),
        )
    )
    changes, last_ids = run_in_parallel(
        requests.sparkSession,
        lambda: materialize(net_changes),
        lambda: largest_ids or directory.largest_ids(),
    )
    new_users = with_global_row_number(
        changes.filter(F.col("user_id").isNull()), "first_seq", "arrival_no"
    )
    return SyncPlan(
        directory, changes, new_users, *last_ids, run_time.strftime(TIMESTAMP_FORMAT)
    )


def _updated_value(field: str, last_requested_column: str) -> Column:
    """Return the request's value of ``field`` if it replaces the current value, otherwise null.

    An initially null value stays null. Any other value equals the last one requested, ignoring case.
    """
    original = F.col("origin")[field]
    current = F.when(original.isNotNull(), F.coalesce(last_requested_column, original))
    return F.when(differs_ignoring_case(field, current), F.col(field))


def _resolve_final_role(*role_columns: str) -> Column:
    """Resolve the first assignment's role from the requested ``role_columns``, latest first."""
    original = F.col("origin.role_id")
    target = F.coalesce("permanent_role_id", "granted_role_id", *role_columns, original)
    return F.when(original.isNotNull(), target)
