"""The role exception register. Used only for reporting; the sync never reads it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.functions.dates import LoadWindow
from trayline.operators.joins import lookup_join, union_all
from trayline.operators.ordered import with_global_row_number
from trayline.plans.access.directory import Directory, email_key
from trayline.plans.access.requests import EXCEPTION


def build_exception_entries(requests: DataFrame, last_id: int) -> DataFrame:
    """Build entries for accepted exception requests, with ids after ``last_id`` in ``seq`` order."""
    numbered = with_global_row_number(
        EXCEPTION.accepted(requests), "seq", "exception_id", after=last_id
    )
    return numbered.select("exception_id", "email", "role_id", "expiration_date")


def build_register(
    requests: DataFrame, load_windows: Sequence[LoadWindow]
) -> DataFrame:
    """Build the register from scratch for the given load windows, without persisting it."""
    entries, last_id = [], 0
    for window in load_windows:
        batch = requests.filter(window.covers("requested_at"))
        entries.append(build_exception_entries(batch, last_id))
        last_id += EXCEPTION.accepted(batch).count()
    return union_all(entries)


def resolve_effective_roles(
    directory: Directory, register: DataFrame, as_of_date: date
) -> DataFrame:
    """Resolve each user's role: the latest exception unexpired on ``as_of_date``, else as assigned."""
    expiry = F.col("expiration_date")
    exceptions = (
        register.filter(expiry.isNull() | (expiry >= as_of_date))
        .groupBy(email_key().alias("email_key"))
        .agg(
            F.max("exception_id").alias("exception_id"),
            F.max_by("role_id", "exception_id").alias("exception_role_id"),
        )
    )
    users = directory.users.select("user_id", email_key().alias("email_key"))
    assigned_roles = users.join(directory.standing_roles(), "user_id", "left")
    return lookup_join(assigned_roles, exceptions, ["email_key"], "left").select(
        "user_id",
        F.col("role_id").alias("assigned_role_id"),
        "exception_id",
        F.coalesce("exception_role_id", "role_id").alias("effective_role_id"),
    )
