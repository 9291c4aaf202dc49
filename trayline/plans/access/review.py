"""Account lookups and access reviews for mismatched roles and duplicate accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.functions.columns import first_matching_label
from trayline.functions.counts import sum_or_zero
from trayline.functions.roles import is_permanent_role, role_from_title
from trayline.functions.text import differs_ignoring_case
from trayline.operators.joins import flag_matches, join_children, lookup_join
from trayline.plans.access.directory import Directory, email_key
from trayline.plans.access.requests import EXCEPTION

NO_ROLE, UNKNOWN_ROLE = "(none)", "(unknown)"


def filter_users_by_email(users: DataFrame, emails: DataFrame) -> DataFrame:
    """Return all users whose e-mail is in ``emails``, ignoring case and keeping duplicates."""
    keys = emails.select(email_key().alias("email_key")).distinct()
    keyed_users = users.withColumn("email_key", email_key())
    return lookup_join(keyed_users, keys, ["email_key"]).drop("email_key")


def look_up_user_access(requests: DataFrame, directory: Directory) -> DataFrame:
    """Return the accounts, assignments and exception count for each requested e-mail."""
    is_exception = (
        F.col("request_type") == EXCEPTION.name
    ) & EXCEPTION.fault().isNull()
    emails = (
        requests.filter(F.col("email").isNotNull())
        .groupBy(email_key().alias("email"))
        .agg(F.count_if(is_exception).alias("exception_count"))
    )
    accounts = _with_role_labels(directory).withColumn("email", email_key())
    return join_children(emails, accounts, "email").select(
        "email",
        "user_id",
        "display_name",
        "job_title",
        "role_assignment_id",
        "role_id",
        F.col("role").alias("role_name"),
        "exception_count",
    )


def find_role_mismatches(directory: Directory) -> DataFrame:
    """Find users without a role, and assignments that do not match the user's job title.

    ``kept_agent`` marks permanent roles, which a sync never revokes.
    """
    findings = {
        "no_assignment": F.col("role_assignment_id").isNull(),
        "unknown_role": F.col("role").isNull(),
        "kept_agent": is_permanent_role("role"),
    }
    return (
        _with_role_labels(directory)
        .withColumn("expected_role", role_from_title("job_title"))
        .filter(F.col("role").isNull() | differs_ignoring_case("role", "expected_role"))
        .select(
            "user_id",
            "role_assignment_id",
            "expected_role",
            F.col("role").alias("held_role"),
            first_matching_label(findings, "wrong_role").alias("finding"),
        )
    )


def count_role_transitions(before: Directory, after: Directory) -> DataFrame:
    """Count users per role transition, using the role label of each user's first assignment."""
    old_roles = _first_roles(before, "old_role")
    new_roles = _first_roles(after, "new_role")
    users = new_roles.join(old_roles, "user_id", "left")
    return users.groupBy(
        F.col("old_role").isNull().alias("is_new"),
        F.coalesce("old_role", F.lit(NO_ROLE)).alias("old_role"),
        "new_role",
    ).agg(F.count("*").alias("user_count"))


def find_duplicate_accounts(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """Find the non-primary accounts for each e-mail, ignoring case and surrounding spaces.

    The primary account has the lowest ``user_id``. ``extra_role_count`` counts the roles that a
    duplicate holds and the primary does not.
    """
    keyed_users = users.select("user_id", F.trim(email_key()).alias("email_key"))
    shared_emails = (
        keyed_users.filter(F.col("email_key") != "")
        .groupBy("email_key")
        .agg(F.min("user_id").alias("primary_user_id"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    duplicates = lookup_join(keyed_users, shared_emails, ["email_key"]).filter(
        "user_id != primary_user_id"
    )
    assignment_counts = assignments.groupBy("user_id", "role_id").count()
    flagged_roles = flag_matches(
        join_children(duplicates, assignment_counts, "user_id"),
        assignments.withColumnRenamed("user_id", "primary_user_id"),
        ["primary_user_id", "role_id"],
        "primary_holds",
    )
    is_extra_role = F.col("role_id").isNotNull() & ~F.col("primary_holds")
    return flagged_roles.groupBy("user_id", "email_key", "primary_user_id").agg(
        sum_or_zero("count").alias("assignment_count"),
        F.count_if(is_extra_role).alias("extra_role_count"),
    )


def _with_role_labels(directory: Directory) -> DataFrame:
    return directory.accounts_with_roles().join(directory.roles, "role_id", "left")


def _first_roles(directory: Directory, output_column: str) -> DataFrame:
    labels = (
        directory.standing_roles()
        .join(directory.roles, "role_id", "left")
        .select("user_id", F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias(output_column))
    )
    users = directory.users.select("user_id").join(labels, "user_id", "left")
    return users.fillna({output_column: NO_ROLE})
