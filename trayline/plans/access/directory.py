"""The application's user accounts and their role assignments."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.columns import holds
from trayline.functions.roles import is_permanent_role
from trayline.operators.joins import join_children, union_all
from trayline.operators.keyed import first_per_key
from trayline.sources.schemas import CODE_LISTS, ROLE_ASSIGNMENTS
from trayline.sources.tables import get_code_lookup, create_empty_df, read_table

# Flags orphaned assignments found during a sync. A deleted user's id may be reused, and the new
# user must not inherit their roles.
OWNER_DELETED = "owner_deleted"


def email_key() -> Column:
    """Return the email join key, which ignores case but not whitespace or accents."""
    return F.lower("email")


@dataclass(frozen=True)
class Directory:
    """The ``users``, their role ``assignments``, and the ``roles`` as ``role_id`` and ``role``."""

    users: DataFrame
    assignments: DataFrame
    roles: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Directory":
        """Load the user directory from ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "app_users"),
            read_table(spark, data_dir, "role_assignments", OWNER_DELETED),
            read_roles(spark, data_dir),
        )

    @classmethod
    def without_roles(cls, users: DataFrame) -> "Directory":
        """Build a directory for tracking only names and titles, which do not depend on roles."""
        spark = users.sparkSession
        roles = get_code_lookup(create_empty_df(spark, CODE_LISTS), "role")
        return cls(users, create_empty_df(spark, ROLE_ASSIGNMENTS), roles)

    def owner_deleted(self) -> Column:
        """Return whether a previous sync flagged the assignment's user as deleted."""
        has_flag_col = OWNER_DELETED in self.assignments.columns
        return holds(F.col(OWNER_DELETED)) if has_flag_col else F.lit(False)

    def held_assignments(self) -> DataFrame:
        """Return the assignments not flagged as belonging to a deleted user."""
        return self.assignments.filter(~self.owner_deleted()).select(
            *ROLE_ASSIGNMENTS.names
        )

    def first_accounts(self) -> DataFrame:
        """Deduplicate accounts by non-null ``email_key``, keeping the lowest user id."""
        keyed_users = self.users.filter(F.col("email").isNotNull()).withColumn(
            "email_key", email_key()
        )
        return first_per_key(keyed_users, ["email_key"], "user_id")

    def standing_roles(self) -> DataFrame:
        """Return the first ``role_id`` and any ``permanent_role_id`` per user with assignments."""
        permanent_role_id = F.when(is_permanent_role("role"), F.col("role_id"))
        return (
            self.held_assignments()
            .join(self.roles, "role_id", "left")
            .groupBy("user_id")
            .agg(
                F.min_by("role_id", "role_assignment_id").alias("role_id"),
                F.min(permanent_role_id).alias("permanent_role_id"),
            )
        )

    def accounts_with_roles(self) -> DataFrame:
        """Left join users to their assignments, returning one row per user and assignment."""
        joined = join_children(self.users, self.held_assignments(), "user_id")
        return joined.select(*self.users.columns, "role_assignment_id", "role_id")

    def largest_ids(self) -> tuple[int, int]:
        """Return the maximum user id and assignment id, using 0 for an empty table."""
        user_ids = self.users.select("user_id")
        ids = union_all([user_ids, self.assignments.select("role_assignment_id")])
        max_user_id, max_assignment_id = ids.agg(*map(F.max, ids.columns)).first()
        return max_user_id or 0, max_assignment_id or 0


def read_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the role codes from ``data_dir`` as ``role_id`` and ``role``."""
    return get_code_lookup(read_table(spark, data_dir, "code_lists"), "role")
