"""Validation and role resolution for access requests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.columns import first_matching_label
from trayline.functions.roles import ROLE_NAMES, role_from_title
from trayline.functions.text import null_if_empty
from trayline.operators.joins import lookup_join
from trayline.operators.salting import find_hot_keys
from trayline.plans.access.directory import email_key

MAX_TEXT_LENGTH = 100


@dataclass(frozen=True)
class RequestType:
    """A request type with its required and length-limited fields."""

    name: str
    required: Sequence[str]
    limited: Sequence[str]

    def among(self, requests: DataFrame) -> DataFrame:
        """Filter ``requests`` to this type."""
        return requests.filter(F.col("request_type") == self.name)

    def fault(self) -> Column:
        """Return a request's first validation error, or null if it is valid."""
        missing = {f"{field}_missing": F.col(field).isNull() for field in self.required}
        too_long = {
            f"{field}_too_long": F.length(field) > MAX_TEXT_LENGTH
            for field in self.limited
        }
        return first_matching_label(missing | too_long)

    def accepted(self, requests: DataFrame) -> DataFrame:
        """Return the valid requests of this type."""
        return self.among(requests).filter(self.fault().isNull())

    def rejected(self, requests: DataFrame) -> DataFrame:
        """Return the invalid requests of this type, with a ``reason`` column."""
        return (
            self.among(requests)
            .withColumn("reason", self.fault())
            .dropna(subset=["reason"])
        )


SYNC = RequestType(
    "sync", required=["email"], limited=["display_name", "email", "job_title"]
)
EXCEPTION = RequestType("exception", required=["email", "role_id"], limited=["email"])


def contacts_to_requests(contacts: DataFrame) -> DataFrame:
    """Build one sync request per manager directory row, converting empty values to null."""
    return contacts.select(
        "seq",
        F.lit(SYNC.name).alias("request_type"),
        null_if_empty("name").alias("display_name"),
        null_if_empty("email").alias("email"),
        null_if_empty("job_title").alias("job_title"),
    )


def find_hot_emails(requests: DataFrame) -> list[int]:
    """Find the skewed e-mail keys that need salting in joins."""
    return find_hot_keys(
        requests.withColumn("email_key", email_key()), ["email_key"], "seq"
    )


def with_title_role(requests: DataFrame, roles: DataFrame) -> DataFrame:
    """Derive ``role_name`` from the job title; set ``role_id`` to its lowest id, or null."""
    with_role_name = requests.drop("role_id").withColumn(
        "role_name", role_from_title("job_title")
    )
    return with_role_name.join(_title_roles(roles), "role_name", "left")


def missing_roles(roles: DataFrame) -> list[str]:
    """Return the title-derived role names missing from ``roles``."""
    existing_names = {
        row.role_name for row in _title_roles(roles).take(len(ROLE_NAMES))
    }
    return [name for name in ROLE_NAMES if name not in existing_names]


def classify_requests(
    requests: DataFrame, users: DataFrame, roles: DataFrame
) -> DataFrame:
    """Return each sync request's validation result, role and matching stored user, if any."""
    user_ids = users.groupBy(email_key().alias("email_key")).agg(
        F.min("user_id").alias("user_id")
    )
    keyed_requests = with_title_role(SYNC.among(requests), roles).withColumns(
        {"email_key": email_key(), "accepted": SYNC.fault().isNull()}
    )
    return lookup_join(
        keyed_requests, user_ids, ["email_key"], "left", find_hot_emails(requests)
    ).select("seq", "accepted", "role_name", "role_id", "user_id")


def _title_roles(roles: DataFrame) -> DataFrame:
    role_name = first_matching_label(
        {name: F.lower("role") == name.lower() for name in ROLE_NAMES}
    )
    matched_roles = roles.withColumn("role_name", role_name).dropna(
        subset=["role_name"]
    )
    return matched_roles.groupBy("role_name").agg(F.min("role_id").alias("role_id"))
