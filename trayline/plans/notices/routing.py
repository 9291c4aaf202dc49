"""Match schools to the managers who receive their notices.

The contact directory lists campuses rather than schools, so cafeteria managers are matched by a
case-insensitive substring search for the campus in the school name. If several match, the first
one listed is used, regardless of region and even if another campus is a closer match.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.functions.columns import first_matching_label
from trayline.functions.text import null_if_empty
from trayline.operators.joins import lookup_join
from trayline.operators.keyed import first_per_key
from trayline.operators.substrings import substring_join
from trayline.session import run_in_parallel, materialize

# Case-sensitive job title substrings that identify the two manager roles in the directory.
CAMPUS_MANAGER_TITLE = "Cafeteria Manager"
REGIONAL_MANAGER_TITLE = "Regional Manager"

ADDRESS_COLUMNS = ("to_name", "to_email", "cc_name", "cc_email")


def filter_contacts_by_title(contacts: DataFrame, title: str) -> DataFrame:
    """Return contacts whose job title contains ``title``, converting empty strings to null."""
    contact_cols = [
        null_if_empty(name).alias(name)
        for name in ("name", "email", "campus", "region")
    ]
    return contacts.filter(F.col("job_title").contains(title)).select(
        "seq", *contact_cols
    )


def get_claiming_schools(claims: DataFrame) -> DataFrame:
    """Return one row per school with claims, using the region from its first claim."""
    claims_with_school = claims.filter(F.col("school_name").isNotNull())
    school_regions = claims_with_school.groupBy("school_name", "region").agg(
        F.min("seq").alias("seq")
    )
    return first_per_key(school_regions, ["school_name"], "seq").drop("seq")


def campus_directory(contacts: DataFrame) -> DataFrame:
    """The first cafeteria manager of each campus, with the campus in lower case as ``pattern``."""
    managers = filter_contacts_by_title(contacts, CAMPUS_MANAGER_TITLE)
    managers_with_pattern = managers.withColumn("pattern", F.lower("campus"))
    return materialize(first_per_key(managers_with_pattern, ["pattern"], "seq"))


def with_campus_manager(schools: DataFrame, campuses: DataFrame) -> DataFrame:
    """Add a nullable ``campus_manager`` struct (``name``, ``email``) matched on ``school_name``."""
    first_matches = first_per_key(
        _find_campus_candidates(schools, campuses), ["school_name"], "seq"
    )
    managers = first_matches.select(
        "school_name", F.struct("name", "email").alias("campus_manager")
    )
    return lookup_join(schools, managers, ["school_name"], "left")


def with_regional_manager(schools: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add a nullable ``regional_manager`` struct (``name``, ``email``) by exact ``region``."""
    first_per_region = first_per_key(
        filter_contacts_by_title(contacts, REGIONAL_MANAGER_TITLE), ["region"], "seq"
    )
    managers = first_per_region.select(
        "region", F.struct("name", "email").alias("regional_manager")
    )
    return lookup_join(schools, managers, ["region"], "left")


def with_recipients(schools: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add the To and CC recipients for each row's ``school_name`` and ``region``.

    Notices go to the campus manager, with the regional manager in CC. A missing campus manager
    name or email falls back to the regional manager's, independently for each field. ``routing``
    records which managers matched: both, campus, regional or none.
    """
    setup_tasks = partial(materialize, schools), partial(campus_directory, contacts)
    schools, campuses = run_in_parallel(schools.sparkSession, *setup_tasks)
    with_managers = with_regional_manager(
        with_campus_manager(schools, campuses), contacts
    )
    campus = F.col("campus_manager")
    regional = F.col("regional_manager")
    routing_rules = {
        "both": campus.isNotNull() & regional.isNotNull(),
        "campus": campus.isNotNull(),
        "regional": regional.isNotNull(),
    }
    return with_managers.select(
        *schools.columns,
        first_matching_label(routing_rules, "none").alias("routing"),
        F.coalesce(campus["name"], regional["name"]).alias("to_name"),
        F.coalesce(campus["email"], regional["email"]).alias("to_email"),
        regional["name"].alias("cc_name"),
        regional["email"].alias("cc_email"),
    )


def find_ambiguous_matches(claims: DataFrame, contacts: DataFrame) -> DataFrame:
    """Find schools matching multiple campuses, e.g. ``Oak Hill Academy`` also matches ``Oak``.

    A school is ``misrouted`` if the selected manager is not from the longest matching campus name.
    """
    longest_first = F.struct((-F.length("campus")).alias("shortness"), "seq")
    return (
        _find_campus_candidates(claims, campus_directory(contacts))
        .groupBy("school_name")
        .agg(
            F.count_distinct("seq").alias("campus_count"),
            F.min("seq").alias("chosen_seq"),
            F.min_by("campus", "seq").alias("chosen_campus"),
            F.min_by("seq", longest_first).alias("longest_seq"),
            F.min_by("campus", longest_first).alias("longest_campus"),
        )
        .filter(F.col("campus_count") > 1)
        .withColumn("misrouted", F.col("chosen_seq") != F.col("longest_seq"))
    )


def _find_campus_candidates(schools: DataFrame, campuses: DataFrame) -> DataFrame:
    """Join each ``school_name`` to the first manager of every campus whose name it contains."""
    school_names = (
        schools.select("school_name")
        .distinct()
        .withColumn("text", F.lower("school_name"))
    )
    return substring_join(school_names, campuses)
