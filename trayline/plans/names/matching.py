"""Fuzzy name matching by edit distance, after normalizing case and whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.functions.schools import normalize_spelling
from trayline.operators.components import connected_components
from trayline.operators.edit_distance import (
    build_similarity_edges,
    find_nearest_matches,
)
from trayline.operators.joins import (
    broadcast_or_shuffle,
    lookup_join,
    force_shuffle_join,
)
from trayline.plans.attendance.consolidation import deduplicate_school_days
from trayline.plans.claims.audit import find_issues
from trayline.plans.claims.cleaning import CLAIM_COLUMNS, CLAIM_DAY_KEYS
from trayline.session import run_in_parallel, materialize

MAX_EDITS = 2


def suggest_names(
    claims: DataFrame, school_days: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Suggest the closest attendance name for each school with dated claims but no attendance.

    Ties are broken by highest day count, then by code point order. The suggestion is null if no
    name is within ``max_edits``.
    """
    dated_claims = claims.dropna(subset=list(CLAIM_DAY_KEYS))
    attendance_names, claim_names = run_in_parallel(
        claims.sparkSession,
        lambda: materialize(_count_names(school_days, "day_count")),
        lambda: materialize(_count_names(dated_claims, "claim_count")),
    )
    unmatched = claim_names.join(
        force_shuffle_join(attendance_names), "school_name", "left_anti"
    )

    sort_key = F.struct((-F.col("day_count")).alias("fewest_days"), "school_name")
    candidates = attendance_names.select("spelling", sort_key)
    matches = find_nearest_matches(
        unmatched.select("spelling"), candidates, max_edits
    ).select(
        F.col("probe").alias("spelling"),
        F.col("rank.school_name").alias("suggested_name"),
        "distance",
    )
    return lookup_join(
        unmatched, force_shuffle_join(matches), ["spelling"], "left"
    ).drop("spelling")


def cluster_names(
    claims: DataFrame, attendance: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Map each name to the most frequent one in its connected component of similar names."""
    all_names = claims.select("school_name").unionByName(
        attendance.select("school_name")
    )
    name_counts = materialize(_count_names(all_names.dropna(), "row_count"))
    components = connected_components(
        build_similarity_edges(name_counts.select("spelling"), max_edits)
    )

    clustered = lookup_join(
        name_counts,
        force_shuffle_join(components.withColumnRenamed("node", "spelling")),
        ["spelling"],
        "left",
    ).withColumn("cluster", F.coalesce("component", "spelling"))
    sort_key = F.struct((-F.col("row_count")).alias("fewest_rows"), "school_name")
    clusters = clustered.groupBy("cluster").agg(
        F.min(sort_key)["school_name"].alias("canonical_name"),
        F.count("*").alias("cluster_size"),
    )
    return lookup_join(clustered, force_shuffle_join(clusters), ["cluster"]).select(
        "school_name", "row_count", "canonical_name", "cluster_size"
    )


def apply_canonical_names(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace school names in claims or attendance with their ``canonical_name`` in ``mapping``.

    Unmapped names are unchanged. Apply this to attendance before deduplicating school days.
    """
    changed = mapping.filter(F.col("school_name") != F.col("canonical_name"))
    lookup = broadcast_or_shuffle(
        changed.select("school_name", "canonical_name"), changed.count()
    )
    mapped = lookup_join(df, lookup, ["school_name"], "left")
    renamed = mapped.withColumn(
        "school_name", F.coalesce("canonical_name", "school_name")
    )
    return renamed.select(*df.columns)


def find_issues_by_canonical_name(
    claims: DataFrame, attendance: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Find issues using canonical names in both inputs. ``claimed_as`` keeps the original name."""
    renamed = apply_canonical_names(
        claims.withColumn("claimed_as", F.col("school_name")), mapping
    )
    issues = find_issues(
        renamed, deduplicate_school_days(apply_canonical_names(attendance, mapping))
    )
    return issues.select(*CLAIM_COLUMNS, "attendance", "meals_over", "claimed_as")


def _count_names(df: DataFrame, count_col: str) -> DataFrame:
    name_counts = df.groupBy("school_name").agg(F.count("*").alias(count_col))
    return name_counts.withColumn("spelling", normalize_spelling("school_name"))
