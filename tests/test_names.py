"""Test name suggestions and clusters against a brute-force pairwise comparison."""

import re
from collections import Counter

from tests import slow_ways
from tests.comparing import assert_same_rows, fetch_sql_rows
from trayline.plans.names import queries
from trayline.plans.statements import SqlStatementRegistry
from trayline.sources.store import Snapshot

SQL = SqlStatementRegistry()


def plain(name):
    return re.sub(" +", " ", name.lower()).strip(" ")


def count_school_names(rows):
    return Counter(row["school_name"] for row in rows if row["school_name"] is not None)


def test_suggests_closest_known_name(spark, data_dir):
    claims = fetch_sql_rows(data_dir, SQL["claim_audit_status"])
    unknown_counts = count_school_names(
        row for row in claims if row["status"] == "unknown_school"
    )
    known_counts = count_school_names(
        fetch_sql_rows(data_dir, SQL["school_day_attendance"])
    )
    expected = []
    for name, count in unknown_counts.items():
        distance, _, best_match = min(
            (
                slow_ways.edit_distance(plain(name), plain(candidate)),
                -day_count,
                candidate,
            )
            for candidate, day_count in known_counts.items()
        )
        suggestion = (best_match, distance) if distance <= 2 else (None, None)
        expected.append((name, count, *suggestion))
    assert_same_rows(
        queries.school_name_suggestions(spark, data_dir).collect(), expected
    )


def test_clusters_are_connected_components_of_similar_names(spark, data_dir):
    counts = count_school_names(fetch_sql_rows(data_dir, SQL["cleaned_claims"]))
    counts += count_school_names(
        fetch_sql_rows(data_dir, SQL["consolidate_attendance"])
    )
    components = slow_ways.components(
        slow_ways.find_pairs_within_distance(map(plain, counts), map(plain, counts), 2)
    )
    expected = []
    for name, count in counts.items():
        cluster = [
            candidate
            for candidate in counts
            if plain(candidate) in components[plain(name)]
        ]
        canonical = min(cluster, key=lambda member: (-counts[member], member))
        expected.append((name, count, canonical, len(cluster)))
    assert_same_rows(queries.school_name_clusters(spark, data_dir).collect(), expected)


def test_clustered_audit_uses_first_attendance_record_per_cluster_and_day(
    spark, data_dir, output
):
    issues_df = queries.over_claims_clustered_names(spark, data_dir, output=output)
    mapping_df = Snapshot(spark, output).read("school_names")
    canonical = dict(mapping_df.select("school_name", "canonical_name").collect())
    attendance_by_school_day, expected = {}, []
    records = fetch_sql_rows(data_dir, SQL["consolidate_attendance"])
    for record in sorted(records, key=lambda record: (record["feed"], record["seq"])):
        if record["school_name"] and record["att_date"]:
            day = canonical[record["school_name"]], record["att_date"]
            attendance_by_school_day.setdefault(day, record["attendance"])
    for claim in fetch_sql_rows(data_dir, SQL["cleaned_claims"]):
        seq, name, region, day, meal, count = claim.values()
        attendance = attendance_by_school_day.get((canonical.get(name), day))
        if None not in (count, attendance) and count > attendance:
            issue = (
                seq,
                canonical[name],
                region,
                day,
                meal,
                count,
                attendance,
                count - attendance,
                name,
            )
            expected.append(issue)
    assert_same_rows(issues_df.collect(), expected)
