"""Attendance reports over the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.plans.attendance import averages, checks, jobs
from trayline.plans.attendance.consolidation import (
    MergeRule,
    MergeSpec,
    build_campus_merge_list,
)
from trayline.plans.attendance.feeds import read_feeds
from trayline.plans.defaults import MERGED_FEEDS, MERGED_REGION
from trayline.plans.programme import ProgrammeTables
from trayline.sources.delimited import Records
from trayline.sources.tables import get_code_lookup, resolve_output_dir, read_table


def consolidate_attendance(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: MergeSpec = MergeRule(),
    output: str | None = None,
) -> DataFrame:
    """Combine the feeds, merge middle schools into their campus's upper school, and publish."""
    feeds = read_table(spark, data_dir, "attendance_feeds")
    snapshot = jobs.store_attendance(
        feeds, resolve_output_dir(spark, data_dir, output), rule
    )
    return snapshot.read("attendance")


def merge_listed_schools(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = MERGED_REGION,
    feeds: Sequence[int] = MERGED_FEEDS,
    output: str | None = None,
) -> DataFrame:
    """Merge middle schools for the given region and feeds only, and publish the result."""
    tables = ProgrammeTables(spark, data_dir)
    regions = get_code_lookup(tables.table("code_lists"), "region").filter(
        F.col("region") == region
    )
    merge_spec = build_campus_merge_list(
        tables.table("schools").join(regions, "region_id", "left_semi"), feeds
    )
    output = resolve_output_dir(spark, data_dir, output)
    snapshot = jobs.store_merged(tables.table("attendance_feeds"), merge_spec, output)
    return snapshot.read("merged_attendance")


def rewrite_feed_dates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each feed as TSV with ISO dates, and read the rows back."""
    feeds = read_table(spark, data_dir, "attendance_feeds")
    paths = jobs.store_with_iso_dates(
        feeds, resolve_output_dir(spark, data_dir, output)
    )
    return read_feeds(spark, paths, Records.AS_WRITTEN).lines


def school_day_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance used to audit claims, deduplicated by school and day."""
    return ProgrammeTables(spark, data_dir).school_days


def average_daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's monthly average attendance and attendance rate."""
    return averages.compute_monthly_averages(school_day_attendance(spark, data_dir))


def attendance_feed_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine invalid feed rows and return one row per rule violation."""
    feeds = read_table(spark, data_dir, "attendance_feeds")
    snapshot = jobs.quarantine_bad_lines(
        feeds, resolve_output_dir(spark, data_dir, output)
    )
    return checks.explode_rule_violations(snapshot.read("quarantined_lines"))


def attendance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school days with conflicting records, where the audit silently uses the first."""
    return checks.find_conflicting_days(ProgrammeTables(spark, data_dir).attendance)


def attendance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive school days missing from a feed for a school it regularly reports."""
    return checks.find_reporting_gaps(ProgrammeTables(spark, data_dir).attendance)
