"""Individual steps of the attendance pipeline, each run on the full stored feed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.counts import students_present, whole_absences
from trayline.functions.dates import parse_date
from trayline.plans.attendance.consolidation import (
    SCHOOL_DAY_KEYS,
    MergeRule,
    MergeSpec,
    clean_feed_lines,
    deduplicate_school_days,
    sum_merged_schools,
    with_iso_dates,
)
from trayline.sources.tables import read_table


def parsed_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw date string and parsed date."""
    feeds = read_table(spark, data_dir, "attendance_feeds")
    return feeds.select(
        "seq",
        F.col("att_date").alias("date_text"),
        parse_date("att_date").alias("att_date"),
    )


def iso_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's date in the ISO format used in rewritten feeds."""
    feeds = read_table(spark, data_dir, "attendance_feeds")
    return with_iso_dates(feeds, "att_date").select("seq", "att_date")


def lines_to_merge(
    spark: SparkSession, data_dir: str, *, merges: MergeSpec = MergeRule()
) -> DataFrame:
    """Flag whether each row matches the merge rule or list. Null names are flagged false."""
    is_merged = F.col("merged_name").isNotNull().alias("is_merged")
    return merges.mark(_read_clean_lines(spark, data_dir)).select(
        "seq", "feed", "school_name", is_merged
    )


def relabelled_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's school name before and after applying the merge rule."""
    mapped_name = MergeRule().school_name().alias("counted_as")
    return _read_clean_lines(spark, data_dir).select("seq", "school_name", mapped_name)


def merged_school_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum membership and absences for merged schools, before absences are converted to integers."""
    return sum_merged_schools(
        MergeRule().mark(_read_clean_lines(spark, data_dir))
    ).drop("line_count")


def absences_made_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's absences before and after conversion to an integer."""
    integer_absences = whole_absences("absences").alias("whole_absences")
    return _read_clean_lines(spark, data_dir).select(
        "seq", "absences", integer_absences
    )


def recomputed_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's reported attendance and the value derived from membership and absences."""
    return read_table(spark, data_dir, "attendance_feeds").select(
        "seq",
        F.col("attendance").alias("stored_attendance"),
        students_present("membership", "absences").alias("attendance"),
    )


def first_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-precedence row per school and day, before any schools are merged."""
    return deduplicate_school_days(_read_clean_lines(spark, data_dir)).select(
        *SCHOOL_DAY_KEYS, "feed", "seq"
    )


def _read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_feed_lines(read_table(spark, data_dir, "attendance_feeds"))
