"""Jobs that load, clean and validate the attendance feeds."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.plans.attendance.checks import explode_rule_violations, with_broken_rules
from trayline.plans.attendance.consolidation import (
    MergeRule,
    MergeSpec,
    consolidate_feeds,
    merge_schools,
    with_iso_dates,
)
from trayline.plans.attendance.feeds import read_feeds, write_feeds
from trayline.sources.delimited import (
    TAB,
    Records,
    find_column_index,
    read_raw_delimited,
    write_raw_tsv,
)
from trayline.sources.locations import HadoopPath, require_no_path_overlap
from trayline.sources.schemas import FEED_FILE
from trayline.sources.store import Snapshot, publish
from trayline.sources.tables import create_literal_df

log = logging.getLogger(__name__)


def load_feeds(
    spark: SparkSession,
    paths: Mapping[int, str],
    output: str,
    records: Records = Records.ONE_PER_LINE,
) -> Snapshot:
    """Publish the feed files as one typed table, ``feed_lines``, with a ``load_report``.

    No cleaning is applied, and missing columns are filled with nulls. The report lists each feed's
    path, whether it was found, and its row count.
    """
    require_no_path_overlap(spark, output, paths.values())
    loaded = read_feeds(spark, paths, records, optional=FEED_FILE.names)
    with publish(spark, output) as snapshot:
        snapshot.replace("feed_lines", loaded.lines)
        row_counts = dict(snapshot.read("feed_lines").groupBy("feed").count().collect())
        report_rows = [
            (feed, str(path), feed in loaded.found, row_counts.get(feed, 0))
            for feed, path in paths.items()
        ]
        report_schema = "feed int, path string, found boolean, row_count bigint"
        snapshot.replace(
            "load_report", create_literal_df(spark, report_rows, report_schema)
        )
    log.info(
        "Lines loaded per feed: %s; missing feeds: %s", row_counts, list(loaded.missing)
    )
    return snapshot


def rewrite_file_dates(
    spark: SparkSession,
    path: str,
    separator: str,
    date_column: str,
    output: str,
    extra_formats: Sequence[str] = (),
    records: Records = Records.ONE_PER_LINE,
) -> str:
    """Convert one column of a delimited file to ISO dates and publish it as TSV in ``rewritten``.

    Unparseable dates are written as empty values. The header and all other fields are preserved
    verbatim. Returns the new directory.
    """
    require_no_path_overlap(spark, output, [path])
    header_and_rows = _read_cells_with_iso_dates(
        spark, path, separator, date_column, extra_formats, records
    )
    with publish(spark, output) as snapshot:
        write_raw_tsv(*header_and_rows, snapshot.new_folder("rewritten"))
    return snapshot.path("rewritten")


def rewrite_dates(
    spark: SparkSession,
    paths: Mapping[int, str],
    output: str,
    extra_formats: Sequence[str] = (),
    records: Records = Records.ONE_PER_LINE,
) -> dict[int, str]:
    """Publish each available feed as ``feed_<n>``, with ISO dates and no other changes.

    Use ``extra_formats`` to preprocess feeds whose date formats the audit cannot parse.
    Returns the new paths.
    """
    require_no_path_overlap(spark, output, paths.values())
    found = [feed for feed, path in paths.items() if HadoopPath(spark, path).exists()]
    if missing := sorted(paths.keys() - found):
        log.warning("These feeds are missing: %s", missing)
    with publish(spark, output) as snapshot:
        for feed in found:
            header_and_rows = _read_cells_with_iso_dates(
                spark, paths[feed], TAB, "att_date", extra_formats, records
            )
            write_raw_tsv(*header_and_rows, snapshot.new_folder(f"feed_{feed}"))
    return {feed: snapshot.path(f"feed_{feed}") for feed in found}


def store_with_iso_dates(feeds: DataFrame, output: str) -> dict[int, str]:
    """Publish raw feed rows with ISO dates as TSV in ``feeds``, and return each feed's path."""
    with publish(feeds.sparkSession, output) as snapshot:
        return write_feeds(
            with_iso_dates(feeds, "att_date"), snapshot.new_folder("feeds")
        )


def store_attendance(
    feeds: DataFrame, output: str, merge_spec: MergeSpec = MergeRule()
) -> Snapshot:
    """Publish the consolidated records as the ``attendance`` table."""
    with publish(feeds.sparkSession, output) as snapshot:
        snapshot.replace("attendance", consolidate_feeds(feeds, merge_spec))
    return snapshot


def store_merged(feeds: DataFrame, merge_spec: MergeSpec, output: str) -> Snapshot:
    """Publish the merged records and their source row counts as ``merged_attendance``."""
    with publish(feeds.sparkSession, output) as snapshot:
        snapshot.replace("merged_attendance", merge_schools(feeds, merge_spec))
    return snapshot


def quarantine_bad_lines(feeds: DataFrame, output: str) -> Snapshot:
    """Validate raw rows and publish ``clean_lines``, ``quarantined_lines`` and ``rule_counts``."""
    validated = with_broken_rules(feeds)
    is_valid = F.size("broken_rules") == 0
    with publish(feeds.sparkSession, output) as snapshot:
        with snapshot.together():
            snapshot.replace(
                "clean_lines", validated.filter(is_valid).drop("broken_rules")
            )
            snapshot.replace("quarantined_lines", validated.filter(~is_valid))
        violations = explode_rule_violations(snapshot.read("quarantined_lines"))
        snapshot.replace("rule_counts", violations.groupBy("feed", "rule_name").count())
    return snapshot


def _read_cells_with_iso_dates(
    spark: SparkSession,
    path: str,
    separator: str,
    date_column: str,
    extra_formats: Sequence[str],
    records: Records,
) -> tuple[list[str], DataFrame]:
    header, raw_df = read_raw_delimited(spark, path, separator, records)
    raw_date_column = raw_df.columns[find_column_index(header, date_column, str(path))]
    return header, with_iso_dates(raw_df, raw_date_column, extra_formats)
