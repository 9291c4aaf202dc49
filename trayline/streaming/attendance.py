"""Streaming queries over attendance feeds that handle out-of-order and arbitrarily late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trayline.functions.columns import first_matching_label
from trayline.functions.counts import sum_or_zero
from trayline.plans.attendance.consolidation import (
    SCHOOL_DAY_KEYS,
    MergeRule,
    clean_feed_lines,
    build_school_day_records,
    with_computed_attendance,
)
from trayline.plans.claims.audit import is_over, meals_over, with_attendance
from trayline.plans.claims.cleaning import CLAIM_DAY_KEYS, clean_claims
from trayline.sources.store import Transaction, Snapshot
from trayline.streaming.logs import (
    WEEK_COLUMN,
    Keys,
    LogTable,
    append_and_read_back,
    filter_by_weeks,
    latest_by_key,
    with_batch_number,
    sum_by_key,
    collect_distinct_weeks,
)
from trayline.streaming.runner import (
    multiplex_streams,
    filter_by_stream,
    start_transactional_query,
)


def _get_latest_feed_lines(lines: DataFrame) -> DataFrame:
    value_columns = ("seq", "membership", "absences", "attendance")
    return lines.groupBy("feed", *SCHOOL_DAY_KEYS).agg(
        *(F.max_by(column, "seq").alias(column) for column in value_columns),
        F.sum("version_count").alias("version_count"),
    )


LATEST_ATTENDANCE_LOG = LogTable("attendance_versions", _get_latest_feed_lines)
REJECTED_LINES_LOG = LogTable("rejected_lines")

SCHOOL_DAYS_LOG = LogTable("school_day_versions", latest_by_key(*CLAIM_DAY_KEYS))
CLAIM_TALLIES_LOG = LogTable(
    "claim_tallies", sum_by_key([*CLAIM_DAY_KEYS, "total_meal_count"]), "sale_date"
)
FEED_LINES_LOG = LogTable("feed_lines", day="att_date")


def start_upsert(
    feeds: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the highest-``seq`` line per feed, school and day into ``LATEST_ATTENDANCE_LOG``.

    ``version_count`` is the number of lines received for that key. Schools are not merged. Lines
    without a school name or a valid date go to ``REJECTED_LINES_LOG``.
    """
    rejection_rules = {
        "no_name": F.col("school_name").isNull(),
        "no_date": F.col("att_date").isNull(),
    }

    def upsert_batch(batch: DataFrame, txn: Transaction) -> None:
        checked_lines = clean_feed_lines(batch).withColumn(
            "reason", first_matching_label(rejection_rules)
        )
        valid_lines = with_computed_attendance(
            checked_lines.filter(F.col("reason").isNull()).drop("reason")
        )
        with txn.together():
            REJECTED_LINES_LOG.add(txn, checked_lines.dropna(subset=["reason"]))
            LATEST_ATTENDANCE_LOG.add(
                txn, valid_lines.withColumn("version_count", F.lit(1))
            )

    return start_transactional_query(feeds, output, upsert_batch, interval)


def start_two_sided_audit(
    sales: DataFrame,
    feeds: DataFrame,
    output: str,
    interval: str | None = None,
    rule: MergeRule = MergeRule(),
) -> StreamingQuery:
    """Maintain the audit state of each school day with claims in ``SCHOOL_DAYS_LOG``.

    ``status`` is ``waiting`` until attendance is known, then ``over`` or ``clear``. A late feed
    line may supersede or add to a day's attendance and change its result, which a stream-stream
    join cannot handle. Both inputs are therefore persisted, claims as a row count per meal count,
    and each batch recomputes the affected school days from its own rows and their history.
    """

    def audit_batch(batch: DataFrame, txn: Transaction) -> None:
        claims = clean_claims(filter_by_stream(batch, "sales")).dropna(
            subset=list(CLAIM_DAY_KEYS)
        )
        claim_counts = claims.select(
            *CLAIM_DAY_KEYS, "total_meal_count", F.lit(1).alias("count")
        )
        lines = clean_feed_lines(filter_by_stream(batch, "feeds")).dropna(
            subset=list(SCHOOL_DAY_KEYS)
        )
        claim_counts, lines = append_and_read_back(
            txn, {CLAIM_TALLIES_LOG: claim_counts, FEED_LINES_LOG: lines}
        )
        claim_counts, lines = _union_with_history(
            claim_counts, lines, Snapshot(txn.spark, output), rule
        )
        audited_days = _audit_school_days(
            claim_counts, build_school_day_records(lines, rule)
        )
        SCHOOL_DAYS_LOG.add(txn, with_batch_number(audited_days, txn), folded=True)

    return start_transactional_query(
        multiplex_streams(sales=sales, feeds=feeds), output, audit_batch, interval
    )


def _union_with_history(
    claim_counts: DataFrame, lines: DataFrame, snapshot: Snapshot, rule: MergeRule
) -> tuple[DataFrame, DataFrame]:
    """Union a batch's claim counts and feed lines with stored rows for the same school days.

    Only days whose week partition already exists in ``snapshot`` need a lookup.
    """
    stored_weeks = snapshot.partitions(CLAIM_TALLIES_LOG.name) | snapshot.partitions(
        FEED_LINES_LOG.name
    )
    if not stored_weeks:
        return claim_counts.drop(WEEK_COLUMN), lines.drop(WEEK_COLUMN)
    feed_key_columns = (rule.school_name(), "att_date")
    claim_keys = filter_by_weeks(claim_counts, stored_weeks).select(*CLAIM_DAY_KEYS)
    affected_keys = Keys.of(
        claim_keys.union(filter_by_weeks(lines, stored_weeks).select(*feed_key_columns))
    )
    weeks = collect_distinct_weeks(affected_keys.rows, "sale_date")
    stored_counts = affected_keys.pick(
        CLAIM_TALLIES_LOG.entries(snapshot, weeks), *CLAIM_DAY_KEYS
    )
    stored_lines = affected_keys.pick(
        FEED_LINES_LOG.entries(snapshot, weeks), *feed_key_columns
    )
    return claim_counts.drop(WEEK_COLUMN).unionByName(stored_counts), lines.drop(
        WEEK_COLUMN
    ).unionByName(stored_lines)


def _audit_school_days(claim_counts: DataFrame, school_days: DataFrame) -> DataFrame:
    daily_totals = (
        with_attendance(claim_counts, school_days, "left")
        .groupBy(*CLAIM_DAY_KEYS)
        .agg(
            F.sum("count").alias("claim_count"),
            F.max("attendance").alias("attendance"),
            sum_or_zero("count", where=is_over()).alias("issue_count"),
            sum_or_zero(F.col("count") * meals_over(), where=is_over()).alias(
                "meals_over"
            ),
        )
    )
    status_rules = {
        "waiting": F.col("attendance").isNull(),
        "over": F.col("issue_count") > 0,
    }
    return daily_totals.withColumn(
        "status", first_matching_label(status_rules, "clear")
    )
