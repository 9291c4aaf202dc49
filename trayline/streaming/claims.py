"""Streaming queries over meal claims. Each query takes a stream of raw sales lines."""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trayline.functions.columns import first_matching_label
from trayline.operators.joins import force_shuffle_join
from trayline.operators.ordered import total, with_preceding_aggregates
from trayline.plans.claims.audit import (
    filter_above_attendance,
    audited_claims,
    find_hot_school_days,
    with_attendance,
)
from trayline.plans.claims.cleaning import CLAIM_COLUMNS, SCHOOL_MEAL_KEYS, clean_claims
from trayline.session import run_in_parallel, materialize, new_scratch_path
from trayline.sources.store import Transaction
from trayline.streaming.logs import (
    WEEK_COLUMN,
    Keys,
    LogTable,
    latest_by_key,
    with_batch_number,
    collect_distinct_weeks,
    with_week_partition,
)
from trayline.streaming.runner import (
    multiplex_streams,
    require_batch_order,
    filter_by_stream,
    start_transactional_query,
)

ISSUES_LOG = LogTable("issues")
CLAIMS = LogTable("claims")
REJECTED_CLAIMS = LogTable("rejected_claims")
ALERTS_LOG = LogTable("alerts")
RUNNING_TOTALS_LOG = LogTable(
    "running_total_versions", latest_by_key(*SCHOOL_MEAL_KEYS), "sale_date"
)


def start_audit(
    sales: DataFrame, school_days: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append over-claims to ``ISSUES_LOG``, using a snapshot of attendance taken at query start."""
    read_attendance = _build_weekly_attendance_reader(school_days)

    def audit_batch(batch: DataFrame, txn: Transaction) -> None:
        claims = clean_claims(batch)
        weeks, hot_keys = run_in_parallel(
            txn.spark,
            lambda: collect_distinct_weeks(claims, "sale_date"),
            lambda: find_hot_school_days(claims),
        )
        matched_claims = with_attendance(
            claims, read_attendance(weeks), hot_keys=hot_keys
        )
        ISSUES_LOG.add(txn, filter_above_attendance(matched_claims))

    return start_transactional_query(sales, output, audit_batch, interval)


def start_deduplication(
    sales: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct claim to ``CLAIMS`` once, no matter how late duplicates arrive.

    A corrected count is a new claim. Lines without a school or date go to ``REJECTED_CLAIMS``.
    """
    rejection_rules = {
        "no_name": F.col("school_name").isNull(),
        "no_date": F.col("sale_date").isNull(),
    }
    checked_claims = clean_claims(sales).withColumn(
        "reason", first_matching_label(rejection_rules)
    )
    dedup_keys = [column for column in CLAIM_COLUMNS if column != "seq"]
    # Unlike dropDuplicates, partial aggregation merges duplicates per task before the state store.
    # current_timestamp() is the batch timestamp, which stays the same when a batch is replayed.
    new_claims = (
        checked_claims.filter(F.col("reason").isNull())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*dedup_keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    results = multiplex_streams(
        claims=new_claims, rejected_claims=checked_claims.dropna(subset=["reason"])
    )

    def write_batch(batch: DataFrame, txn: Transaction) -> None:
        batch = materialize(batch)
        with txn.together():
            for table in (CLAIMS, REJECTED_CLAIMS):
                table.add(txn, filter_by_stream(batch, table.name))

    return start_transactional_query(results, output, write_batch, interval)


def start_running_alerts(
    sales: DataFrame, school_days: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append to ``ALERTS_LOG`` the first claim at which a school meal's total exceeds attendance.

    Batches must arrive in ``seq`` order or the query fails. Later claims never retract or repeat an
    alert. ``RUNNING_TOTALS_LOG`` stores the cumulative claim totals for each school meal.
    """
    read_attendance = _build_weekly_attendance_reader(school_days)

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        require_batch_order(batch, txn, "seq")
        weeks = collect_distinct_weeks(clean_claims(batch), "sale_date")
        claims = audited_claims(clean_claims(batch), read_attendance(weeks)).select(
            *SCHOOL_MEAL_KEYS,
            "attendance",
            "seq",
            F.lit(1).cast("bigint").alias("lines"),
            F.col("total_meal_count").alias("meals"),
            F.lit(False).alias("alerted"),
        )
        claims = materialize(claims)
        if RUNNING_TOTALS_LOG.name in txn:
            claims = claims.unionByName(_read_running_totals(claims, txn, weeks))
        totals = materialize(_aggregate_claims(claims))

        exceeded_attendance = F.col("crossing_seq").isNotNull()
        alerts = totals.filter(exceeded_attendance & ~F.col("alerted")).select(
            *SCHOOL_MEAL_KEYS,
            F.col("crossing_seq").alias("seq"),
            "line_count",
            "running_total",
            "attendance",
        )
        state = totals.withColumn(
            "alerted", F.col("alerted") | exceeded_attendance
        ).select(*claims.columns)
        with txn.together():
            ALERTS_LOG.add(txn, alerts)
            RUNNING_TOTALS_LOG.add(txn, with_batch_number(state, txn), folded=True)

    return start_transactional_query(sales, output, process_batch, interval)


def _build_weekly_attendance_reader(
    school_days: DataFrame,
) -> Callable[[Collection[date]], DataFrame]:
    """Materialize attendance once and return a function that reads only the requested weeks."""
    spark = school_days.sparkSession
    attendance = school_days.select("school_name", "att_date", "attendance")
    scratch_txn = Transaction(spark, new_scratch_path(spark, "attendance"))
    scratch_txn.replace(
        "figures",
        with_week_partition(attendance, "att_date"),
        WEEK_COLUMN,
        rebalance=False,
    )
    return partial(scratch_txn.read, "figures")


def _read_running_totals(
    claims: DataFrame, txn: Transaction, weeks: Collection[date]
) -> DataFrame:
    """Read the stored totals for the school meals in ``claims`` via a shuffle join on key hashes.

    A hash collision may also return an unrelated total, which is then written back unchanged.
    """
    entries = RUNNING_TOTALS_LOG.entries(txn, weeks)
    meal_hash = F.xxhash64(*SCHOOL_MEAL_KEYS)
    claim_hashes, stored_hashes = (
        df.select(meal_hash.alias("meal_hash")) for df in (claims, entries)
    )
    matched_hashes = Keys.of(
        stored_hashes.join(
            force_shuffle_join(claim_hashes.distinct()), "meal_hash", "left_semi"
        )
    )
    return materialize(
        RUNNING_TOTALS_LOG.current(matched_hashes.pick(entries, meal_hash))
    )


def _aggregate_claims(claims: DataFrame) -> DataFrame:
    """Sum claims per school meal and find the first whose running total exceeds attendance."""
    cumulative_claims = with_preceding_aggregates(
        claims,
        SCHOOL_MEAL_KEYS,
        "seq",
        lines_before=total("lines"),
        meals_before=total("meals"),
    )
    line_count = F.zeroifnull("lines_before") + F.col("lines")
    running_total = F.zeroifnull("meals_before") + F.col("meals")
    crossing_seq = F.when(running_total > F.col("attendance"), F.col("seq"))
    return cumulative_claims.groupBy(*SCHOOL_MEAL_KEYS, "attendance").agg(
        F.max("seq").alias("seq"),
        F.sum("lines").alias("lines"),
        F.sum("meals").alias("meals"),
        F.bool_or("alerted").alias("alerted"),
        F.min(crossing_seq).alias("crossing_seq"),
        F.min_by(line_count, crossing_seq).alias("line_count"),
        F.min_by(running_total, crossing_seq).alias("running_total"),
    )
