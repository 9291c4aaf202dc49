"""Streaming aggregations of till sales: hourly meal counts and serving sessions per campus."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trayline.functions.columns import holds
from trayline.operators.joins import filter_to_key_range
from trayline.operators.timelines import merge_sessions, slot_start
from trayline.plans.sales.extract import (
    COUNT_COLUMNS,
    summed_counts,
    build_till_headers,
    build_till_items,
    with_location,
)
from trayline.session import materialize
from trayline.sources.store import Transaction, Snapshot
from trayline.streaming.logs import LogTable, sum_by_key
from trayline.streaming.runner import (
    multiplex_streams,
    require_batch_order,
    filter_by_stream,
    start_transactional_query,
)

SESSION_GAP = timedelta(minutes=15)

_HOURLY_KEYS = ("campus", "meal_type", "hour_start")
_sum_by_sale_and_meal_type = sum_by_key(["person_sale_id", "meal_type"])

HOURLY_COUNTS_LOG = LogTable("hourly_count_increments", sum_by_key(_HOURLY_KEYS))
SALE_HEADERS_LOG = LogTable("headers")
# Pending lines are retracted by appending a negated entry, so the two sum to zero.
PENDING_LINES_LOG = LogTable(
    "waiting_lines",
    lambda lines: _sum_by_sale_and_meal_type(lines).filter("line_count != 0"),
)

CLOSED_SESSIONS_LOG = LogTable("closed_sessions")


def start_hourly_counts(
    headers: DataFrame,
    lines: DataFrame,
    schools: DataFrame,
    code_lists: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count reimbursable student meals per campus, meal type and hour in ``HOURLY_COUNTS_LOG``.

    A line is counted in the first batch where both it and its header are available. Until then it
    is buffered in ``PENDING_LINES_LOG``. Matched lines are dropped from state, so only the smaller
    side of the join, ``SALE_HEADERS_LOG``, keeps growing.
    """

    def count_meals(batch: DataFrame, txn: Transaction) -> None:
        new_lines = build_till_items(
            filter_by_stream(batch, "lines"), code_lists
        ).dropna(subset=["sale_id"])
        new_lines = new_lines.select(
            F.col("sale_id").alias("person_sale_id"), "meal_type", *COUNT_COLUMNS
        )
        new_lines = new_lines.withColumn("line_count", F.lit(1).cast("bigint"))
        joined = materialize(
            _join_lines_to_headers(new_lines, filter_by_stream(batch, "headers"), txn)
        )

        unmatched = joined.filter(F.col("posted_at").isNull())
        negated_counts = {name: -F.col(name) for name in (*COUNT_COLUMNS, "line_count")}
        retractions = joined.filter("has_waited").withColumns(negated_counts)
        hour_start = slot_start("posted_at", timedelta(hours=1)).alias("hour_start")
        per_school = build_till_headers(joined, code_lists).groupBy(
            "school_id", "meal_type", hour_start
        )
        hourly_counts = with_location(
            per_school.agg(*summed_counts()), schools, code_lists
        )
        with txn.together():
            SALE_HEADERS_LOG.add(txn, filter_by_stream(batch, "headers"))
            PENDING_LINES_LOG.add(
                txn, unmatched.union(retractions).select(*new_lines.columns)
            )
            HOURLY_COUNTS_LOG.add(
                txn, hourly_counts.select(*_HOURLY_KEYS, *COUNT_COLUMNS)
            )

    return start_transactional_query(
        multiplex_streams(headers=headers, lines=lines), output, count_meals, interval
    )


def start_sessions(
    headers: DataFrame,
    output: str,
    interval: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Sessionize each campus's sales, ending a session after more than ``gap`` of inactivity.

    Batches must arrive in ``posted_at`` order, or the query fails. A session moves from the table
    ``open_sessions`` to ``CLOSED_SESSIONS_LOG`` once no later sale can extend it.
    ``backdated_count`` counts sales posted after their sale date, e.g. by a till that was offline.
    """

    def update_sessions(batch: DataFrame, txn: Transaction) -> None:
        require_batch_order(batch, txn, "posted_at")
        is_backdated = holds(F.col("sale_date") < F.col("posted_at").cast("date"))
        sales = batch.filter(F.col("buyer_school_id").isNotNull()).select(
            "buyer_school_id",
            F.col("posted_at").alias("first_at"),
            F.col("posted_at").alias("last_at"),
            F.lit(1).cast("bigint").alias("sale_count"),
            is_backdated.cast("bigint").alias("backdated_count"),
        )
        partial_sessions = txn.read_or_empty("open_sessions", sales.schema).unionByName(
            sales
        )
        sessions = materialize(
            merge_sessions(partial_sessions, ["buyer_school_id"], gap)
        )
        is_open = (
            F.col("last_at") + F.lit(gap) >= sessions.agg(F.max("last_at")).scalar()
        )
        with txn.together():
            txn.replace("open_sessions", sessions.filter(is_open))
            CLOSED_SESSIONS_LOG.add(txn, sessions.filter(~is_open))

    return start_transactional_query(headers, output, update_sessions, interval)


def read_all_sessions(snapshot: Snapshot) -> DataFrame:
    """Read all sessions, both closed and open."""
    return CLOSED_SESSIONS_LOG.read(snapshot).unionByName(
        snapshot.read("open_sessions")
    )


def _join_lines_to_headers(
    lines: DataFrame, headers: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Left-join new lines to all known headers, and inner-join pending lines to new headers.

    Lines are summed per sale and meal type. Reads of stored headers and pending lines are limited
    to the batch's sale ID range on the other side of the join.
    """
    join_key = "person_sale_id"
    stored_headers = filter_to_key_range(
        snapshot.read_or_empty(SALE_HEADERS_LOG.name, headers.schema), lines, join_key
    )
    pending_lines = filter_to_key_range(
        snapshot.read_or_empty(PENDING_LINES_LOG.name, lines.schema), headers, join_key
    )
    new_lines = _sum_by_sale_and_meal_type(lines).join(
        headers.unionByName(stored_headers), join_key, "left"
    )
    matched_pending_lines = PENDING_LINES_LOG.current(pending_lines).join(
        headers, join_key
    )
    return new_lines.withColumn("has_waited", F.lit(False)).unionByName(
        matched_pending_lines.withColumn("has_waited", F.lit(True))
    )
