"""Jobs that write the meal extract, load it incrementally, and refresh the dashboard tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.counts import sum_or_zero
from trayline.functions.dates import LoadWindow, month_start
from trayline.plans.sales import dashboard, reports
from trayline.plans.sales.extract import build_counted_lines, build_meal_extract
from trayline.plans.sales.tables import (
    MissingDateError,
    Period,
    SalesTables,
    matches_region,
)
from trayline.session import materialize, temporary_scratch
from trayline.sources.delimited import COMMA, Records, read_delimited, write_delimited
from trayline.sources.store import Snapshot, publish
from trayline.sources.tables import create_literal_df

log = logging.getLogger(__name__)

_CALL_SCHEMA = "call_no int, status string, message string, row_count bigint, total_meal_count bigint"


@dataclass(frozen=True)
class ExtractCall:
    """An unvalidated extract request. A ``region`` of ``None`` selects all regions."""

    region: str | None
    start: date | None
    end: date | None


def write_extract(
    spark: SparkSession, data_dir: str, call: ExtractCall, output: str
) -> DataFrame:
    """Publish one extract as the CSV output ``report`` and return the written data.

    Raises ``MissingDateError`` before reading any data if the start or end date is missing.
    """
    period = Period(call.start, call.end)
    tables = (
        SalesTables.read(spark, data_dir).served_in([period]).in_region(call.region)
    )
    report_df = build_meal_extract(tables)
    with publish(spark, output) as draft:
        write_delimited(report_df, draft.new_folder("report"))
    return read_delimited(
        spark,
        draft.path("report"),
        report_df.schema,
        COMMA,
        Records.AS_WRITTEN,
        keep_empty_text=True,
    )


def process_extract_calls(
    tables: SalesTables, calls: Mapping[int, ExtractCall], output: str
) -> Snapshot:
    """Publish ``report_<call_no>`` for each valid call and record every status in ``calls``.

    Invalid calls are rejected without failing the batch. Sales are read and joined once, over the
    union of all requested date ranges.
    """
    periods, status_rows = {}, []
    for call_no, call in calls.items():
        try:
            periods[call_no] = Period(call.start, call.end)
        except MissingDateError as error:
            status_rows.append((call_no, "rejected", str(error), None, None))

    extract_df = materialize(
        build_meal_extract(tables.served_in(list(periods.values())))
    )
    call_filters = {
        call_no: period.covers("sale_date") & matches_region(calls[call_no].region)
        for call_no, period in periods.items()
    }
    totals = _collect_totals_per_call(extract_df, call_filters)
    with publish(extract_df.sparkSession, output) as draft:
        for call_no, predicate in call_filters.items():
            write_delimited(
                extract_df.filter(predicate), draft.new_folder(f"report_{call_no}")
            )
            status_rows.append((call_no, "ok", None, *totals.get(call_no, (0, 0))))
        draft.replace(
            "calls",
            create_literal_df(
                extract_df.sparkSession, sorted(status_rows), _CALL_SCHEMA
            ),
        )
    return draft


def load_extract(tables: SalesTables, window: LoadWindow, output: str) -> Snapshot:
    """Append the sales posted in ``window`` to the ``extract`` table, partitioned by sale date.

    Late-arriving sales add files to their sale date's partition; existing files are not modified.
    Loads are atomic and idempotent: each is recorded on commit, so rerunning it is a no-op. A
    different window that overlaps a committed load raises ``ValueError``.
    """
    snapshot = Snapshot(tables.spark, output)
    if window.label in snapshot.labels:
        log.info("The load %s is already complete", window.label)
        return snapshot
    for label in snapshot.labels:
        if window.overlaps(LoadWindow.from_label(label)):
            raise ValueError(
                f"The load {window.label} overlaps the complete load {label}"
            )

    with publish(tables.spark, output, window.label) as draft:
        draft.append(
            "extract", build_meal_extract(tables.posted_in(window)), "sale_date"
        )
    return draft


def summarise_stored_extract(snapshot: Snapshot) -> DataFrame:
    """Return the stored extract's control totals and load count per sale date and entry method."""
    grouped = snapshot.read_with_run("extract").groupBy("sale_date", "entry_method")
    return grouped.agg(*_control_totals(), F.count_distinct("run").alias("load_count"))


def store_daily_counts(tables: SalesTables, output: str) -> Snapshot:
    """Publish the ``daily_meal_counts`` fact table, partitioned by sale date.

    Each write task sorts all its rows, so large tables are range-partitioned by date and campus.
    """
    counts_df = reports.compute_daily_counts(tables)
    num_partitions = tables.line_tasks
    if num_partitions:
        counts_df = counts_df.repartitionByRange(num_partitions, "sale_date", "campus")
    with publish(tables.spark, output) as draft:
        draft.replace(
            "daily_meal_counts", counts_df, "sale_date", rebalance=not num_partitions
        )
    return draft


def store_dashboard(
    tables: SalesTables, school_days: DataFrame, output: str
) -> Snapshot:
    """Publish the dashboard tables atomically, so readers never see a mix of two refreshes.

    Writes ``meal_facts`` (partitioned by month), ``regional_weeks``, ``menu_months``, ``schools``
    and ``dates``. Sale headers are joined to their lines once and reused for every table.
    """
    with temporary_scratch(tables.spark), publish(tables.spark, output) as draft:
        lines_df = materialize(build_counted_lines(tables).drop("sale_id"))
        facts_df = dashboard.meal_facts(lines_df, tables, school_days)
        facts_with_month_df = facts_df.withColumn(
            "month_start", month_start("sale_date")
        )
        draft.replace("meal_facts", facts_with_month_df, "month_start", rebalance=False)
        facts_df = draft.read("meal_facts")
        with draft.together():
            draft.replace("regional_weeks", dashboard.regional_weeks(facts_df))
            draft.replace("schools", dashboard.build_school_dimension(facts_df))
            draft.replace("dates", dashboard.build_date_dimension(facts_df))
            draft.replace("menu_months", dashboard.menu_months(lines_df, tables))
    return draft


def _control_totals() -> list[Column]:
    total_meals = sum_or_zero("total_meal_count").alias("total_meal_count")
    return [F.count("*").alias("row_count"), total_meals]


def _collect_totals_per_call(
    extract_df: DataFrame, call_filters: Mapping[int, Column]
) -> dict[int, list[int]]:
    call_numbers = F.array(
        *(F.when(predicate, call_no) for call_no, predicate in call_filters.items())
    )
    exploded_df = extract_df.withColumn(
        "call_no", F.explode(call_numbers.cast("array<int>"))
    )
    totals_df = exploded_df.groupBy("call_no").agg(*_control_totals())
    return {call_no: totals for call_no, *totals in totals_df.collect()}
