"""Measure the lag from serving date to arrival to determine when a week is ready for review."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trayline.functions.counts import sum_or_zero
from trayline.functions.dates import parse_date, week_monday
from trayline.operators.histograms import with_percentile
from trayline.operators.joins import union_all

# Maps each table to its (serving date, arrival timestamp) columns.
ARRIVAL_COLUMNS = {
    "meal_claims": ("sale_date", "received_at"),
    "attendance_feeds": ("att_date", "received_at"),
    "bulk_sales": ("transaction_date", "posted_at"),
    "person_sales": ("sale_date", "posted_at"),
}


def compute_weekly_lags(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row counts, arrivals after week end and lag in days per table and serving week.

    ``p99_lag`` is exact. Rows with a missing or unparseable serving date are excluded.
    """
    arrivals = union_all(
        tables[name].select(
            F.lit(name).alias("source_table"),
            _serving_day(tables[name], serving_col).alias("served"),
            F.col(arrival_col).cast("date").alias("arrived"),
        )
        for name, (serving_col, arrival_col) in ARRIVAL_COLUMNS.items()
    )
    arrival_counts = (
        arrivals.groupBy("source_table", "served", "arrived").count().dropna()
    )
    lags = arrival_counts.withColumns(
        {"week_monday": week_monday("served"), "lag": F.datediff("arrived", "served")}
    )
    group_keys = ["source_table", "week_monday"]
    arrived_after_week = F.col("arrived") > F.date_add("week_monday", 6)
    return (
        with_percentile(lags, group_keys, "lag", 99, "p99_lag")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero("count", where=arrived_after_week).alias("after_week_count"),
            F.max("p99_lag").alias("p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def _serving_day(df: DataFrame, column: str) -> Column:
    is_string = isinstance(df.schema[column].dataType, StringType)
    return parse_date(column) if is_string else F.col(column)
