"""Exact quantiles from histograms.

A histogram has one row per group and distinct value, with a ``count``. It is built with a regular
aggregation that reduces skewed groups before the shuffle, so only the distinct values need to be
sorted. This suits low-cardinality integers such as meal or day counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's median of ``value_col``, averaging the middle two for an even count."""
    group_window = Window.partitionBy(*keys)
    midpoint_offset = 2 * _cumulative_count(keys, value_col) - F.sum("count").over(
        group_window
    )
    lower = F.min(F.when(F.col(output_col) >= 0, F.col(value_col))).over(group_window)
    upper = F.min(F.when(F.col(output_col) > 0, F.col(value_col))).over(group_window)
    median = (lower.cast("double") + upper) / 2
    return histogram.withColumn(output_col, midpoint_offset).withColumn(
        output_col, median
    )


def with_percentile(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    output_col: str,
) -> DataFrame:
    """Add each group's nearest-rank percentile of ``value_col``, for ``percent`` from 0 to 100."""
    group_window = Window.partitionBy(*keys)
    meets_threshold = 100 * _cumulative_count(keys, value_col) >= percent * F.sum(
        "count"
    ).over(group_window)
    percentile = F.min(F.when(F.col(output_col), F.col(value_col))).over(group_window)
    return histogram.withColumn(output_col, meets_threshold).withColumn(
        output_col, percentile
    )


def _cumulative_count(keys: Sequence[str], value_col: str) -> Column:
    return F.sum("count").over(Window.partitionBy(*keys).orderBy(value_col))
