"""Time series operators.

Windows run over one row per key and day or time slot, so partition size is bounded by the time
range rather than by the number of events per key.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayline.functions.dates import timestamp_ntz_literal


def slot_start(timestamp_col: str, duration: timedelta) -> Column:
    """Floor a wall-clock timestamp to the start of its slot. ``duration`` must be whole seconds.

    Avoids ``date_trunc``, which is affected by the session time zone and its daylight saving gaps.
    """
    origin = timestamp_ntz_literal(datetime.min)
    second = timedelta(seconds=1)
    seconds = (F.col(timestamp_col) - origin).cast("bigint")
    return origin + F.lit(second) * (seconds - seconds % (duration // second))


def forward_fill(
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    max_days: int,
    output_col: str,
) -> DataFrame:
    """Repeat each row for every date (``output_col``) on which it is the latest for its key.

    A row is valid on its ``date_col`` and for up to ``max_days`` afterwards. An equi-join to the
    result is an as-of join. ``series`` must have one row per key and date.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    valid_through = F.least(F.date_add(date_col, max_days), F.date_sub(next_date, 1))
    return series.withColumn(output_col, valid_through).withColumn(
        output_col, F.explode(F.sequence(date_col, output_col))
    )


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's intervals at most ``gap`` apart into sessions, summing all other columns.

    An interval runs from ``first_at`` to ``last_at``, which are equal for a single event. Intervals
    starting in the same ``gap``-sized slot always share a session, so are merged before sorting.
    """
    sum_cols = [
        name for name in intervals.columns if name not in (*keys, "first_at", "last_at")
    ]
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    slots = intervals.groupBy(*keys, slot_start("first_at", gap).alias("slot")).agg(
        *agg_exprs
    )

    window = Window.partitionBy(*keys).orderBy("slot")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn("after_pause", F.col("first_at") > previous_end + F.lit(gap))
        .withColumn("session", F.count_if("after_pause").over(window))
        .groupBy(*keys, "session")
        .agg(*agg_exprs)
        .drop("session")
    )
