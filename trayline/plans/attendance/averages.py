"""Average daily attendance, the metric used for funding and staffing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayline.functions.counts import share
from trayline.functions.dates import month_start


def compute_monthly_averages(school_days: DataFrame) -> DataFrame:
    """Average membership and attendance per school and month, over days with non-null attendance.

    ``rate_change`` is relative to the previous calendar month, and is null if that month is missing.
    """
    monthly_averages = (
        school_days.filter(F.col("attendance").isNotNull())
        .groupBy("school_name", month_start("att_date").alias("month_start"))
        .agg(
            F.count("*").alias("day_count"),
            F.avg("membership").alias("average_membership"),
            F.avg("attendance").alias("average_attendance"),
            share(F.sum("attendance"), F.sum("membership")).alias("attendance_rate"),
        )
    )
    school_window = Window.partitionBy("school_name").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(school_window) == F.add_months(
        "month_start", -1
    )
    rate_change = F.col("attendance_rate") - F.lag("attendance_rate").over(
        school_window
    )
    return monthly_averages.withColumn(
        "rate_change", F.when(is_consecutive, rate_change)
    )
