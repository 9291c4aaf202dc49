"""Claim analyses that need no attendance data: outliers, trends and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayline.functions.counts import sum_or_zero
from trayline.functions.dates import month_start
from trayline.operators.histograms import with_median
from trayline.operators.joins import lookup_join
from trayline.operators.salting import find_hot_keys
from trayline.plans.claims.cleaning import SCHOOL_MEAL_KEYS

SERIES_KEYS = ("school_name", "meal_type")

# Scale factor that makes the median absolute deviation comparable to a standard deviation.
MAD_SCALE = 0.6745


def outliers(
    claims: DataFrame, max_score: float = 3.5, min_claims: int = 10
) -> DataFrame:
    """Find outlier claims per school and meal type using the modified z-score.

    The score uses the exact median and median absolute deviation (``mad``), which, unlike the
    mean, are robust to a few data entry errors.
    """
    keys = [*SERIES_KEYS, "total_meal_count"]
    valid_claims = claims.dropna(subset=keys)
    histogram = valid_claims.groupBy(*keys).count()
    deviation = F.col("total_meal_count") - F.col("median_count")
    median_df = with_median(histogram, SERIES_KEYS, "total_meal_count", "median_count")
    deviation_df = median_df.withColumn("distance", F.abs(deviation))
    mad_df = with_median(deviation_df, SERIES_KEYS, "distance", "mad")
    outlier_values = (
        mad_df.withColumn(
            "claims", F.sum("count").over(Window.partitionBy(*SERIES_KEYS))
        )
        .withColumn("score", F.try_divide(deviation * MAD_SCALE, "mad"))
        .filter((F.col("claims") >= min_claims) & (F.abs("score") > max_score))
    )
    hot_keys = find_hot_keys(valid_claims, keys, "seq")
    return lookup_join(valid_claims, outlier_values, keys, hot_keys=hot_keys).select(
        "seq", *SCHOOL_MEAL_KEYS, "total_meal_count", "median_count", "mad", "score"
    )


def compute_trends(claims: DataFrame) -> DataFrame:
    """Compute daily meal counts and their trends per school and meal type.

    Includes the 14-day trailing mean, week-over-week change and month-to-date total.
    """
    daily_totals = (
        claims.dropna(subset=[*SCHOOL_MEAL_KEYS, "total_meal_count"])
        .groupBy(*SERIES_KEYS, "sale_date")
        .agg(F.sum("total_meal_count").alias("claimed"))
        .withColumn("day_no", F.unix_date("sale_date"))
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("day_no")
    month_window = Window.partitionBy(*SERIES_KEYS, month_start("sale_date")).orderBy(
        "day_no"
    )
    prior_week_count = F.max("claimed").over(series_window.rangeBetween(-7, -7))
    trends = daily_totals.withColumns(
        {
            "trailing_mean": F.avg("claimed").over(series_window.rangeBetween(-13, 0)),
            "week_change": F.col("claimed") - prior_week_count,
        }
    )
    return trends.withColumn("month_to_date", F.sum("claimed").over(month_window)).drop(
        "day_no"
    )


def find_repeated_claims(claims: DataFrame) -> DataFrame:
    """Find combinations of school, day and meal type that have multiple claims.

    A claim with the same meal count as an earlier one in its group counts as a duplicate.
    """
    histogram = (
        claims.dropna(subset=list(SCHOOL_MEAL_KEYS))
        .groupBy(*SCHOOL_MEAL_KEYS, "total_meal_count")
        .agg(
            F.count("*").alias("lines"),
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
        )
    )
    row_count = F.col("lines")
    meal_count = F.col("total_meal_count")
    return (
        histogram.groupBy(*SCHOOL_MEAL_KEYS)
        .agg(
            F.sum(row_count).alias("line_count"),
            F.min("first").alias("first_seq"),
            F.max("last").alias("last_seq"),
            F.sum(row_count - 1).alias("copy_count"),
            sum_or_zero(row_count * meal_count).alias("claimed"),
            sum_or_zero((row_count - 1) * meal_count).alias("copied_meals"),
        )
        .filter(F.col("line_count") > 1)
    )
