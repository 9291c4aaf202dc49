"""School segmentation by breakfast and lunch participation (meals per student present)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.operators.clustering import exact_mean, k_means, nearest_centroid
from trayline.plans.claims.cleaning import SCHOOL_MEAL_KEYS
from trayline.session import materialize

RATE_COLUMNS = {"Breakfast": "breakfast_rate", "Lunch": "lunch_rate"}


def compute_participation_rates(audited: DataFrame) -> DataFrame:
    """Average each school's daily rates, clipped to [0, 1]. Drop schools missing either rate."""
    rate = F.sum("total_meal_count") / F.col("attendance")
    daily_rates = (
        audited.filter(
            (F.col("attendance") > 0) & F.col("meal_type").isin(*RATE_COLUMNS)
        )
        .groupBy(*SCHOOL_MEAL_KEYS, "attendance")
        .agg(F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0)).alias("rate"))
    )
    pivot_exprs = {
        name: F.when(F.col("meal_type") == meal, F.col("rate"))
        for meal, name in RATE_COLUMNS.items()
    }
    means = (exact_mean(name).alias(name) for name in pivot_exprs)
    return (
        daily_rates.withColumns(pivot_exprs).groupBy("school_name").agg(*means).dropna()
    )


def with_segment(
    rates: DataFrame, num_segments: int = 4, **kmeans_kwargs: int
) -> DataFrame:
    """Add each school's ``segment``, numbered from 0 by ascending breakfast rate.

    ``kmeans_kwargs`` are forwarded to ``k_means``.
    """
    rates = materialize(rates)
    centroids = k_means(
        rates.select(*RATE_COLUMNS.values()), num_segments, **kmeans_kwargs
    )
    return rates.withColumn(
        "segment", nearest_centroid(*RATE_COLUMNS.values(), centroids)
    )


def compute_segment_centroids(schools: DataFrame) -> DataFrame:
    """Return the mean rates and school count for each segment."""
    means = (exact_mean(name).alias(name) for name in RATE_COLUMNS.values())
    return schools.groupBy("segment").agg(*means, F.count("*").alias("school_count"))
