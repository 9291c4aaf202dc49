"""Mergeable quantile sketches stored as DataFrames.

A sketch counts values in buckets whose bounds grow geometrically (Masson, Rim and Lee, "DDSketch",
2019). It has one row per ``bucket``, with its ``count``. Merging sums the counts, so combining
partial sketches in any order gives the same result as a single pass. Quantile estimates have a
relative error of at most ``RELATIVE_ACCURACY``. Values must be non-negative, and those below
``MIN_INDEXABLE_VALUE`` are clamped to it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIVE_ACCURACY = 0.005
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of ``value_col`` per key, ignoring missing values."""
    bucket = F.ceil(
        F.ln(F.greatest(value_col, F.lit(MIN_INDEXABLE_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return df.dropna(subset=[value_col]).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same key by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the total ``count`` per key, and one quantile column per named probability.

    Each quantile estimates the smallest value whose cumulative frequency reaches the probability.
    """
    buckets = F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("buckets")
    histograms = sketches.groupBy(*keys).agg(F.sum("count").alias("count"), buckets)
    return histograms.select(
        *keys,
        "count",
        *(_estimate_quantile(probabilities[name]).alias(name) for name in probabilities)
    )


def _estimate_quantile(probability: float) -> Column:
    def accumulate_bucket(acc: Column, bucket: Column) -> Column:
        next_acc = bucket.withField("count", acc["count"] + bucket["count"])
        return F.when(acc["count"] / F.col("count") >= probability, acc).otherwise(
            next_acc
        )

    first = F.col("buckets")[0]
    rest = F.slice("buckets", 2, F.size("buckets"))
    return F.pow(
        F.lit(_BUCKET_GROWTH_FACTOR),
        F.aggregate(rest, first, accumulate_bucket)["bucket"],
    ) * (1 - RELATIVE_ACCURACY)
