"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.functions.columns import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: ColumnOrName
) -> DataFrame:
    """Return the first row per key by ``order_col``, preserving its null values.

    ``order_col`` must be non-null and unique within a key. Uses an aggregation instead of a
    window so that hot keys are partially aggregated before the shuffle.
    """
    agg_exprs = [
        F.min_by(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
