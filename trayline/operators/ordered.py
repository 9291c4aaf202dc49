"""Skew-resistant running aggregates, row numbering and ordered string concatenation.

A window sends all rows of a key to one task. To avoid that, large groups are split into blocks at
quantiles of the order column. Each block is aggregated, the partial aggregates are accumulated, and
each block is then processed independently, starting from the state of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trayline.functions.columns import ColumnOrName, as_column
from trayline.session import get_parallelism

# Session config for the maximum number of rows per key that a single task may sort.
GROUP_ROWS_SETTING = "spark.trayline.maxGroupRows"
DEFAULT_GROUP_ROWS = 50_000

_BLOCK = "_block"


@dataclass(frozen=True)
class WindowAggregate:
    """An associative aggregate of ``value`` that can be reapplied to per-block partial results."""

    value: Column
    of_sorted: Callable[[Column], Column]
    of_unsorted: Callable[[Column, Column], Column]

    def of_group(self, order_col: str) -> Column:
        """Return the aggregate expression for a whole group, ordered by ``order_col``."""
        return self.of_unsorted(self.value, F.col(order_col))


def last_non_null(value: ColumnOrName) -> WindowAggregate:
    """Build an aggregate that returns the last non-null value."""
    return WindowAggregate(
        as_column(value),
        lambda values: F.last(values, ignorenulls=True),
        lambda values, order_col: F.max_by(
            values, F.when(values.isNotNull(), order_col)
        ),
    )


def first_non_null(value: ColumnOrName) -> WindowAggregate:
    """Build an aggregate that returns the first non-null value."""
    return WindowAggregate(
        as_column(value),
        lambda values: F.first(values, ignorenulls=True),
        lambda values, order_col: F.min_by(
            values, F.when(values.isNotNull(), order_col)
        ),
    )


def total(value: ColumnOrName) -> WindowAggregate:
    """Build an aggregate that sums the values."""
    return WindowAggregate(as_column(value), F.sum, lambda values, _: F.sum(values))


def with_preceding_aggregates(
    rows: DataFrame, keys: Sequence[str], order_col: str, **aggregates: WindowAggregate
) -> DataFrame:
    """Add each aggregate over the preceding rows with the same key, or null if there are none.

    ``order_col`` must be numeric, non-null and unique within a key. ``rows`` is read more than
    once, so materialize it first if it is expensive to compute.
    """
    with_values = rows.withColumns(
        {name: agg.value for name, agg in aggregates.items()}
    )
    bucketed = _split_large_groups(with_values, keys, order_col)
    if bucketed is None:
        return _aggregate_preceding(
            with_values, Window.partitionBy(*keys).orderBy(order_col), aggregates
        )

    agg_exprs = [
        agg.of_unsorted(F.col(name), F.col(order_col)).alias(name)
        for name, agg in aggregates.items()
    ]
    block_aggregates = (
        bucketed.dropna(subset=[_BLOCK]).groupBy(*keys, _BLOCK).agg(*agg_exprs)
    )
    # A seed row carries the aggregate of all earlier blocks. Its null order value sorts it first.
    seed_rows = _aggregate_preceding(
        block_aggregates, Window.partitionBy(*keys).orderBy(_BLOCK), aggregates
    )
    seeded = bucketed.unionByName(seed_rows, allowMissingColumns=True)
    running = _aggregate_preceding(
        seeded, Window.partitionBy(*keys, _BLOCK).orderBy(order_col), aggregates
    )
    return running.filter(F.col(order_col).isNotNull()).drop(_BLOCK)


def with_group_row_number(
    rows: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key, ordered by ``order_col``."""
    with_counts = with_preceding_aggregates(
        rows, keys, order_col, **{output_col: total(F.lit(1))}
    )
    return with_counts.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)


def concat_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    text_col: str,
    separator: str = "",
) -> DataFrame:
    """Concatenate ``text_col`` into one row per key, ordered by ``order_col``.

    Large groups are sorted and concatenated per block, so the final step only combines a few
    partial strings. The result still grows with the group and is subject to Spark's 2 GB value
    limit; ``write_documents`` writes text of any length without holding it in memory.
    """
    sorted_texts = F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col]
    concatenated = F.array_join(sorted_texts, separator).alias(text_col)
    bucketed = _split_large_groups(rows, keys, order_col)
    if bucketed is not None:
        rows = bucketed.groupBy(*keys, _BLOCK).agg(
            F.min(order_col).alias(order_col), concatenated
        )
    return rows.groupBy(*keys).agg(concatenated)


def with_global_row_number(
    rows: DataFrame, order_col: str, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after`` + 1, ordered by ``order_col``.

    ``order_col`` must be numeric, unique and non-null. It alone determines the numbering, which is
    therefore stable across task retries and reruns. ``rows`` is read more than once.
    """
    bucketizer = _build_block_bucketizer(rows, order_col)
    bucketed = bucketizer.transform(rows).withColumn(_BLOCK, F.col(_BLOCK).cast("int"))
    block_sizes = dict(bucketed.groupBy(_BLOCK).count().collect())
    blocks = range(len(bucketizer.getSplits()) - 1)
    offsets = accumulate((block_sizes.get(block, 0) for block in blocks), initial=after)
    offset = F.array(*map(F.lit, offsets)).cast("array<bigint>")[F.col(_BLOCK)]
    block_row_number = F.row_number().over(
        Window.partitionBy(_BLOCK).orderBy(order_col)
    )
    return bucketed.withColumn(output_col, offset + block_row_number).drop(_BLOCK)


def _aggregate_preceding(
    rows: DataFrame, window: WindowSpec, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {
            name: agg.of_sorted(F.col(name)).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )


def _split_large_groups(
    rows: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame | None:
    """Add a block number (null for small groups), or return ``None`` if all groups are small.

    Only the N largest groups are considered, where N is the parallelism: any smaller group holds
    less than one task's share of the rows.
    """
    spark = rows.sparkSession
    max_group_rows = int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))
    group_hash = F.xxhash64(*keys)
    group_sizes = (
        rows.groupBy(group_hash.alias("group"))
        .count()
        .filter(F.col("count") > max_group_rows)
    )
    largest_groups = group_sizes.orderBy(F.desc("count")).take(get_parallelism(spark))
    if not largest_groups:
        return None
    is_large = group_hash.isin([row["group"] for row in largest_groups])
    bucketed = _build_block_bucketizer(rows.filter(is_large), order_col).transform(rows)
    return bucketed.withColumn(_BLOCK, F.when(is_large, F.col(_BLOCK)))


def _build_block_bucketizer(rows: DataFrame, order_col: str) -> Bucketizer:
    """Build a bucketizer that splits ``order_col`` at its quantiles into one block per task."""
    num_blocks = get_parallelism(rows.sparkSession)
    probabilities = [block / num_blocks for block in range(1, num_blocks + 1)]
    quantiles = rows.approxQuantile(
        order_col, probabilities, relativeError=0.1 / num_blocks
    ) or [0.0]
    return Bucketizer(
        splits=[-inf, *sorted(set(quantiles)), inf],
        inputCol=order_col,
        outputCol=_BLOCK,
    )
