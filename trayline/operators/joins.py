"""Join and union helpers that let adaptive query execution (AQE) split skewed partitions.

Spark chooses a broadcast or shuffle join from runtime statistics. In a shuffle join it can split a
skewed partition across tasks, but only if both sides come directly from a shuffle and the skewed
side is not the nullable side of an outer join. These helpers ensure both conditions hold.
"""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.operators.salting import SALT, add_salt, key_hash

MAX_BROADCAST_ROWS = 100_000
ROWS_PER_TASK = 1_000_000

_KEY_HASH = "_key_hash"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: Collection[int] = (),
    carry_hash: bool = True,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` with few rows per key.

    A lookup just aggregated by ``keys`` would reuse its partitioning, which prevents skew
    splitting. Adding a hash of the keys to the join forces a separate shuffle and lets the sort
    compare integers instead of strings with common prefixes. Known ``hot_keys`` are salted.

    The hash does not compress, so it adds significant overhead to narrow rows. If ``carry_hash``
    is false, it is recomputed after the shuffle and the column order of ``rows`` is preserved.
    """
    rows, lookup, keys = add_salt(rows, lookup, keys, hot_keys)
    join_hash = key_hash(rows, keys)
    if not carry_hash:
        lookup_aliases = {key: f"_lookup_{key}" for key in keys}
        lookup_hash = key_hash(
            rows.withColumnsRenamed(lookup_aliases), list(lookup_aliases.values())
        )
        join_conditions = [
            join_hash == lookup_hash,
            *(F.col(key) == F.col(lookup_aliases[key]) for key in keys),
        ]
        joined = rows.join(
            lookup.withColumnsRenamed(lookup_aliases), join_conditions, how
        )
        return joined.drop(*lookup_aliases.values(), SALT)
    rows = rows.withColumn(_KEY_HASH, join_hash)
    lookup = lookup.withColumn(_KEY_HASH, join_hash)
    return rows.join(lookup, [_KEY_HASH, *keys], how).drop(_KEY_HASH, SALT)


def flag_matches(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    hot_keys: Collection[int] = (),
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if ``other_df`` has the same non-null keys."""
    distinct_keys = other_df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    joined = lookup_join(rows, distinct_keys, keys, "left", hot_keys)
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join ``parents``, unique by ``key``, to potentially skewed ``children``.

    Uses an inner join, which AQE can split, and unions in the parents that have no children.
    """
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return lookup_join(children, parents, [key]).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def filter_to_key_range(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the min/max range of ``key`` in ``other_df`` before a join.

    No matches are lost. The bounds are collected eagerly so they are pushed down to the scan as
    literals. When keys increase over time, this skips most files or row groups.
    """
    min_key, max_key = other_df.agg(F.min(key), F.max(key)).first()
    return rows.filter(F.col(key).between(min_key, max_key))


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is within the broadcast limit."""
    return F.broadcast(lookup) if row_count <= MAX_BROADCAST_ROWS else lookup


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of the next join is broadcast.

    Spark estimates from file sizes, which account for neither compression nor ``explode``.
    """
    return rows.hint("merge")


def is_small(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_or_shuffle(lookup: DataFrame, row_count: int) -> DataFrame:
    """Choose the join strategy from a row count or upper bound, overriding Spark's estimate."""
    return F.broadcast(lookup) if is_small(row_count) else force_shuffle_join(lookup)


def estimate_join_partitions(*dfs: DataFrame) -> int | None:
    """Return the partition count for about ``ROWS_PER_TASK`` each, or ``None`` if one is enough.

    AQE sizes partitions by compressed bytes, which can put many millions of narrow rows in one
    task. The inputs should be cheap to count.
    """
    num_partitions = ceil(
        union_all(df.select(F.lit(1)) for df in dfs).count() / ROWS_PER_TASK
    )
    return (
        max(num_partitions, dfs[0].sparkSession.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
