"""Hot key detection and salting for skewed joins and aggregations.

Adaptive query execution detects skew by compressed size. Repeated rows compress very well, so it
can leave tens of millions of them in one task. The largest joins therefore count rows first.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.session import get_parallelism

ROWS_PER_SAMPLED_ROW = 500

SALT = "_salt"


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], id_col: str | None = None
) -> list[int]:
    """Return the hashes of keys with at least half a task's share of rows, based on a sample.

    There can be at most two such keys per task, and all of them are returned. They only affect
    partitioning, never query results. ``rows`` should be cheap to compute. Given a unique
    ``id_col``, sampling is pushed down to the scan, before any cleaning.
    """
    (hot_keys,) = find_hot_keys_per_key_set(rows, [keys], id_col)
    return hot_keys


def find_hot_keys_per_key_set(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], id_col: str | None = None
) -> list[list[int]]:
    """Find hot keys for several sets of key columns in a single pass. See ``find_hot_keys``."""
    if id_col is None:
        sample = rows.sample(1 / ROWS_PER_SAMPLED_ROW, seed=0)
    else:
        sample = rows.filter(
            F.xxhash64(id_col).between(0, 2**64 // ROWS_PER_SAMPLED_ROW)
        )
    hashes = F.array(*(F.xxhash64(*keys) for keys in key_sets))
    sampled_keys = sample.select(F.posexplode(hashes).alias("set", "key"))
    counts = (
        sampled_keys.groupingSets([["set", "key"], []], "set", "key")
        .count()
        .filter("count > 1")
    )
    max_hot_keys = 2 * get_parallelism(rows.sparkSession) * len(key_sets)
    # The grand total row, which has a null key, sorts first.
    top_counts = counts.orderBy(F.desc("count"), "key").take(max_hot_keys + 1)
    hot_key_counts = [
        row
        for row in top_counts[1:]
        if row["count"] * max_hot_keys >= top_counts[0]["count"]
    ]
    return [
        [row["key"] for row in hot_key_counts if row["set"] == i]
        for i in range(len(key_sets))
    ]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: Collection[int],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting ``hot_keys`` to spread their rows across partitions.

    If ``tasks`` is set, the join uses exactly that many partitions.
    """
    rows, lookup, keys = add_salt(rows, lookup, keys, hot_keys)
    if tasks:
        rows = rows.repartition(tasks, *keys)
        lookup = lookup.repartition(tasks, *keys)
    return rows.join(lookup, keys, how).drop(SALT)


def salted_sums(
    rows: DataFrame,
    keys: Sequence[str],
    sum_exprs: Sequence[Column],
    tasks: int | None,
    hot_keys: Collection[int] = (),
    hot_key_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Sum many small groups in ``tasks`` partitions. Each sum must keep its input column's name.

    Without ``tasks`` this is a plain ``groupBy``, which holds all groups of a file split or shuffle
    partition at once. Otherwise rows are repartitioned before aggregation. ``hot_keys``, which are
    hashes of ``hot_key_cols`` (default ``keys``), are salted and partially aggregated first.
    """
    if not tasks:
        return rows.groupBy(*keys).agg(*sum_exprs)
    if hot_keys:
        is_hot = key_hash(rows, hot_key_cols or keys).isin(*hot_keys)
        salted = rows.withColumn(
            SALT, F.when(is_hot, F.spark_partition_id()).otherwise(0)
        )
        rows = salted_sums(salted, [*keys, SALT], sum_exprs, tasks)
    return rows.repartition(tasks, *keys).groupBy(*keys).agg(*sum_exprs)


def add_salt(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_keys: Collection[int]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, with ``SALT`` added if there are hot keys.

    A hot row's salt comes from its partition id, which spreads even identical rows and is stable
    across task retries. The matching lookup row is replicated once per salt value.
    """
    if not hot_keys:
        return rows, lookup, list(keys)
    num_salts = get_parallelism(rows.sparkSession)
    is_hot = key_hash(rows, keys).isin(*hot_keys)
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        rows.withColumn(SALT, row_salt),
        lookup.withColumn(SALT, lookup_salts),
        [*keys, SALT],
    )


def key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys, casting them to their types in ``rows`` so equal values get the same hash."""
    return F.xxhash64(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))
