"""Sharding by proportional stratified interleaving.

The rows of each source are ranked by a seeded hash. A row's *fraction* is its rank divided by the
size of its source, so sorting by fraction spreads every source evenly across the corpus. Any
contiguous range in that order, and therefore every shard, has the same source mix as the corpus.

Both the per-source and global ranks are computed within blocks and offset by the sizes of the
preceding blocks, so no task has to hold an entire source or shard.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayline.llm.corpus import pack_rows, row_tiebreaker, unpack_rows
from trayline.session import get_parallelism


def assign_shards(
    docs: DataFrame,
    shard_count: int,
    seed: int = 0,
    strata: Sequence[str] = ("source",),
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, with consecutive slots within each shard.

    Shard row counts differ by at most one, and some shards are empty if there are fewer rows than
    shards. The result depends only on the rows and ``seed``, not on input order or partitioning.
    ``identity`` lists the columns hashed to randomize the order; rows with duplicate or null keys
    still each get a slot. A null in ``strata`` is a regular grouping value. Text is not inspected.
    Other columns are preserved, and empty input gives empty output.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")
    block_count = get_parallelism(docs.sparkSession)
    packed = pack_rows(
        docs, stratum=F.struct(*strata), draw=_uniform_hash(seed, *identity)
    )
    with_fraction = _with_fraction(packed, seed, block_count, row_tiebreaker())

    # Tiebreaking does not affect block sizes, so omit it to avoid reading and shuffling other columns.
    block_sizes = dict(
        _with_fraction(packed, seed, block_count).groupBy("block").count().collect()
    )
    *offsets, row_count = accumulate(
        (block_sizes.get(b, 0) for b in range(block_count)), initial=0
    )
    offset = F.lit(offsets).cast("array<bigint>")[F.col("block")]
    block_window = Window.partitionBy("block").orderBy("fraction", "stratum")
    ranked = with_fraction.withColumn(
        "place", offset + F.row_number().over(block_window) - 1
    )

    shard = F.expr(f"int(place * {shard_count} div {max(row_count, 1)})")
    shard_start = F.expr(
        f"(bigint(shard) * {row_count} + {shard_count - 1}) div {shard_count}"
    )
    sharded = ranked.withColumn("shard", shard).withColumn(
        "slot", F.col("place") - shard_start
    )
    return unpack_rows(sharded, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitions ``shard=<n>`` under ``path``, which must not already exist.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sort_cols = ("shard", "slot")
    partitioned = sharded.repartitionByRange(
        get_parallelism(sharded.sparkSession), *sort_cols
    )
    partitioned.sortWithinPartitions(*sort_cols).write.partitionBy("shard").parquet(
        path
    )


def _with_fraction(
    df: DataFrame, seed: int, block_count: int, *tiebreakers: Column
) -> DataFrame:
    """Add ``fraction``, the row's relative rank in its stratum, and ``block``, its range bucket."""
    keys = ["stratum", "block"]
    bucketed = df.withColumn("block", _block_index("draw", block_count))
    stratum_window = Window.partitionBy("stratum")
    block_sizes = bucketed.groupBy(keys).count()
    offsets = block_sizes.select(
        *keys,
        (F.sum("count").over(stratum_window.orderBy("block")) - F.col("count")).alias(
            "offset"
        ),
        F.sum("count").over(stratum_window).alias("stratum_size"),
    )
    block_window = Window.partitionBy(keys).orderBy("draw", *tiebreakers)
    rank = F.col("offset") + F.row_number().over(block_window) - 1
    # Per-stratum jitter keeps small sources from all starting in the same shard.
    jitter = _uniform_hash(seed, "stratum")
    fraction = (rank + jitter) / F.col("stratum_size")
    ranked = bucketed.join(offsets, keys).withColumn("fraction", fraction)
    return ranked.withColumn("block", _block_index("fraction", block_count))


def _uniform_hash(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def _block_index(fraction_col: str, block_count: int) -> Column:
    return F.least(
        (F.col(fraction_col) * block_count).cast("int"), F.lit(block_count - 1)
    )
