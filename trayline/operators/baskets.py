"""Market basket analysis: count item co-occurrences."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.operators.joins import broadcast_if_small, lookup_join
from trayline.session import materialize, get_parallelism

ITEM_BLOCK_SIZE = 1024


def frequent_pairs(
    df: DataFrame, min_baskets: int, block_size: int = ITEM_BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``df`` must have two non-null columns, basket and item. Duplicate rows count once. The result
    has each pair's ``basket_count`` and the ``confidence`` and ``lift`` of ``item_a -> item_b``.

    Infrequent items are pruned first. The rest are counted and hashed into blocks of about
    ``block_size`` items. Baskets are aggregated per block, so row and task sizes do not grow with
    the largest basket. Identical itemsets are expanded into pairs once and weighted by their count.
    """
    df = df.toDF("basket", "item")
    frequent_items = materialize(
        df.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    item_count = frequent_items.count()
    block_count = max(1, ceil(item_count / block_size))
    # Keep baskets with only infrequent items as empty arrays, since they count towards lift.
    item_if_frequent = F.when(F.col("count").isNotNull(), F.col("item"))
    basket_blocks = (
        df.join(broadcast_if_small(frequent_items, item_count), "item", "left")
        .groupBy(
            "basket", F.pmod(F.xxhash64("item"), F.lit(block_count)).alias("shelf")
        )
        .agg(F.sort_array(F.collect_set(item_if_frequent)).alias("items"))
    )
    if block_count == 1:
        pair_counts, total_baskets = _count_single_block(basket_blocks)
    else:
        pair_counts, total_baskets = _count_across_blocks(basket_blocks, min_baskets)
    return _with_association_metrics(
        materialize(pair_counts), total_baskets, min_baskets
    )


def _count_single_block(basket_blocks: DataFrame) -> tuple[DataFrame, int]:
    itemsets = materialize(basket_blocks.groupBy("items").count())
    block_pairs = itemsets.select(
        F.col("items").alias("left"), F.col("items").alias("right"), "count"
    )
    return _count_pairs(block_pairs), itemsets.agg(F.sum("count")).first()[0]


def _count_across_blocks(
    basket_blocks: DataFrame, min_baskets: int
) -> tuple[DataFrame, int]:
    """Count pairs by self-joining each basket's blocks, handling the largest baskets separately.

    A frequent pair must occur at least once outside the ``min_baskets - 1`` largest baskets. Those
    baskets are therefore never expanded into pairs and only add to existing candidates' counts.
    """
    basket_blocks = materialize(basket_blocks)
    sizes = basket_blocks.groupBy("basket").agg(F.sum(F.size("items")).alias("size"))
    largest_ids = [
        row.basket
        for row in sizes.orderBy(F.desc("size")).take(max(0, min_baskets - 1))
    ]
    is_large = F.col("basket").isin(largest_ids)

    left, right = (
        basket_blocks.filter(~is_large).select("basket", F.col("items").alias(side))
        for side in ("left", "right")
    )
    pair_counts = _count_pairs(
        left.join(right, "basket").groupBy("left", "right").count()
    )
    large_baskets_by_item = (
        basket_blocks.filter(is_large)
        .select("basket", F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.collect_list("basket"))
    )
    for key in ("item_a", "item_b"):
        pair_counts = lookup_join(
            pair_counts, large_baskets_by_item.toDF(key, f"{key}_in"), [key], "left"
        )
    large_basket_count = F.zeroifnull(
        F.array_size(F.array_intersect("item_a_in", "item_b_in"))
    )
    total = (F.col("basket_count") + large_basket_count).alias("basket_count")
    return pair_counts.select("item_a", "item_b", total), sizes.count()


def _count_pairs(block_pairs: DataFrame) -> DataFrame:
    """Explode ``left`` and ``right`` into pairs ``item_a <= item_b`` and sum ``count`` per pair."""
    return (
        block_pairs.repartition(
            get_parallelism(block_pairs.sparkSession), "left", "right"
        )
        .withColumn("item_a", F.explode("left"))
        .withColumn("item_b", F.explode("right"))
        .filter(F.col("item_a") <= F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("basket_count"))
    )


def _with_association_metrics(
    pair_counts: DataFrame, total_baskets: int, min_baskets: int
) -> DataFrame:
    """Return frequent pairs with confidence and lift. Self-pairs provide the per-item counts."""
    item_a = F.col("item_a")
    item_b = F.col("item_b")
    basket_count = F.col("basket_count")
    item_counts = pair_counts.filter(item_a == item_b)
    confidence = basket_count / F.col("with_a")
    lift = confidence / (F.col("with_b") / total_baskets)
    return (
        pair_counts.filter((item_a < item_b) & (basket_count >= min_baskets))
        .join(item_counts.select("item_a", basket_count.alias("with_a")), "item_a")
        .join(item_counts.select("item_b", basket_count.alias("with_b")), "item_b")
        .select(
            item_a,
            item_b,
            basket_count,
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
    )
