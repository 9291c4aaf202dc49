"""Exact deduplication with two-pass Bloom filtering, using only the DataFrame API.

The first pass counts text digests to build a Bloom filter of possible duplicates. In the second,
only the rows that match the filter are shuffled and compared by their full SHA-256. All other rows
are guaranteed to be unique and skip the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayline.functions.columns import with_pushdown_barrier
from trayline.llm.bloom import BloomFilter
from trayline.llm.corpus import pack_rows, row_tiebreaker, unpack_rows
from trayline.llm.text import collapse_whitespace
from trayline.session import materialize, get_parallelism


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every document.

    Texts are compared after normalizing whitespace, with null treated as empty. Exactly one row
    per duplicate group is marked ``kept``: the one with the smallest ``doc_id``, which becomes the
    group's ``keep_id``. Null IDs sort last and ties are broken deterministically. The full text is
    hashed, other columns are preserved, and empty input produces empty output.
    """
    marked_df = _group_by_text_hash(docs).withColumnRenamed("digest", "text_sha256")
    return unpack_rows(marked_df, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``mark_exact_duplicates`` keeps, with only the input columns."""
    return unpack_rows(_group_by_text_hash(docs).filter("kept"))


def mark_duplicate_groups(packed_df: DataFrame, row_count: int) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to packed rows with ``id`` and ``digest``."""
    duplicate_filter = BloomFilter.of_repeats(packed_df, "digest", row_count)
    candidates_df, unique_df = duplicate_filter.split(packed_df, "digest")
    singleton_columns = {
        "keep_id": F.col("id"),
        "group_size": F.lit(1).cast("bigint"),
        "kept": F.lit(True),
    }
    return _group_duplicate_candidates(candidates_df).unionByName(
        unique_df.withColumns(singleton_columns)
    )


def _group_by_text_hash(docs: DataFrame) -> DataFrame:
    digest = with_pushdown_barrier(F.sha2(collapse_whitespace("text"), 256))
    return mark_duplicate_groups(
        pack_rows(docs, id=F.col("doc_id"), digest=digest), docs.count()
    )


def _group_duplicate_candidates(candidates_df: DataFrame) -> DataFrame:
    """Mark duplicate groups using a salted two-stage aggregation to avoid skew.

    Row IDs are materialized, so they distinguish even identical rows and are stable across retries.
    """
    sort_key = F.struct(
        F.isnull("id").alias("is_unnamed"),
        "id",
        row_tiebreaker().alias("tiebreak"),
        F.monotonically_increasing_id().alias("number"),
    )
    ranked_df = materialize(candidates_df.withColumn("rank", sort_key))
    salt_count = F.lit(get_parallelism(candidates_df.sparkSession))
    salted_df = ranked_df.withColumn(
        "slice", F.pmod(F.xxhash64("rank.number"), salt_count)
    )

    salted_keys = ["digest", "slice"]
    digest_window = Window.partitionBy("digest")
    partial_agg_df = salted_df.groupBy(salted_keys).agg(
        F.min("rank").alias("rank"), F.count("*").alias("size")
    )
    totals_df = partial_agg_df.select(
        *salted_keys,
        F.min("rank").over(digest_window).alias("best"),
        F.sum("size").over(digest_window).alias("group_size"),
    )
    dedup_columns = {
        "keep_id": F.col("best.id"),
        "kept": F.col("rank.number") == F.col("best.number"),
    }
    return (
        salted_df.join(totals_df, salted_keys)
        .withColumns(dedup_columns)
        .drop("slice", "rank", "best")
    )
