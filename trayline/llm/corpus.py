"""Helpers for reading a corpus, deriving row keys and preserving input columns in operators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.operators.joins import lookup_join
from trayline.operators.salting import find_hot_keys
from trayline.sources.locations import HadoopPath

ROW = "row"

# Typical size of a Parquet row group, the smallest unit that a scan can assign to a task.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning a single small file across all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if len(df.inputFiles()) == 1 and HadoopPath(spark, path).size() <= ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into the ``ROW`` struct to avoid name collisions with temporary columns."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return docs.select(F.struct("*").alias(ROW), *aliased_columns)


def unpack_rows(packed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpack the ``ROW`` struct and append ``extra_columns``, replacing any of the same name."""
    field_names = [
        name
        for name in packed_df.schema[ROW].dataType.names
        if name.lower() not in extra_columns
    ]
    return packed_df.select(
        *(F.col(ROW)[name].alias(name) for name in field_names), *extra_columns
    )


def row_tiebreaker() -> Column:
    """Hash the packed row for use as a deterministic sort tiebreaker."""
    return F.xxhash64(F.col(ROW).cast("string"))


def content_key(*columns: str) -> Column:
    """Build a compact join key from ``doc_id`` and a hash of ``columns``."""
    # Hash each column first so that (null, x) and (x, null) do not collide.
    content_hash = F.xxhash64(*map(F.xxhash64, columns))
    return F.struct(F.col("doc_id"), content_hash.alias("content"))


def skewed_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to ``lookup_df``, detecting and salting its hot keys."""
    return lookup_join(df, lookup_df, keys, how, find_hot_keys(df, keys))


@dataclass(frozen=True)
class Census:
    """A corpus's total text size in bytes and a ``bigint`` key identifying distinct documents."""

    text_bytes: int
    key: Column

    @classmethod
    def of(cls, docs: DataFrame) -> "Census":
        """Compute the corpus size and choose a document key.

        Prefers ``doc_id``, which compresses well. Falls back to a hash of ``doc_id`` and ``text``
        if any ID is null, duplicated or not castable to ``bigint``.
        """
        sizes_df = docs.groupBy(F.col("doc_id").try_cast("bigint").alias("id")).agg(
            F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")
        )
        row_count, id_count, text_bytes = sizes_df.agg(
            F.sum("rows"), F.count("id"), F.sum("bytes")
        ).first()
        key = (
            F.col("doc_id").cast("bigint")
            if row_count == id_count
            else F.xxhash64("doc_id", "text")
        )
        return cls(text_bytes or 0, key)
