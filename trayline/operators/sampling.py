"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayline.session import materialize


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], id_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum, or all if it has fewer. Null is its own stratum.

    Adds ``stratum_size`` and ``weight``, the number of rows each sampled row represents. Rows with
    the lowest hash of the seed and the unique ``id_col`` are selected, so the sample does not
    depend on input order or partitioning. A histogram of hash bit lengths gives a cutoff for each
    stratum, which leaves only about twice ``sample_size`` rows per stratum to sort.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1)
    hashed = materialize(df).withColumns(
        {
            "stratum": F.struct(*strata_cols),
            "ticket": row_hash,
            "bits": F.floor(F.log2(row_hash + 1.0)),
        }
    )
    stratum_window = Window.partitionBy("stratum")
    preceding_count = F.sum("count").over(stratum_window.orderBy("bits")) - F.col(
        "count"
    )
    cutoffs = materialize(
        hashed.groupBy("stratum", "bits")
        .count()
        .withColumn("can_win", preceding_count < sample_size)
        .groupBy("stratum")
        .agg(
            F.sum("count").alias("stratum_size"),
            F.max(F.when(F.col("can_win"), F.col("bits"))).alias("most_bits"),
        )
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return (
        hashed.join(cutoffs, "stratum")
        .filter(F.col("bits") <= F.col("most_bits"))
        .withColumn(
            "place", F.row_number().over(stratum_window.orderBy("ticket", id_col))
        )
        .filter(F.col("place") <= sample_size)
        .select(*df.columns, "stratum_size", weight.alias("weight"))
    )
