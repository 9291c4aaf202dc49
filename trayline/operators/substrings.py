"""Substring joins that avoid a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.operators.joins import lookup_join
from trayline.session import get_parallelism


def substring_join(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join ``texts`` to ``patterns``, returning one row per occurrence of the ``pattern`` column
    in the ``text`` column. Nulls and empty patterns never match.

    Each pattern is indexed by its longest prefix whose length is a power of two. Each text is split
    into n-grams of the few prefix lengths in use. Joining n-grams to prefixes gives the candidate
    lengths at each position, and a second equi-join verifies the full pattern. The cost scales with
    text length rather than the number of patterns. ``patterns`` is read several times.
    """
    patterns = patterns.filter(F.col("pattern") != "")
    length = F.length("pattern")
    prefix_width = F.pow(F.lit(2), F.length(F.bin(length)) - 1).cast("int")
    width_mask = patterns.agg(F.bit_or(prefix_width)).first()[0] or 0
    widths = [1 << bit for bit in range(31) if width_mask >> bit & 1]
    prefixes = patterns.select(
        F.xxhash64(F.left("pattern", prefix_width)).alias("opening"),
        length.alias("length"),
    ).distinct()

    last_start = F.length("text") - F.col("width") + 1
    ngrams = (
        texts.repartition(get_parallelism(texts.sparkSession), *texts.columns)
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start))),
        )
        .withColumn("opening", F.xxhash64(F.substr("text", "start", "width")))
    )
    candidates = (
        ngrams.join(prefixes, "opening")
        .filter(F.col("start") + F.col("length") - 1 <= F.length("text"))
        .select(*texts.columns, F.substr("text", "start", "length").alias("pattern"))
    )
    return lookup_join(candidates, patterns, ["pattern"])
