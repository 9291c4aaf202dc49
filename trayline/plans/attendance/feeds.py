"""Read and write the tab-separated attendance feeds, one file or directory per provider."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.operators.joins import union_all
from trayline.session import run_in_parallel
from trayline.sources.delimited import (
    TAB,
    Records,
    number_lines,
    read_delimited,
    write_delimited,
)
from trayline.sources.locations import HadoopPath
from trayline.sources.schemas import FEED_FILE
from trayline.sources.tables import create_empty_df

log = logging.getLogger(__name__)

FEED_COLUMNS = (
    "seq",
    "feed",
    "school_name",
    "att_date",
    "membership",
    "absences",
    "attendance",
)


@dataclass(frozen=True)
class LoadedFeeds:
    """Raw feed rows (``lines``) and the IDs of the ``found`` and ``missing`` feeds."""

    lines: DataFrame
    found: tuple[int, ...]
    missing: tuple[int, ...]


def read_feeds(
    spark: SparkSession,
    paths: Mapping[int, str],
    records: Records = Records.ONE_PER_LINE,
    optional: Collection[str] = ("attendance",),
) -> LoadedFeeds:
    """Read each feed using its own header. ``paths`` maps feed IDs to files or directories.

    A missing feed is treated as empty so that the other schools are still audited. Any other
    problem raises an error, including a missing column not listed in ``optional``. Feeds without
    ``seq`` get consecutive sequence numbers, starting after the maximum ``seq`` of the other feeds.
    """

    def read_feed(feed: int) -> DataFrame | None:
        try:
            return read_delimited(
                spark,
                paths[feed],
                FEED_FILE,
                TAB,
                records,
                optional=optional,
                add_seq=False,
            )
        except FileNotFoundError:
            log.warning("Feed %d is missing: nothing lies at %s", feed, paths[feed])
            return None

    results = run_in_parallel(spark, *(partial(read_feed, feed) for feed in paths))
    feed_dfs = {feed: df for feed, df in zip(paths, results) if df is not None}
    feed_dfs |= _assign_missing_seq(spark, feed_dfs)
    tagged_dfs = [df.withColumn("feed", F.lit(feed)) for feed, df in feed_dfs.items()]
    empty_df = create_empty_df(spark, FEED_FILE).withColumn("feed", F.lit(0))
    return LoadedFeeds(
        lines=union_all([empty_df, *tagged_dfs]).select(*FEED_COLUMNS),
        found=tuple(feed_dfs),
        missing=tuple(feed for feed in paths if feed not in feed_dfs),
    )


def write_feeds(df: DataFrame, output_dir: str) -> dict[int, str]:
    """Write rows to a new directory, partitioned by feed. Return paths for ``read_feeds``."""
    write_delimited(df.select(*FEED_COLUMNS), output_dir, TAB, apart_by="feed")
    partition_dirs = HadoopPath(df.sparkSession, output_dir).names("feed=*")
    return {
        int(name.removeprefix("feed=")): f"{output_dir}/{name}"
        for name in partition_dirs
    }


def _assign_missing_seq(
    spark: SparkSession, feed_dfs: Mapping[int, DataFrame]
) -> dict[int, DataFrame]:
    """Return the feeds that lack ``seq``, adding sequence numbers unique across all feeds."""
    without_seq = sorted(
        feed for feed, df in feed_dfs.items() if "seq" not in df.columns
    )
    seq_dfs = [
        df.select("seq") for feed, df in feed_dfs.items() if feed not in without_seq
    ]
    offset = (
        (union_all(seq_dfs).agg(F.max("seq")).first()[0] or 0)
        if without_seq and seq_dfs
        else 0
    )
    numbered_dfs = run_in_parallel(
        spark, *(partial(number_lines, feed_dfs[feed]) for feed in without_seq)
    )
    result = {}
    for feed, df in zip(without_seq, numbered_dfs):
        result[feed] = df.withColumn("seq", F.col("seq") + offset)
        offset += df.count()
    return result
