"""Substring deduplication across a corpus.

Each fixed-size sliding window of words gets a Rabin-Karp hash, the hashes are counted across the
corpus, and each document's repeated windows are merged into maximal intervals (based on Lee et al.,
"Deduplicating training data makes language models better", 2022). Text is shuffled only for
documents that contain a repeated passage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.bloom import bloom_left_join
from trayline.llm.corpus import ROW, Census, pack_rows, unpack_rows
from trayline.llm.text import WORD_PATTERN, indices, let
from trayline.llm.windows import WindowConfig, find_repeated_windows
from trayline.llm.workers import shuffle_cleanup

WINDOW_WORDS = 35

_WORD_AND_SPACE_PATTERN = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove repeated passages, adding ``removed`` and ``kept_text`` columns.

    A word is removed if it falls in a window that also occurs elsewhere, even in the same document.
    All occurrences are removed, including the first and those in duplicate rows. ``removed`` holds
    the maximal intervals of removed words, as zero-based ``start`` and exclusive ``end``.

    ``kept_text`` contains the remaining words, each with its trailing whitespace. Text with nothing
    to remove, including null, empty or short text, is returned unchanged.
    Text is not truncated, other columns are preserved, and empty input gives empty output.
    """
    stats = Census.of(docs)
    texts = docs.select(stats.key.alias("key"), "text")
    repeated = find_repeated_windows(
        texts, WindowConfig(window_words), stats.text_bytes
    )
    starts = repeated.groupBy("key").agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )
    intervals = starts.select(
        "key", _merge_windows(F.col("starts"), window_words).alias("removed")
    )
    with shuffle_cleanup(docs.sparkSession):
        joined = bloom_left_join(pack_rows(docs, key=stats.key), intervals, "key")

    text = F.col(ROW)["text"]
    removed = F.col("removed")
    joined = joined.withColumns(
        {
            "kept_text": F.when(removed.isNull(), text).otherwise(
                _remove_intervals(text, removed)
            ),
            "removed": F.coalesce(removed, F.array()),
        }
    )
    return unpack_rows(joined, "removed", "kept_text")


def _merge_windows(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows into maximal intervals. ``starts`` must be sorted."""

    def find_boundaries(direction: int) -> Column:
        def is_boundary(start: Column, i: Column) -> Column:
            return F.coalesce(
                F.abs(F.get(starts, i + direction) - start) > width, F.lit(True)
            )

        return F.filter(starts, is_boundary)

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(first.alias("start"), (last + width).alias("end")),
    )


def _remove_intervals(text: Column, intervals: Column) -> Column:
    def concat_gaps(tokens: Column) -> Column:
        def get_gap_text(i: Column) -> Column:
            start = F.coalesce(F.get(intervals, i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(intervals, i)["start"], F.size(tokens))
            return F.concat_ws("", F.slice(tokens, start + 1, end - start))

        return F.concat_ws(
            "", F.transform(indices(F.size(intervals) + 1), get_gap_text)
        )

    return let(
        F.regexp_extract_all(text, F.lit(_WORD_AND_SPACE_PATTERN), 0), concat_gaps
    )
