"""Find repeated word n-grams (sliding windows) in a corpus using Rabin-Karp hashes.

There is nearly one window per word, so windows are shuffled in arrays rather than one per row. A
second hash partitions them into fixed-size buckets, where duplicate hashes are counted. Windows are
only compared within a bucket, so the collision probability per window stays around 1 in 10^13
regardless of corpus size. The hashes are not designed to resist adversarial input.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trayline.llm.workers import (
    to_list_array,
    prepare_workers,
    release_memory,
    iter_text_blocks,
)
from trayline.session import get_parallelism

# Target bytes of input text per bucket.
BUCKET_BYTES = 8 * 1024 * 1024
BUCKETS_PER_TASK = 8

# Odd bases for the two polynomial hashes, both computed modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xD1342543DE82EF95

# Sentinels: _SETTLED replaces the hash of a window already flagged as repeated. _WITNESS labels a
# placeholder entry that represents such windows during matching and is excluded from the output.
_SETTLED, _WITNESS = 0, -1

_BUCKET_BATCH_SCHEMA = "bucket int, hash array<{}>, key array<bigint>, label array<int>"


@dataclass(frozen=True)
class Windows:
    """Windows over a batch of texts, each with a text index ``row`` and word offset ``start``."""

    row: np.ndarray
    start: np.ndarray
    _words: np.ndarray
    _first: np.ndarray
    _end: np.ndarray

    def hashes(self, base: int = _BASE) -> np.ndarray:
        """Compute ``sum(word_hash * base^position)`` for each window using prefix sums."""
        word_count = len(self._words)
        powers = np.cumprod(np.full(word_count, base, np.uint64))
        inverse_powers = np.cumprod(
            np.full(word_count, pow(base, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(self._words * powers))
        return (prefix_sums[self._end] - prefix_sums[self._first]) * inverse_powers[
            self._first
        ]


@dataclass(frozen=True)
class WindowConfig:
    """Settings for splitting texts into sliding windows of ``width`` words.

    ``fold_case`` lowercases ASCII letters. ``keep_short`` emits a single window for a text with
    fewer than ``width`` words.
    """

    width: int
    fold_case: bool = False
    keep_short: bool = False

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("A window needs at least one word")

    def cut(self, texts: pa.Array) -> Windows:
        """Return the sliding windows of all texts, in order."""
        words, word_counts = split_words(
            pc.ascii_lower(texts) if self.fold_case else texts
        )
        encoded = words.dictionary_encode()
        vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))

        window_counts = np.maximum(
            word_counts - self.width + 1, (word_counts > 0) & self.keep_short
        )
        row = np.repeat(np.arange(len(texts)), window_counts)
        start = np.arange(len(row)) - (np.cumsum(window_counts) - window_counts)[row]
        first = (np.cumsum(word_counts) - word_counts)[row] + start
        end = first + np.minimum(word_counts, self.width)[row]
        return Windows(row, start, hashes[encoded.indices.to_numpy()], first, end)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return tokens.flatten().filter(is_word), np.bincount(
        row_indices, minlength=len(texts)
    )


def find_repeated_windows(
    texts: DataFrame, config: WindowConfig, text_bytes: int
) -> DataFrame:
    """Return ``key`` and ``start`` for every window that occurs more than once in the corpus.

    ``texts`` must have ``key`` (``bigint``) and ``text`` columns. ``text_bytes`` is the approximate
    total text size.
    """
    repeats = _find_repeats(texts, config, text_bytes, lambda windows: windows.start)
    return repeats.toDF("key", "start")


def screen_for_repeats(
    texts: DataFrame, config: WindowConfig, text_bytes: int
) -> DataFrame:
    """Return the ``windows`` count and an upper bound on the ``repeated`` count for each ``key``.

    Keys with no windows are omitted. Hashes are truncated to 32 bits, which is enough for an upper
    bound. Each text's first window always counts as repeated so its label can hold the window count.
    """

    def make_labels(windows: Windows) -> np.ndarray:
        return np.where(windows.start == 0, np.bincount(windows.row)[windows.row], 0)

    repeats = _find_repeats(
        texts, config, text_bytes, make_labels, screening=True
    ).groupBy("key")
    return repeats.agg(F.max("label").alias("windows"), F.count("*").alias("repeated"))


def _find_repeats(
    texts: DataFrame,
    config: WindowConfig,
    text_bytes: int,
    label_fn: Callable[[Windows], np.ndarray],
    screening: bool = False,
) -> DataFrame:
    """Return ``key`` and ``label`` per repeated window. ``screening`` allows false positives."""
    prepare_workers(texts.sparkSession)
    estimated_buckets = text_bytes / BUCKET_BYTES
    task_count = max(
        get_parallelism(texts.sparkSession),
        math.ceil(estimated_buckets / BUCKETS_PER_TASK),
    )
    bucket_count = task_count * max(1, round(estimated_buckets / task_count))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                windows = config.cut(batch["text"][block])
                if len(windows.row):
                    keys = batch["key"][block].to_numpy()[windows.row]
                    hashes = windows.hashes().view(np.int64)
                    yield _bucket_windows(
                        windows,
                        keys,
                        hashes,
                        label_fn(windows),
                        bucket_count,
                        screening,
                    )

    # Sort so that block boundaries are deterministic across task retries.
    sorted_df = texts.select("key", "text").sortWithinPartitions("key")
    bucketed_df = sorted_df.mapInArrow(
        assign_buckets, _BUCKET_BATCH_SCHEMA.format("int" if screening else "bigint")
    )
    buckets = bucketed_df.repartitionById(task_count, "bucket").groupBy("bucket")
    return buckets.applyInArrow(_find_bucket_repeats, "key bigint, label int")


def _bucket_windows(
    windows: Windows,
    keys: np.ndarray,
    hashes: np.ndarray,
    labels: np.ndarray,
    bucket_count: int,
    screening: bool = False,
) -> pa.RecordBatch:
    """Group one block's windows into one row per bucket.

    Windows that repeat within the block need no further counting, so they are flagged and spread
    evenly across buckets to avoid skew. A single placeholder goes to their hash bucket, so a
    passage found in every document adds only one entry per block to that bucket.

    ``screening`` also flags each text's first window, with a placeholder to match duplicates in
    other blocks, and truncates the output hashes to 32 bits. Duplicates within the block are still
    detected on full hashes: windows that share only a truncated hash belong to different buckets,
    so one placeholder could not represent both.
    """
    hash_buckets = (windows.hashes(_BUCKET_BASE) >> 32).astype(np.int64) % bucket_count
    is_flagged, placeholder_idx = _find_duplicate_hashes(hashes)
    if screening:
        is_first = windows.start == 0
        placeholder_idx = np.append(
            placeholder_idx, np.flatnonzero(is_first & ~is_flagged)
        )
        is_flagged |= is_first
        hashes = (hashes >> 32).astype(np.int32)
    round_robin_buckets = (hash_buckets[0] + windows.row) % bucket_count
    buckets = np.append(
        np.where(is_flagged, round_robin_buckets, hash_buckets),
        hash_buckets[placeholder_idx],
    )
    columns = {
        "hash": np.append(
            np.where(is_flagged, _SETTLED, hashes), hashes[placeholder_idx]
        ),
        "key": np.append(keys, np.zeros_like(placeholder_idx)),
        "label": np.append(labels, np.full_like(placeholder_idx, _WITNESS)).astype(
            np.int32
        ),
    }
    order = np.argsort(buckets.astype(np.min_scalar_type(bucket_count)), kind="stable")
    bucket_ids, sizes = np.unique(buckets[order], return_counts=True)
    list_arrays = {
        name: to_list_array(values[order], sizes) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids.astype(np.int32), **list_arrays})


def _find_bucket_repeats(parcels: pa.Table) -> pa.Table:
    release_memory()
    hashes, keys, labels = (
        pc.list_flatten(parcels[name]).to_numpy() for name in ("hash", "key", "label")
    )
    is_repeated, _ = _find_duplicate_hashes(hashes)
    mask = (is_repeated | (hashes == _SETTLED)) & (labels != _WITNESS)
    return pa.table({"key": keys[mask], "label": labels[mask]})


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicated hashes and the index of one occurrence of each."""
    order = np.argsort(hashes)
    adjacent_equal = np.diff(hashes[order]) == 0
    equals_prev = np.append(False, adjacent_equal)
    equals_next = np.append(adjacent_equal, False)
    is_repeated = np.empty(len(hashes), bool)
    is_repeated[order] = equals_prev | equals_next
    return is_repeated, order[equals_next & ~equals_prev]
