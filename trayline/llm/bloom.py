"""Blocked Bloom filters built with the DataFrame API, used to prune rows before a shuffle.

A filter is a table of 1,024-bit pages, and all bits for a key fall in one page (Putze, Sanders
and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). A membership test therefore
takes one join, which can be a broadcast join because the page count is bounded. An undersized
filter produces more false positives, but never false negatives.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.columns import holds
from trayline.session import materialize

# Spark config key for the maximum size of a filter's bit array, in bytes.
MAX_BYTES_SETTING = "spark.trayline.maxBloomFilterBytes"
DEFAULT_MAX_BYTES = 64 * 1024 * 1024

BITS_PER_KEY = 16

# Zero counters are not stored, so a counting filter can afford to be this sparse.
COUNTERS_PER_ROW = 1024

_NUM_PROBES = 3
_PROBE_BITS = 10
_PAGE_BITS = 1 << _PROBE_BITS
_HASH = "_bloom_hash"
_PAGE = "_bloom_page"
_WORDS = "_bloom_words"


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of ``page_count`` pages. Only pages with a set bit are stored."""

    pages: DataFrame
    page_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str, row_count: int) -> "BloomFilter":
        """Build a filter containing every value of the ``key`` column."""
        page_count = _bounded_page_count(df.sparkSession, row_count)
        return cls(_pack_bits(_explode_bit_positions(df, key, page_count)), page_count)

    @classmethod
    def of_repeats(cls, df: DataFrame, key: str, row_count: int) -> "BloomFilter":
        """Build a filter containing every duplicated value of the ``key`` column.

        Keys are inserted into a counting filter, which scales with the input and stays distributed.
        Only counters above one are folded into the result, so unique keys do not saturate it.
        """
        counter_page_count = _next_power_of_two(
            row_count * COUNTERS_PER_ROW // _PAGE_BITS
        )
        counters_df = (
            _explode_bit_positions(df, key, counter_page_count)
            .groupBy(_PAGE, "bit")
            .count()
        )
        bits_df = materialize(counters_df.filter("count > 1").drop("count"))
        page_count = _bounded_page_count(
            df.sparkSession, bits_df.count() // _NUM_PROBES
        )
        # The smaller power of two divides the larger, so the modulo maps bits to their key's page.
        return cls(
            _pack_bits(bits_df.withColumn(_PAGE, F.col(_PAGE) % page_count)), page_count
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``key`` is possibly present and definitely absent."""
        probed_df = _with_hash_and_page(df, key, self.page_count).join(
            F.broadcast(self.pages), _PAGE, "left"
        )
        bit_checks = (
            F.getbit(F.col(_WORDS)[F.shiftright(bit, 6)], bit % 64) == 1
            for bit in _probe_positions()
        )
        might_contain = holds(reduce(and_, bit_checks))
        return probed_df.filter(might_contain).select(df.columns), probed_df.filter(
            ~might_contain
        ).select(df.columns)

    def passing(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter."""
        return self.split(df, key)[0]


def bloom_left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join a wide ``df`` to a sparse lookup, shuffling only the rows that may match."""
    lookup_df = materialize(lookup_df)
    candidates_df, unmatched_df = BloomFilter.of(
        lookup_df, key, lookup_df.count()
    ).split(df, key)
    return candidates_df.join(lookup_df, key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _bounded_page_count(spark: SparkSession, key_count: int) -> int:
    """Return a power-of-two page count sized for the keys, capped by the broadcast size limit."""
    max_pages = (
        int(spark.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES))) * 8 // _PAGE_BITS
    )
    return _next_power_of_two(
        min(key_count * BITS_PER_KEY // _PAGE_BITS, max_pages // 2)
    )


def _next_power_of_two(number: int) -> int:
    return 1 << number.bit_length()


def _explode_bit_positions(df: DataFrame, key: str, page_count: int) -> DataFrame:
    return _with_hash_and_page(df, key, page_count).select(
        _PAGE, F.explode(F.array(*_probe_positions())).alias("bit")
    )


def _pack_bits(bits_df: DataFrame) -> DataFrame:
    words = [
        F.expr(f"bit_or(if(bit div 64 = {word_index}, shiftleft(1L, bit % 64), 0L))")
        for word_index in range(_PAGE_BITS // 64)
    ]
    return materialize(bits_df.groupBy(_PAGE).agg(F.array(*words).alias(_WORDS)))


def _with_hash_and_page(df: DataFrame, key: str, page_count: int) -> DataFrame:
    page = F.shiftrightunsigned(_HASH, _NUM_PROBES * _PROBE_BITS) % page_count
    return df.withColumn(_HASH, F.xxhash64(key)).withColumn(_PAGE, page)


def _probe_positions() -> list[Column]:
    shifted = (
        F.shiftrightunsigned(_HASH, probe * _PROBE_BITS) for probe in range(_NUM_PROBES)
    )
    return [bits.bitwiseAND(_PAGE_BITS - 1).cast("int") for bits in shifted]
