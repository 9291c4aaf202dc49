"""Column expression helpers for processing document text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trayline.functions.columns import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text on whitespace into an array of words."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WORD_PATTERN), 0)


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace, including leading and trailing runs, with a single space."""
    return F.regexp_replace(empty_if_null(text), _IRREGULAR_WHITESPACE_PATTERN, " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_sum(numbers: Column) -> Column:
    """Sum an integer array as a ``bigint``."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def array_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of an ``int`` array: 0, then each running result of ``combine``.

    Appending copies the array, so the n results are built in chunks of sqrt(n), not one at a time.
    """

    def append_result(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

    def scan(values: Column) -> Column:
        chunk_size = F.sqrt(F.size(values)).cast("int") + 1

        def append_chunk(acc: Column, start: Column) -> Column:
            chunk = F.aggregate(
                F.slice(values, start, chunk_size), F.slice(acc, -1, 1), append_result
            )
            return F.concat(acc, F.slice(chunk, 2, chunk_size))

        chunk_starts = F.sequence(F.lit(1), F.size(values) + 1, chunk_size)
        return F.aggregate(chunk_starts, F.array(F.lit(0)), append_chunk)

    return let(numbers, scan)
