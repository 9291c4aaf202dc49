"""Log tables that a stream updates incrementally by appending each batch's changes.

A table's current rows come from applying its ``fold`` function to its entries, for example to take
the latest entry or the sum per key. Every eighth batch compacts the entries of the last eight into
one directory, every 64th those of the last 64, and so on. After n batches, an entry has been
rewritten about log n times and the table has about as many directories.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trayline.functions.columns import ColumnOrName, as_column
from trayline.functions.dates import format_iso_date, week_monday
from trayline.operators.joins import broadcast_if_small
from trayline.operators.keyed import first_per_key
from trayline.session import materialize
from trayline.sources.store import Transaction, Snapshot

WEEK_COLUMN = "week_monday"

BATCHES_PER_FOLD = 8

_BATCH_COLUMN = "batch_no"


@dataclass(frozen=True)
class Keys:
    """A batch's materialized distinct keys and their count, used to filter log entries."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, keys: DataFrame) -> "Keys":
        """Deduplicate and materialize ``keys``, counting the rows in the same pass."""
        observation = Observation()
        distinct_keys = materialize(
            keys.distinct().observe(observation, F.count("*").alias("count"))
        )
        return cls(distinct_keys, observation.get["count"])

    def pick(self, entries: DataFrame, *columns: ColumnOrName) -> DataFrame:
        """Return the entries whose ``columns`` match a key, using a null-safe semi join."""
        key_names = [f"_key_{i}" for i in range(len(columns))]
        keys_df = broadcast_if_small(self.rows.toDF(*key_names), self.count)
        join_conditions = [
            as_column(column).eqNullSafe(F.col(name))
            for column, name in zip(columns, key_names)
        ]
        return entries.join(keys_df, join_conditions, "left_semi")


@dataclass(frozen=True)
class LogTable:
    """A log stored as table ``name``, partitioned by the week of the ``day`` column if one is set.

    ``fold`` must return the same rows whether or not some entries have already been compacted.
    """

    name: str
    fold: Callable[[DataFrame], DataFrame] = lambda entries: entries
    day: str | None = None

    def add(self, txn: Transaction, entries: DataFrame, folded: bool = False) -> None:
        """Append a batch's entries, merging them with recent batches when compaction is due.

        Between compactions, entries marked as already ``folded`` are written without a shuffle.
        """
        num_batches = _count_batches_to_compact(txn)
        if num_batches > 1 and self.name in txn:
            recent_entries = txn.take_out(self.name, txn.version - num_batches)
            entries = entries.unionByName(recent_entries.drop(WEEK_COLUMN))
            folded = False
        entries = entries if folded else self.fold(entries)
        if self.day is None:
            txn.append(self.name, entries)
        else:
            txn.append(
                self.name,
                with_week_partition(entries, self.day),
                WEEK_COLUMN,
                rebalance=not folded,
            )

    def entries(
        self, snapshot: Snapshot, weeks: Collection[date] | None = None
    ) -> DataFrame:
        """Read the raw log entries, optionally limited to ``weeks``."""
        return snapshot.read(self.name, weeks).drop(WEEK_COLUMN)

    def current(self, entries: DataFrame) -> DataFrame:
        """Reduce ``entries`` to the current rows for their keys."""
        return self.fold(entries).drop(_BATCH_COLUMN)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the table's current rows."""
        return self.current(self.entries(snapshot))


def append_and_read_back(
    txn: Transaction, entries_by_log: Mapping[LogTable, DataFrame]
) -> list[DataFrame]:
    """Append a batch to week-partitioned logs and return each one's new rows with ``WEEK_COLUMN``.

    The rows are read back from storage to avoid reading and cleaning the batch again.
    """
    # Compaction merges the new entries with earlier batches, so materialize them separately first.
    materialized_entries = []
    if _count_batches_to_compact(txn) > 1:
        entries_by_log = {
            log: materialize(rows) for log, rows in entries_by_log.items()
        }
        materialized_entries = [
            with_week_partition(rows, log.day) for log, rows in entries_by_log.items()
        ]
    with txn.together():
        for log, rows in entries_by_log.items():
            log.add(txn, rows)
    return materialized_entries or [txn.read_added(log.name) for log in entries_by_log]


def latest_by_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a fold that keeps the latest entry per key. Apply ``with_batch_number`` first."""
    return lambda entries: first_per_key(entries, keys, -F.col(_BATCH_COLUMN))


def with_batch_number(entries: DataFrame, txn: Transaction) -> DataFrame:
    """Add a batch number column set to the transaction's version."""
    return entries.withColumn(_BATCH_COLUMN, F.lit(txn.version).cast("bigint"))


def sum_by_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a fold that groups by ``keys`` and sums all other columns."""

    def sum_entries(entries: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in entries.columns if name not in keys]
        return entries.groupBy(*keys).agg(*sums)

    return sum_entries


def with_week_partition(rows: DataFrame, day: str) -> DataFrame:
    """Add the week partition column, derived from the ``day`` column."""
    return rows.withColumn(WEEK_COLUMN, week_monday(F.col(day).cast("date")))


def collect_distinct_weeks(rows: DataFrame, day: str) -> set[date]:
    """Collect the distinct weeks in ``rows``. The date range bounds the size, not the row count."""
    return set(
        with_week_partition(rows, day).agg(F.collect_set(WEEK_COLUMN)).first()[0]
    )


def filter_by_weeks(rows: DataFrame, weeks: Collection[date]) -> DataFrame:
    """Return the rows whose ``WEEK_COLUMN`` is in ``weeks``. Other partitions are pruned."""
    return rows.filter(
        format_iso_date(WEEK_COLUMN).isin([week.isoformat() for week in weeks])
    )


def _count_batches_to_compact(txn: Transaction) -> int:
    """Return how many batches this batch's output directory covers (1 if no compaction is due)."""
    num_batches = 1
    while txn.version % (num_batches * BATCHES_PER_FOLD) == 0:
        num_batches *= BATCHES_PER_FOLD
    return num_batches
