"""Atomic multi-table commits for output directories.

Plain Parquet has no transactions, and Spark's overwrite mode deletes the old files before the new
ones exist. Each job therefore writes to its own directories, ``<table>/run=<id>``, and commits by
adding a small manifest that lists the current directories. Readers use the latest manifest, so a
run that fails before committing does not affect them.

This module never overwrites or deletes data; ``Snapshot.unused_folders`` lists what a retention
policy may remove. Each output directory supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trayline.session import run_in_parallel
from trayline.sources.locations import HadoopPath
from trayline.sources.tables import create_empty_df

_MANIFESTS_DIR = "_manifests"


class Snapshot:
    """A point-in-time view of the committed data in an output directory.

    ``labels`` lists the ingested loads, oldest first, or a stream's last batch.
    ``notes`` holds small metadata values that a job committed along with its tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        manifests = HadoopPath(spark, f"{root}/{_MANIFESTS_DIR}").names("*.json")
        manifest = {"version": 0, "labels": [], "tables": {}}
        if manifests:
            latest_path = HadoopPath(spark, f"{root}/{_MANIFESTS_DIR}/{manifests[-1]}")
            manifest = json.loads(latest_path.read_text())
        self.version: int = manifest["version"]
        self.labels: list[str] = manifest["labels"]
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def folders(self, name: str) -> list[str]:
        """Return the directories containing the current files of dataset ``name``."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._entry(name)["folders"]
        ]

    def path(self, name: str) -> str:
        """Return the single current directory of the delimited or document dataset ``name``."""
        (folder,) = self.folders(name)
        return folder

    def partitions(self, table: str) -> set[date]:
        """Return a partitioned table's partition dates, or an empty set if it does not exist."""
        return (
            set(map(_parse_partition_date, self.folders(table)))
            if table in self
            else set()
        )

    def read(self, table: str, partitions: Collection[date] | None = None) -> DataFrame:
        """Read a Parquet table, optionally pruning to ``partitions`` before listing files."""
        return self.read_with_run(table, partitions).drop("run")

    def read_with_run(
        self, table: str, partitions: Collection[date] | None = None
    ) -> DataFrame:
        """Like ``read``, but include a ``run`` column identifying the run that wrote each row."""
        folders = self._entry(table)["folders"]
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_date(folder) in partitions
            ]
        return self._read_folders(table, folders)

    def read_or_empty(
        self, table: str, schema: StructType, partitions: Collection[date] | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with ``schema`` if the table is missing."""
        return (
            self.read(table, partitions)
            if table in self
            else create_empty_df(self.spark, schema)
        )

    def unused_folders(self) -> list[str]:
        """Return unreferenced directories from superseded, failed or in-progress runs."""
        unused = []
        for name, entry in self._tables.items():
            referenced_runs = {folder.split("/")[0] for folder in entry["folders"]}
            runs = HadoopPath(self.spark, f"{self.root}/{name}").names("run=*")
            unused += [
                f"{self.root}/{name}/{run}"
                for run in runs
                if run not in referenced_runs
            ]
        return unused

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"]).add("run", "string")
        if not folders:
            return create_empty_df(self.spark, schema)
        base_path = f"{self.root}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise FileNotFoundError(
                f"Nothing called {name} has been published in {self.root}"
            )
        return self._tables[name]


class Transaction(Snapshot):
    """The next version of an output directory. Only it can read its writes until it commits.

    Each dataset can be written once per transaction. Tables are partitioned by at most one column,
    a non-null date. With ``rebalance=False``, rows are not shuffled by that column first, so each
    task writes one file per date it holds. This suits weekly and monthly partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.version += 1
        self._run = f"run={self.version:06d}-{uuid.uuid4().hex[:8]}"
        self._put_off: list[Callable[[], None]] | None = None

    def new_folder(self, name: str) -> str:
        """Register and return a new path for files of any format that replace dataset ``name``."""
        self._tables[name] = {"folders": [self._run]}
        return self.path(name)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Replace the entire table with ``rows``."""
        self._write(table, rows, partition_by, [], rebalance)

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append ``rows`` to the table, creating it if needed. Existing files are not modified."""
        self._write(table, rows, partition_by, self._stored(table), rebalance)

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str,
        partitions: Collection[date],
    ) -> None:
        """Replace the given partitions with ``rows``, retaining all other partitions."""
        retained_folders = [
            folder
            for folder in self._stored(table)
            if _parse_partition_date(folder) not in partitions
        ]
        self._write(table, rows, partition_by, retained_folders)

    @contextmanager
    def together(self) -> Iterator[None]:
        """Defer table writes until the block exits, then run them in parallel."""
        self._put_off = []
        yield
        deferred_writes, self._put_off = self._put_off, None
        run_in_parallel(self.spark, *deferred_writes)

    def read_added(self, table: str) -> DataFrame:
        """Read only the rows written to the table by this transaction."""
        folders = self._entry(table)["folders"]
        added_folders = [
            folder for folder in folders if _parse_version(folder) == self.version
        ]
        return self._read_folders(table, added_folders).drop("run")

    def take_out(self, table: str, after_version: int) -> DataFrame:
        """Drop data added after ``after_version`` from the manifest and return it for rewriting."""
        folders = self._entry(table)["folders"]
        recent_folders = [
            folder for folder in folders if _parse_version(folder) > after_version
        ]
        self._tables[table]["folders"] = [
            folder for folder in folders if folder not in recent_folders
        ]
        return self._read_folders(table, recent_folders).drop("run")

    def commit(self, label: str | None = None) -> None:
        """Atomically publish all writes. Fail if another run has committed concurrently."""
        if label is not None:
            self.labels.append(label)
        manifest = {
            "version": self.version,
            "labels": self.labels,
            "notes": self.notes,
            "tables": self._tables,
        }
        pending_path = HadoopPath(
            self.spark, f"{self.root}/{_MANIFESTS_DIR}/{self._run}.pending"
        )
        pending_path.write_text(json.dumps(manifest))
        pending_path.move_to(f"{self.root}/{_MANIFESTS_DIR}/{self.version:010d}.json")

    def _stored(self, table: str) -> list[str]:
        return self._tables[table]["folders"] if table in self else []

    def _write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None,
        retained_folders: list[str],
        rebalance: bool = True,
    ) -> None:
        if self._put_off is not None:
            self._put_off.append(
                partial(
                    self._write, table, rows, partition_by, retained_folders, rebalance
                )
            )
            return
        target = f"{self.root}/{table}/{self._run}"
        if partition_by is None:
            rows.write.parquet(target)
            new_folders = [self._run]
        else:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            rows = rows.hint("rebalance", partition_by) if rebalance else rows
            rows.write.partitionBy(partition_by).parquet(target)
            partitions = HadoopPath(self.spark, target).names(f"{partition_by}=*")
            new_folders = [f"{self._run}/{partition}" for partition in partitions]
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }


@contextmanager
def publish(
    spark: SparkSession, root: str, label: str | None = None
) -> Iterator[Transaction]:
    """Yield a transaction on the output directory and commit it if the block succeeds."""
    txn = Transaction(spark, root)
    yield txn
    txn.commit(label)


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("run=").partition("-")[0])


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
