"""Streaming file ingestion with exactly-once micro-batch commits."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trayline.operators.joins import union_all
from trayline.session import default_settings, temporary_scratch
from trayline.sources.schemas import TABLES
from trayline.sources.store import Transaction

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class OutOfOrderError(ValueError):
    """Raised when a batch contains rows that precede those already processed."""


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``input_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(str(input_dir))


def start_transactional_query(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, Transaction], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each batch in a transaction on ``output``.

    A batch's results and state are committed atomically with its batch ID, so a batch replayed
    after a restart is either skipped or reprocessed from the same state. With an ``interval`` such
    as ``"5 minutes"``, the query keeps running. Without one, it processes the available data and
    stops, resuming from its checkpoint on the next run.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        txn = Transaction(batch.sparkSession, output)
        label = f"{query_id}/{batch_id}"
        if txn.labels and not txn.labels[-1].startswith(query_id):
            raise ValueError(
                f"{output} holds results whose progress folder is gone; use a new one"
            )
        if label in txn.labels:
            # Spark's own state advances only if the replayed batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_scratch(batch.sparkSession):
            process_batch(batch, txn)
        # Only the last batch can be replayed, so earlier labels can be dropped.
        txn.labels.clear()
        txn.commit(label)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with default_settings(stream.sparkSession, STATE_STORE_SETTINGS):
        return writer.option("checkpointLocation", f"{output}/_progress").start()


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so a batch can contain rows from each. Split them with ``filter_by_stream``."""
    return union_all(
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )


def filter_by_stream(batch: DataFrame, stream_name: str) -> DataFrame:
    """Return the rows of a multiplexed batch that came from the named stream."""
    return batch.filter(F.col(stream_name).isNotNull()).select(f"{stream_name}.*")


def require_batch_order(batch: DataFrame, txn: Transaction, column: str) -> None:
    """Track the high-water mark of ``column``; raise ``OutOfOrderError`` if a batch has late rows."""
    high_water_mark = txn.notes.get(f"highest_{column}")
    previous_max = F.lit(high_water_mark).cast(batch.schema[column].dataType)
    new_max = F.greatest(F.max(column), previous_max).cast("string")
    is_late, txn.notes[f"highest_{column}"] = batch.agg(
        F.min(column) < previous_max, new_max
    ).first()
    if is_late:
        raise OutOfOrderError(
            f"A batch has a {column} below {high_water_mark}, which an earlier one reached"
        )
