"""Spark session setup and shared scratch storage for intermediate results."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from tempfile import TemporaryDirectory
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from trayline.sources.locations import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Performance settings that can be applied to any session at runtime. They do not affect results.
TUNING_SETTING_GROUPS = (
    # Optimise skewed joins even if that requires an extra shuffle.
    {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"},
    # These tables are about 25x larger in memory than in Parquet. Broadcast based on file size only
    # for tiny lookup tables, and otherwise let AQE decide from runtime shuffle statistics.
    {
        "spark.sql.autoBroadcastJoinThreshold": "400k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    },
    # Let identical stages reuse the codegen cache across iterations and batches.
    {"spark.sql.codegen.useIdInClassName": "false"},
)

_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_process_temp_dir_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("trayline")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    tune_session(spark)
    return spark


def tune_session(spark: SparkSession) -> None:
    """Apply each group in ``TUNING_SETTING_GROUPS`` unless any of its keys is already set."""
    for settings in TUNING_SETTING_GROUPS:
        _apply_default_settings(spark, settings)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, unless any of them is already set."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small jobs do not leave cores idle.

    Returns results in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for work whose cost is not reflected in its size in bytes."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, shared by all executors.

    Uses a subdirectory of ``spark.checkpoint.dir``, or else the SparkContext's checkpoint
    directory. Only local mode may leave both unset, in which case it falls back to a temporary
    directory that lasts for the lifetime of the process.
    """
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None):
        return f"{configured_dir.rstrip('/')}/{sc.applicationId}"
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    with _process_temp_dir_lock:
        return f"file:{_get_process_temp_dir().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_temp_dir.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary directory that is deleted on exit.

    Intended for jobs that repeat indefinitely and do not use their DataFrames after the block.
    """
    scratch_dir = new_scratch_path(spark, "temporary")
    token = _temp_dir.set(scratch_dir)
    try:
        yield
    finally:
        _temp_dir.reset(token)
        HadoopPath(spark, scratch_dir).remove()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read it back, so it survives executor loss.

    Unlike a checkpoint, this gives downstream joins accurate size statistics and column pruning.
    """
    folder = folder or new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="trayline-", ignore_cleanup_errors=True)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    if any(spark.conf.get(key, None) is not None for key in settings):
        return []
    for key, value in settings.items():
        spark.conf.set(key, value)
    return list(settings)
