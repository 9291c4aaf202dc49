"""Shared utilities for operators that run Python code on executors."""

import uuid
import zipfile
from collections.abc import Iterator
from contextlib import AbstractContextManager
from io import BytesIO
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from trayline.session import default_settings, get_checkpoint_dir
from trayline.sources.locations import HadoopPath

# Target bytes of text a worker processes at once. A single long text can exceed this.
BLOCK_BYTES = 1024 * 1024

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).parent.parent
_shipped_to = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without installing it."""
    sc = spark.sparkContext
    if sc in _shipped_to or not _PACKAGE_DIR.is_dir():
        return
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    zip_path = HadoopPath(
        spark, f"{get_checkpoint_dir(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(str(zip_path))
    _shipped_to.add(sc)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library and set a small Arrow batch size unless one is already configured.

    Spark reads this setting at execution time, so it must remain set after the plan is built.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(4 * BLOCK_BYTES))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query, for jobs that materialize every step."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return default_settings(spark, {config_key: "true"})


def iter_text_blocks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices covering about ``BLOCK_BYTES`` of text each, to bound worker memory."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    block_starts = np.flatnonzero(
        np.diff(end_offsets // BLOCK_BYTES, prepend=-1)
    ).tolist()
    yield from map(slice, block_starts, [*block_starts[1:], len(texts)])
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since workers are reused and share a host."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
