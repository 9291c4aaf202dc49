"""Resumable pipelines that chain corpus operators in any order.

Each step publishes its output as a table named after the step, with a fingerprint of the input
files and all steps and settings up to that point. Reruns skip steps whose fingerprint is unchanged.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.llm.corpus import ROW, pack_rows, unpack_rows
from trayline.llm.pii import find_personal_data
from trayline.llm.secret_scan import scan_secrets
from trayline.llm.spans import redact_spans
from trayline.llm.substring_dedup import WINDOW_WORDS, remove_repeated_passages
from trayline.session import temporary_scratch
from trayline.sources.locations import require_no_path_overlap
from trayline.sources.store import Snapshot, publish

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A named document transformation. Its ``settings`` must have a stable ``repr`` across runs."""

    name: str
    function: Callable[..., DataFrame]
    settings: Mapping[str, object] = field(default_factory=dict)


def run_recipe(
    spark: SparkSession, input_path: str, steps: Sequence[Step], output_path: str
) -> Snapshot:
    """Apply the steps in order to the Parquet documents at ``input_path``, publishing each result.

    The snapshot's ``notes`` record each step's row count as ``rows``. Tables from earlier runs that
    are not in this recipe are left untouched. Code changes are not detected; use a new
    ``output_path`` to force a rerun.
    """
    if len({step.name for step in steps}) < len(steps):
        raise ValueError("Each step needs a name of its own")
    require_no_path_overlap(spark, output_path, [input_path])
    docs = spark.read.parquet(input_path)
    fingerprint = sha256(_fingerprint_files(spark, input_path).encode())
    snapshot = Snapshot(spark, output_path)
    for step in steps:
        fingerprint.update(repr((step.name, sorted(step.settings.items()))).encode())
        if (
            snapshot.notes.get(step.name, {}).get("fingerprint")
            != fingerprint.hexdigest()
        ):
            with temporary_scratch(spark), publish(spark, output_path) as snapshot:
                snapshot.replace(step.name, step.function(docs, **step.settings))
                row_count = spark.read.parquet(snapshot.path(step.name)).count()
                snapshot.notes[step.name] = {
                    "fingerprint": fingerprint.hexdigest(),
                    "rows": row_count,
                }
        else:
            logger.info("The step %s is up to date", step.name)
        docs = spark.read.parquet(snapshot.path(step.name))
    return snapshot


def redact_documents(docs: DataFrame) -> DataFrame:
    """Redact secrets and PII in ``text`` without adding columns."""
    scanned = scan_secrets(find_personal_data(_with_original_row(docs)))
    redacted_text = redact_spans(
        F.col("text"), F.col("secrets"), F.col("personal_data")
    )
    return unpack_rows(
        scanned.withColumn(ROW, F.col(ROW).withField("text", redacted_text))
    )


def cut_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Replace ``text`` with the result of ``remove_repeated_passages`` without adding columns."""
    cleaned = remove_repeated_passages(_with_original_row(docs), window_words)
    return unpack_rows(
        cleaned.withColumn(ROW, F.col(ROW).withField("text", F.col("kept_text")))
    )


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with the rest of the row packed into a struct."""
    packed = pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return packed.withColumn(ROW, F.col(ROW).withField("text", F.lit("")))


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the file paths, sizes and modification times without opening the files."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.concat_ws("/", F.count("*"), digest)).first()[0]
