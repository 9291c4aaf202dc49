"""Queries that run each corpus operator on a full table, given a session and a data directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.llm.corpus import read_corpus
from trayline.llm.exact_dedup import mark_exact_duplicates
from trayline.llm.jaccard import near_duplicate_groups
from trayline.llm.mixing import mix_sources
from trayline.llm.pii import SEED_RULES, find_personal_data
from trayline.llm.quality import evaluate_quality
from trayline.llm.secret_scan import KNOWN_SECRET_RULES, scan_secrets
from trayline.llm.sharding import assign_shards
from trayline.llm.spans import SpanRule, format_spans, filter_spans_by_kind
from trayline.llm.substring_dedup import remove_repeated_passages
from trayline.llm.text import array_sum, empty_if_null, words
from trayline.llm.tokenizing import encode_documents
from trayline.llm.warc.pages import archive_pages, index_pages
from trayline.session import materialize, new_scratch_path

SHARD_COUNT = 24

# Bytes per row in a shard, excluding the text.
ROW_OVERHEAD_BYTES = 8

# Fixed because the stored pages have no fetch timestamp.
CAPTURE_TIME = datetime(2024, 6, 16)


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to its text."""
    encoded = encode_documents(read_corpus(spark, sf_dir))
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, treating null text as empty.

    The balancing strategy (``law``) is ``rows``: shard row counts differ by at most one. Adding a
    shard would redistribute all rows, so ``grown_shard`` is null.
    """
    text_bytes = empty_if_null("text").cast("binary")
    entries = read_corpus(spark, sf_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        "source",
    )
    sharded = assign_shards(
        materialize(entries), SHARD_COUNT, identity=["doc_id", "text_crc32"]
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 over five-word shingles."""
    return near_duplicate_groups(read_corpus(spark, sf_dir))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    marked = mark_exact_duplicates(read_corpus(spark, sf_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the corpus into a more balanced source mix of the same size, one row per sample."""
    mixed = mix_sources(read_corpus(spark, sf_dir))
    return mixed.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "progress"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest for the known formats."""
    return _build_span_report(
        scan_secrets(read_corpus(spark, sf_dir)), "secrets", KNOWN_SECRET_RULES
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's count of words removed as repeated, and a digest of the rest."""
    lengths = F.transform(
        "removed", lambda interval: interval["end"] - interval["start"]
    )
    deduplicated = remove_repeated_passages(
        read_corpus(spark, sf_dir).select("doc_id", "text")
    )
    tokenized = deduplicated.select(
        "doc_id",
        words("kept_text").alias("kept"),
        array_sum(lengths).alias("n_removed"),
    )
    return tokenized.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest for ``SEED_RULES`` matches."""
    scanned = find_personal_data(read_corpus(spark, sf_dir).select("doc_id", "text"))
    return _build_span_report(scanned, "personal_data", SEED_RULES)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages as WARC files to a new shared scratch directory and return their index."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(read_corpus(spark, sf_dir, "pages"), archive_dir, CAPTURE_TIME)
    return index_pages(spark, archive_dir)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail result and outlier signals."""
    return evaluate_quality(read_corpus(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "outliers",
    )


def _build_span_report(
    scanned: DataFrame, spans_col: str, rules: Sequence[SpanRule]
) -> DataFrame:
    spans = F.col(spans_col)
    kinds = [rule.kind for rule in rules]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
