"""Archive web pages to WARC with payload deduplication, and restore them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.columns import with_pushdown_barrier
from trayline.llm.bloom import BloomFilter
from trayline.llm.corpus import ROW, pack_rows, skewed_join
from trayline.llm.exact_dedup import mark_duplicate_groups
from trayline.llm.text import empty_if_null
from trayline.llm.warc.source import read_warc, write_warc
from trayline.session import materialize

MIN_REVISIT_BYTES = 100

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    ``captured_at`` must be in UTC. The payload is the UTF-8 encoded HTML, or empty if it is null.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes the response record and the rest become revisit records that refer to it. Null IDs
    sort last, and only one of a set of duplicate rows becomes the response. A null URL is written
    as ``about:blank``. Pages are never truncated, other columns are ignored, and empty input
    produces a directory with no WARC files.
    """
    payload = empty_if_null("html").cast("binary")
    captures = pages.select("page_id", "url", payload.alias("payload"))
    digest = with_pushdown_barrier(F.sha2("payload", 256))
    marked_df = mark_duplicate_groups(
        pack_rows(captures, id=F.col("page_id"), digest=digest), pages.count()
    )

    url = F.col(ROW)["url"]
    payload = F.col(ROW)["payload"]
    is_revisit = ~F.col("kept") & (F.length(payload) >= min_revisit_bytes)
    original_id = _record_id(F.col("digest"), F.col("keep_id"))
    duplicate_id = _record_id(F.col("digest"), F.col("id"), url)
    headers = {
        PAGE_ID_FIELD: F.col("id").cast("string"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    records = marked_df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(F.col("kept"), original_id).otherwise(duplicate_id).alias("record_id"),
        F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.coalesce(url, F.lit("about:blank")).alias("target_uri"),
        F.when(is_revisit, original_id).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length(payload)).alias("http_header"),
        F.when(~is_revisit, payload).alias("payload"),
    )
    write_warc(records, path)


def index_pages(spark: SparkSession, path: str) -> DataFrame:
    """Index the records written by ``archive_pages``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``record_type``,
    ``refers_to`` and ``url`` for each record. Size and digest are computed from the stored payload,
    not read from the headers. A revisit takes both from the referenced response, and ``refers_to``
    holds that response's page ID. All three are null if the response is missing.
    """
    size = F.length("payload").cast("bigint")
    digest = F.sha2("payload", 256)
    return _resolve_revisits(
        spark, path, payload_bytes=size, payload_digest=digest
    ).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for every page written by ``archive_pages``.

    A revisit takes its HTML from the referenced response, or null if the response is missing. Null
    HTML and null URLs in the original input are restored as an empty string and ``about:blank``.
    """
    pages = _resolve_revisits(spark, path, html=F.col("payload").cast("string"))
    return pages.select("page_id", "url", "html")


def _resolve_revisits(
    spark: SparkSession, path: str, **payload_exprs: Column
) -> DataFrame:
    """Read records with payload-derived columns, filling in revisits from their responses."""
    page_id = (
        F.try_element_at("headers", F.lit(PAGE_ID_FIELD))
        .try_cast("bigint")
        .alias("page_id")
    )
    header_cols = (page_id, "record_type", F.col("target_uri").alias("url"))
    payload_cols = (column.alias(name) for name, column in payload_exprs.items())
    responses = read_warc(spark, path, where="record_type = 'response'")
    responses = materialize(responses.select(*header_cols, "record_id", *payload_cols))
    revisits = read_warc(spark, path, where="record_type = 'revisit'", payloads=False)
    revisits = materialize(
        revisits.select(*header_cols, F.col("refers_to").alias("record_id"))
    )

    bloom_filter = BloomFilter.of(revisits, "record_id", revisits.count())
    originals = (
        bloom_filter.passing(responses, "record_id")
        .dropDuplicates(["record_id"])
        .select("record_id", *payload_exprs, F.col("page_id").alias("refers_to"))
    )
    resolved_df = skewed_join(revisits, originals, ["record_id"], "left")
    return responses.unionByName(resolved_df, allowMissingColumns=True)


def _record_id(*parts: Column) -> Column:
    """Build a deterministic, name-based UUID that task retries and revisits can reproduce."""
    hex_digest = F.md5(F.struct(*parts).cast("string"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
