"""Tests that WARC files round-trip and filtered-out payloads are not read. Pages are synthetic."""

import gzip
import io
from datetime import datetime
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.datasource import EqualTo, Not

from tests.comparing import assert_same_rows
from tests.llm.corpora import get_physical_plan, with_conflicting_columns
from trayline.llm.warc.pages import archive_pages, index_pages, restore_pages
from trayline.llm.warc.records import MalformedArchiveError, format_record, read_records
from trayline.llm.warc.source import WarcReader, WarcWriter, read_warc, write_warc

PAGE_SCHEMA = "page_id bigint, url string, html string"
COLUMNS = ["record_type", "record_id", "date", "target_uri", "payload"]
URLS = [None, "http://h1/", "http://h2/", "http://h3/"]
CAPTURED_AT = datetime(2024, 6, 16, 12)

# A payload that mimics a record terminator followed by another WARC record.
NESTED_WARC_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n\xff\x00"
RECORDS = [
    (
        record_type,
        f"<urn:test:{n}>",
        "2024-06-16T12:00:00Z",
        URLS[n % 4],
        NESTED_WARC_PAYLOAD * n,
    )
    for n, record_type in enumerate(["response", "request", "metadata"] * 10)
]


def write_sample_records(spark, warc_dir, **options):
    rows = [(*record[:-1], bytearray(record[-1])) for record in RECORDS]
    write_warc(
        spark.createDataFrame(rows, COLUMNS).coalesce(2), str(warc_dir), **options
    )
    return str(warc_dir)


@pytest.mark.parametrize("compress", [True, False])
def test_records_round_trip_across_multiple_files(spark, tmp_path, compress):
    warc_dir = write_sample_records(
        spark, tmp_path / "with space", compress=compress, file_bytes=600
    )
    rows = read_warc(spark, warc_dir).select(*COLUMNS, "file").collect()
    assert_same_rows([(*row[:4], bytes(row.payload)) for row in rows], RECORDS)
    assert len({row.file for row in rows}) > 4


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    warc_dir = write_sample_records(spark, tmp_path)
    unfiltered_df = read_warc(spark, warc_dir, payloads=False)
    for condition in (
        "record_type in ('request', 'metadata') and content_length > 500",
        "target_uri != 'http://h1/' and record_id not like '%2>'",
        "target_uri is null and record_type like 're%'",
    ):
        pushdown_df = read_warc(spark, warc_dir, condition, payloads=False).select(
            "record_id"
        )
        assert "Filter (" not in get_physical_plan(pushdown_df)
        expected = unfiltered_df.filter(condition).select("record_id").collect()
        assert expected and sorted(pushdown_df.collect()) == sorted(expected)
    assert unfiltered_df.count() == len(RECORDS)


def test_filtered_out_payloads_are_not_read():
    class SpyStream(io.BytesIO):
        def read(self, size):
            read_sizes.append(size)
            return super().read(size)

    read_sizes = []
    stream = SpyStream(
        b"".join(format_record(dict(zip(COLUMNS, row))) for row in RECORDS)
    )
    records = list(
        read_records(stream, lambda header: header["record_id"] == "<urn:test:2>", True)
    )
    assert [record["payload"] for record in records] == [
        NESTED_WARC_PAYLOAD * 2
    ] and read_sizes == [2 * len(NESTED_WARC_PAYLOAD)]


def test_each_visible_warc_file_is_assigned_to_one_partition(tmp_path):
    sizes = {
        "a.warc": 90,
        "b.warc.gz": 50,
        "c.warc": 40,
        ".d.warc": 9,
        "e.txt": 9,
        "f.warc": 500,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    options = {"path": f"file:{tmp_path}", "partitionBytes": "100", "pushdown": "true"}
    reader = WarcReader(None, options)
    names = [
        [file.rpartition("/")[2] for file in part.value] for part in reader.partitions()
    ]
    assert names == [["f.warc"], ["a.warc"], ["b.warc.gz", "c.warc"]]
    payload_filter = EqualTo(("payload",), b"")
    assert reader.pushFilters([Not(EqualTo(("date",), "")), payload_filter]) == [
        payload_filter
    ]


def test_reads_only_committed_task_attempt(spark, tmp_path):
    writer = WarcWriter({"path": f"file:{tmp_path}"})
    batch = pa.RecordBatch.from_pylist([dict(zip(COLUMNS, row)) for row in RECORDS])
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch]))])
    assert read_warc(spark, str(tmp_path)).count() == len(RECORDS)


def test_reads_third_party_archive(spark, tmp_path):
    content = b"HTTP/1.0 200 OK\nServer: x\n\nbody"
    header = b"WARC/1.0\r\nwarc-type:response\r\nNote: one\r\n\ttwo\r\nNote: three\r\n"
    header += b"content-type: application/http\r\nCONTENT-LENGTH: %d\r\n\r\n" % len(
        content
    )
    (tmp_path / "crawl").write_bytes(gzip.compress(header + content + b"\r\n\r\n"))
    (record,) = read_warc(spark, str(tmp_path / "crawl")).collect()
    assert (record.record_type, record.record_id, record.payload) == (
        "response",
        None,
        b"body",
    )
    assert record.headers == {"Note": "one two, three"}


# Intentionally malformed archives.
@pytest.mark.parametrize(
    "archive",
    [b"<html>", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut"],
)
@pytest.mark.parametrize("with_content", [True, False])
def test_malformed_archive_raises(archive, with_content):
    with pytest.raises(MalformedArchiveError):
        list(read_records(io.BytesIO(archive), lambda header: True, with_content))


def test_edge_case_pages_are_archived_as_responses_and_revisits(spark, output):
    at_threshold = "é" * 50
    short = "x" * 99
    long = "\r\n\r\n<p>" * 700_000
    pages = [
        (3, "http://a/\r\nWARC-Type: request", at_threshold, "revisit", 1),
        (1, "http://b/", at_threshold, "response", None),
        (1, "http://b/", at_threshold, "revisit", 1),
        (None, None, at_threshold, "revisit", 1),
        (4, "http://c/", short, "response", None),
        (5, "http://c/", short, "response", None),
        (6, "", None, "response", None),
        (7, "http://é/", "", "response", None),
        (8, "http://d/", long, "response", None),
        *((n, "http://d/", "y" * 100, "revisit", 9) for n in range(10, 300)),
        (9, "http://d/", "y" * 100, "response", None),
    ]
    pages_df = spark.createDataFrame([page[:3] for page in pages], PAGE_SCHEMA)
    archive_pages(with_conflicting_columns(pages_df), output, CAPTURED_AT)
    payloads = [(page, (page[2] or "").encode()) for page in pages]
    expected = [
        (page[0], len(body), sha256(body).hexdigest(), *page[3:])
        for page, body in payloads
    ]
    assert_same_rows(index_pages(spark, output).drop("url").collect(), expected)
    restored = restore_pages(spark, output).select("page_id", "html").collect()
    assert_same_rows(restored, [(page[0], page[2] or "") for page in pages])
    assert (
        read_warc(
            spark, output, "record_type = 'revisit' and length(payload) > 0"
        ).count()
        == 0
    )


def test_empty_input_writes_no_records(spark, output):
    archive_pages(spark.createDataFrame([], PAGE_SCHEMA), output, CAPTURED_AT)
    assert index_pages(spark, output).collect() == []
