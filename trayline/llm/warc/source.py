"""The ``warc`` Spark data source for uncompressed and gzipped web archives.

The reader bin-packs whole files into partitions. Files are not splittable because a payload may
itself look like a record. Filters on header columns are pushed down: each header is parsed first,
and non-matching records are skipped by seeking (uncompressed files) or by decompressing and
discarding (gzipped files). Any file system supported by PyArrow can be used.
"""

import gzip
import io
import operator
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from posixpath import relpath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trayline.llm.warc.records import FIELDS, Record, format_record, read_records
from trayline.llm.workers import BLOCK_BYTES, ship_library
from trayline.sources.locations import HadoopPath
from trayline.sources.tables import require_columns

PARTITION_BYTES = 128 * 1024 * 1024
FILE_BYTES = 128 * 1024 * 1024

_HEADER_COLUMNS = (
    "record_type string, record_id string, date string, target_uri string, refers_to string, "
    "payload_digest string, content_type string, content_length bigint, "
    "headers map<string, string>, file string"
)
_CONTENT_COLUMNS = "http_header string, payload binary"

# Approximate in-memory size of a parsed header.
_HEADER_BYTES = 1024

_COMPARISON_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_NULL_FILTERS = {datasource.IsNull: True, datasource.IsNotNull: False}


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", payloads: bool = True
) -> DataFrame:
    """Read records from one archive or all ``.warc`` and ``.warc.gz`` files under a directory.

    The schema has the ``FIELDS`` columns, ``headers`` and ``file``, plus ``http_header`` and
    ``payload`` if ``payloads`` is true. Missing fields are null. A directory with no archives
    yields an empty DataFrame; a missing path or malformed record raises an error.

    Predicates on header columns in ``where`` are pushed down to the scan, so this function enables
    Python data source filter pushdown on the session. Filters applied later are not pushed down.
    """
    _register_data_source(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format(WarcSource.name()).options(
        pushdown=True,
        payloads=payloads,
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    records = reader.load(str(HadoopPath(spark, path))).where(where)
    # Spark 4.1 caches one reader per loaded table, so filters pushed down for one query would leak
    # into all others. This single-row generator acts as a pushdown barrier.
    return records.select(F.inline_outer(F.array(F.struct("*"))))


def write_warc(
    records: DataFrame, path: str, compress: bool = True, file_bytes: int = FILE_BYTES
) -> None:
    """Append records in the ``read_warc`` schema to a directory, in files of about ``file_bytes``.

    ``record_type``, ``record_id`` and ``date`` are required. Unknown columns are ignored, and null
    payloads are written as empty. Files stay hidden until all tasks succeed, so failed or retried
    tasks do not produce duplicates.
    """
    spark = records.sparkSession
    require_columns(
        records.columns, ["record_type", "record_id", "date"], "The table of records"
    )
    _register_data_source(spark)
    known_cols = {*FIELDS, "headers", "http_header", "payload"}.intersection(
        records.columns
    )
    writer = (
        records.select(sorted(known_cols))
        .write.format(WarcSource.name())
        .mode("append")
    )
    writer.options(compress=compress, fileBytes=file_bytes).save(
        str(HadoopPath(spark, path))
    )


class WarcSource(datasource.DataSource):
    """Data source used by ``read_warc`` and ``write_warc``.

    Read options: ``payloads``, ``partitionBytes``, ``minPartitions`` and ``pushdown`` (only safe if
    the loaded DataFrame is not reused). Write options: ``compress`` and ``fileBytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        if self.options.get("payloads", "true").lower() == "true":
            return f"{_HEADER_COLUMNS}, {_CONTENT_COLUMNS}"
        return _HEADER_COLUMNS

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever added to; use the mode 'append'")
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    """Plans input partitions and reads the records that match the pushed-down filters."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema = schema
        self._path = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self._least_partitions = int(options.get("minPartitions", 1))
        self._takes_filters = options.get("pushdown", "false").lower() == "true"
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [
            f for f in filters if self._takes_filters and _is_header_filter(f)
        ]
        return [f for f in filters if f not in self._filters]

    def partitions(self) -> list[datasource.InputPartition]:
        files = sorted(
            _list_archives(self._path), key=lambda file: (-file.size, file.path)
        )
        avg_partition_bytes = sum(file.size for file in files) / self._least_partitions
        target_bytes = min(self._partition_bytes, avg_partition_bytes)
        groups, group_bytes = [[]], 0
        for file in files:
            if groups[-1] and group_bytes + file.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        records = chain.from_iterable(map(self._read_file, partition.value))
        for chunk in _chunk_by_size(records, BLOCK_BYTES, _estimate_record_bytes):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    def _read_file(self, file: str) -> Iterator[Record]:
        with_content = not {"http_header", "payload"}.isdisjoint(self._schema.names)
        with _open_file_system(self._path)[0].open_input_file(file) as raw_stream:
            stream = io.BufferedReader(raw_stream)
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            try:
                for record in read_records(stream, self._is_wanted, with_content):
                    yield record | {"file": file}
            except Exception as error:
                error.add_note(f"while reading {file}")
                raise

    def _is_wanted(self, header: Record) -> bool:
        return all(_evaluate_filter(f, header) for f in self._filters)


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """Final names of the files staged by one task. The files are dot-prefixed until commit."""

    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Stages task output in hidden files and renames those from successful attempts on commit."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._compress = options.get("compress", "true").lower() == "true"
        self._file_bytes = int(options.get("fileBytes", FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, output_dir = _open_file_system(self._path)
        file_system.create_dir(output_dir)
        rows = (row.as_py() for batch in iterator for row in batch.to_struct_array())
        names = []
        for chunk in _chunk_by_size(map(self._encode, rows), self._file_bytes, len):
            names.append(
                f"part-{uuid.uuid4().hex}.warc{'.gz' if self._compress else ''}"
            )
            with file_system.open_output_stream(
                f"{output_dir}/.{names[-1]}", None, BLOCK_BYTES
            ) as stream:
                stream.writelines(chunk)
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, output_dir = _open_file_system(self._path)
        file_system.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, output_dir = _open_file_system(self._path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            file_system.delete_file(f"{output_dir}/.{name}")

    def _encode(self, record: Record) -> bytes:
        """Serialize a record, as its own gzip member if compressed (as the standard recommends)."""
        data = format_record(record)
        return gzip.compress(data, compresslevel=1, mtime=0) if self._compress else data


def _register_data_source(spark: SparkSession) -> None:
    ship_library(spark)
    spark.dataSource.register(WarcSource)


def _open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _list_archives(path: str) -> list[fs.FileInfo]:
    file_system, root = _open_file_system(path)
    if (root_info := file_system.get_file_info(root)).is_file:
        return [root_info]
    return [
        file
        for file in file_system.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and not any(
            name.startswith((".", "_")) for name in relpath(file.path, root).split("/")
        )
    ]


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    is_supported = (
        type(predicate) in _COMPARISON_OPERATORS or type(predicate) in _NULL_FILTERS
    )
    return (
        is_supported
        and len(predicate.attribute) == 1
        and predicate.attribute[0] in FIELDS
    )


def _evaluate_filter(predicate: datasource.Filter, header: Record) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(predicate, datasource.Not):
        result = _evaluate_filter(predicate.child, header)
        return None if result is None else not result
    value = header[predicate.attribute[0]]
    if type(predicate) in _NULL_FILTERS:
        return (value is None) == _NULL_FILTERS[type(predicate)]
    return (
        None
        if value is None
        else _COMPARISON_OPERATORS[type(predicate)](value, predicate.value)
    )


def _estimate_record_bytes(record: Record) -> int:
    return _HEADER_BYTES + len(record.get("payload", b""))


def _chunk_by_size[T](
    items: Iterator[T], limit: int, size_of: Callable[[T], int]
) -> Iterator[Iterator[T]]:
    """Lazily split items into chunks that end once their total size reaches ``limit``.

    Each chunk must be fully consumed before requesting the next.
    """

    def iter_chunk(first: T) -> Iterator[T]:
        chunk_size = 0
        for item in chain([first], items):
            yield item
            if (chunk_size := chunk_size + size_of(item)) >= limit:
                return

    return map(iter_chunk, items)
