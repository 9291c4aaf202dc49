"""Readers and writers for CSV and TSV files with a header row.

Source files vary in column order, header spelling, line endings and byte order marks, so columns
are resolved by name, never by position. A value that does not match its declared type fails the
read.
"""

import re
from collections.abc import Collection, Sequence
from enum import Enum

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trayline.session import materialize
from trayline.sources.locations import HadoopPath
from trayline.sources.tables import (
    MissingColumnsError,
    create_empty_df,
    require_columns,
)

COMMA = ","
TAB = "\t"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Records(Enum):
    """How records are delimited in a file.

    ``ONE_PER_LINE``: any line ending terminates a record. Files can be split across tasks, and a
    record truncated by a line break fails the read.

    ``MULTI_LINE``: quoted values may contain line breaks, so each file is read by a single task. A
    file that mixes LF and CRLF either yields the same values as ``ONE_PER_LINE`` or fails the read.

    ``AS_WRITTEN``: part files written by this module, which are multi-line and never mix line
    endings.
    """

    ONE_PER_LINE = "one-per-line"
    MULTI_LINE = "multi-line"
    AS_WRITTEN = "as-written"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = COMMA,
    records: Records = Records.ONE_PER_LINE,
    *,
    optional: Collection[str] = (),
    keep_empty_text: bool = False,
    add_seq: bool = True,
) -> DataFrame:
    """Read a delimited file, or a directory of files with the same header, using ``schema``.

    Header matching ignores case, whitespace and underscores, so ``  SCHOOLNAME`` matches
    ``school_name``. Columns not in the schema are dropped. A missing column raises an error unless
    it is listed in ``optional``, in which case it is filled with nulls. A header with no recognized
    columns always raises. A missing ``seq`` is generated from line order, or omitted if ``add_seq``
    is false. Empty values are read as null; ``keep_empty_text`` preserves quoted empty strings.
    """
    path = str(path)
    reader = _build_csv_reader(spark, path, separator, records)
    source_columns = reader.csv(path).columns
    if not source_columns:
        require_columns(optional, set(schema.names) - {"seq"}, path)
        return create_empty_df(spark, schema)

    header = [
        "" if name == f"_c{index}" else name
        for index, name in enumerate(source_columns)
    ]
    read_schema = _build_read_schema(header, schema)
    if set(read_schema.names).isdisjoint(schema.names):
        raise MissingColumnsError(
            f"{path} has no known column; is its separator {separator!r}?"
        )
    require_columns([*read_schema.names, *optional, "seq"], schema.names, path)
    if keep_empty_text:
        reader = reader.option("nullValue", "\0")
    df = _parse_csv(reader, path, header, read_schema, records)
    if add_seq and "seq" in schema.names and "seq" not in read_schema.names:
        df = number_lines(df)
    present = [*df.columns, "seq"]
    null_columns = {
        f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in present
    }
    df = df.withColumns(null_columns)
    return df.select([name for name in schema.names if name in df.columns])


def read_raw_delimited(
    spark: SparkSession,
    path: str,
    separator: str,
    records: Records = Records.ONE_PER_LINE,
) -> tuple[list[str], DataFrame]:
    """Return a file's raw header, and its records as string columns named ``cell_<n>``."""
    path = str(path)
    first_record = (
        _build_csv_reader(spark, path, separator, records)
        .csv(path, header=False)
        .first()
    )
    if first_record is None:
        raise MissingColumnsError(f"{path} has no header")
    header = [name or "" for name in first_record]
    read_schema = StructType(
        [StructField(f"cell_{n}", StringType()) for n in range(len(header))]
    )
    df = _parse_csv(
        _build_csv_reader(spark, path, separator, records),
        path,
        header,
        read_schema,
        records,
    )
    return [header[0].removeprefix("\ufeff"), *header[1:]], df


def find_column_index(header: Sequence[str], name: str, source: str) -> int:
    """Return the index of the first exact match for ``name``, or else the first normalized one."""
    if name in header:
        return header.index(name)
    normalized_names = list(map(_normalize_column_name, header))
    if _normalize_column_name(name) not in normalized_names:
        raise MissingColumnsError(f"{source} lacks the column {name}")
    return normalized_names.index(_normalize_column_name(name))


def write_raw_tsv(header: Sequence[str], df: DataFrame, path: str) -> None:
    """Write TSV files to a new directory. ``header`` may contain duplicate column names."""
    header_line = _format_tsv_line([F.lit(name) for name in header])
    data_line = _format_tsv_line([F.col(name) for name in df.columns])
    # The lower 33 bits of the ID are the row index within a task, and each task writes one file.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    lines = df.select(F.concat_ws("\n", F.when(is_first_row, header_line), data_line))
    if df.isEmpty():
        lines = df.sparkSession.range(1, numPartitions=1).select(header_line)
    lines.write.option("maxRecordsPerFile", 0).text(str(path))


def write_delimited(
    rows: DataFrame,
    path: str,
    separator: str = COMMA,
    *,
    line_ending: str = "\n",
    apart_by: str | None = None,
) -> None:
    """Write delimited files with a header, ISO dates and unmodified strings to a new directory.

    If ``apart_by`` is set, partition the output by that column into ``<column>=<value>``.
    """
    writer = rows.write.options(**_CSV_OPTIONS, sep=separator, lineSep=line_ending)
    if apart_by:
        writer = writer.partitionBy(apart_by)
    writer.csv(str(path))


def number_lines(rows: DataFrame) -> DataFrame:
    """Add ``seq``, a 1-based row number across all input files in file name order.

    Generated IDs are consecutive within a file split, so only per-split row counts are collected to
    compute each split's offset. This is cheap, as the driver already holds the list of splits.
    """
    split_keys = ["_file", "_offset"]
    rows_with_ids = materialize(
        rows.withColumns(
            {
                "_file": F.input_file_name(),
                "_offset": F.input_file_block_start(),
                "_id": F.monotonically_increasing_id(),
            }
        )
    )
    split_stats = rows_with_ids.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("_id").alias("last_id")
    )
    sorted_stats = split_stats.toArrow().sort_by(
        [(name, "ascending") for name in split_keys]
    )
    id_offsets = pc.subtract(
        pc.cumulative_sum(sorted_stats["lines"]), sorted_stats["last_id"]
    )
    offsets_df = rows.sparkSession.createDataFrame(
        sorted_stats.select(split_keys).append_column("_shift", id_offsets)
    )
    seq = (F.col("_id") + F.col("_shift")).alias("seq")
    return rows_with_ids.join(offsets_df, split_keys).select(*rows.columns, seq)


def _build_csv_reader(
    spark: SparkSession, path: str, separator: str, records: Records
) -> DataFrameReader:
    if not HadoopPath(spark, path).exists():
        raise FileNotFoundError(f"There is no file or folder {path}")
    # Disable column pruning so the parser detects records with too few or too many fields.
    return spark.read.options(
        **_CSV_OPTIONS,
        sep=separator,
        multiLine=records != Records.ONE_PER_LINE,
        columnPruning=False,
    )


def _parse_csv(
    reader: DataFrameReader,
    path: str,
    header: list[str],
    read_schema: StructType,
    records: Records,
) -> DataFrame:
    # Spark can only validate each file's header against the schema if the column names are unique.
    has_duplicates = len({name.lower() for name in header}) < len(header)
    names = read_schema.names if has_duplicates else header
    file_schema = StructType(
        [StructField(n, field.dataType) for n, field in zip(names, read_schema)]
    )
    df = reader.csv(path, file_schema, mode="FAILFAST", enforceSchema=has_duplicates)
    df = df.toDF(*read_schema.names)
    last_field = read_schema[-1]
    if records != Records.MULTI_LINE or last_field.dataType != StringType():
        return df
    last_column = F.col(last_field.name)
    error = F.raise_error(f"{path} mixes LF and CRLF line endings")
    return df.withColumn(
        last_field.name,
        F.when(last_column.endswith("\r"), error).otherwise(last_column),
    )


def _format_tsv_line(columns: Sequence[Column]) -> Column:
    def quote_if_needed(column: Column, pattern: str) -> Column:
        text = F.coalesce(column, F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(pattern), quoted).otherwise(text)

    # Readers skip whitespace-only lines, so quote the first field if it is blank.
    special_chars, (first, *rest) = r'["\t\r\n]', columns
    first_field = quote_if_needed(first, rf"{special_chars}|\A[\x00-\x20]*\z")
    return F.concat_ws(
        TAB, first_field, *(quote_if_needed(column, special_chars) for column in rest)
    )


def _build_read_schema(header: list[str], schema: StructType) -> StructType:
    """Build a schema in header order, with placeholder string fields for unmatched columns."""
    fields_by_name = {_normalize_column_name(field.name): field for field in schema}
    return StructType(
        [
            fields_by_name.pop(
                _normalize_column_name(name),
                StructField(f"_ignored_{index}", StringType()),
            )
            for index, name in enumerate(header)
        ]
    )


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\s_\ufeff]", "", name).lower()
