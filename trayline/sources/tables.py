"""Helpers for reading the programme's Parquet tables and creating small literal DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trayline.session import new_scratch_path
from trayline.sources.locations import require_no_path_overlap
from trayline.sources.schemas import OPTIONAL_COLUMNS, TABLES


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    present: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` if ``source`` is missing any required column."""
    missing = sorted(set(required) - set(present))
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *if_stored: str
) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema.

    Spark would silently read a missing column as nulls, so this raises an error unless the column
    is in ``OPTIONAL_COLUMNS``. Extra columns listed in ``if_stored`` are included if they exist.
    """
    path = _table_path(data_dir, name)
    declared_schema = TABLES[name]
    stored_fields = {
        field.name.lower(): field for field in spark.read.parquet(path).schema
    }
    require_columns([*stored_fields, *OPTIONAL_COLUMNS], declared_schema.names, path)
    extra_fields = [
        stored_fields[column] for column in if_stored if column in stored_fields
    ]
    return spark.read.schema(StructType([*declared_schema, *extra_fields])).parquet(
        path
    )


def resolve_output_dir(spark: SparkSession, data_dir: str, output: str | None) -> str:
    """Return ``output`` after checking it overlaps no input table, or a scratch path if unset."""
    if output is None:
        return new_scratch_path(spark, "output")
    require_no_path_overlap(
        spark, output, (_table_path(data_dir, name) for name in TABLES)
    )
    return str(output)


def get_code_lookup(code_lists: DataFrame, kind: str, *extra_columns: str) -> DataFrame:
    """Return the lookup table for one kind of code, with columns ``<kind>_id`` and ``<kind>``."""
    return code_lists.filter(F.col("kind") == kind).select(
        F.col("code_id").alias(f"{kind}_id"), F.col("label").alias(kind), *extra_columns
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or totals, without starting Python workers.

    ``schema_ddl`` is a DDL string such as ``"metric string, row_count bigint"``.
    """
    schema = StructType.fromDDL(schema_ddl)
    if not rows:
        return create_empty_df(spark, schema)
    records = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*records)))


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
