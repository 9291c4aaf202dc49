"""Individual steps of the claim audit pipeline, each run on the full stored tables."""

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.attendance.consolidation import with_iso_dates
from trayline.plans.claims.audit import is_over, match_claims, meals_over
from trayline.plans.programme import ProgrammeTables
from trayline.sources.delimited import (
    COMMA,
    TAB,
    Records,
    read_delimited,
    write_delimited,
)
from trayline.sources.schemas import SALES_FILE
from trayline.sources.store import publish
from trayline.sources.tables import resolve_output_dir, read_table


def claim_school_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school name derived for each sales row."""
    return ProgrammeTables(spark, data_dir).claim_origins.select("seq", "school_name")


def cleaned_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales columns used by the audit."""
    return ProgrammeTables(spark, data_dir).claims


def exported_claims(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the cleaned claims as CSV and read them back."""
    claims = ProgrammeTables(spark, data_dir).claims
    return _round_trip_delimited(
        claims, resolve_output_dir(spark, data_dir, output), "cleaned_sales", COMMA
    )


def sales_with_iso_dates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the sales rows as TSV with ISO dates and read them back."""
    sales = read_table(spark, data_dir, "meal_claims").select(*SALES_FILE.names)
    formatted_sales = with_iso_dates(sales, "sale_date")
    return _round_trip_delimited(
        formatted_sales, resolve_output_dir(spark, data_dir, output), "sales", TAB
    )


def matched_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join claims to deduplicated attendance on school and date."""
    tables = ProgrammeTables(spark, data_dir)
    return match_claims(tables.claims, tables.school_days)


def claims_above_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched claims that exceed attendance."""
    return matched_claims(spark, data_dir).filter(is_over())


def claim_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched claim's meal count minus attendance, which may be negative."""
    return matched_claims(spark, data_dir).select(
        "seq", meals_over().alias("meals_over")
    )


def _round_trip_delimited(
    df: DataFrame, output: str, name: str, separator: str
) -> DataFrame:
    with publish(df.sparkSession, output) as snapshot:
        write_delimited(df, snapshot.new_folder(name), separator)
    return read_delimited(
        snapshot.spark, snapshot.path(name), df.schema, separator, Records.AS_WRITTEN
    )
