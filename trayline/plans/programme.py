"""A programme's source tables and the cleaned views used by most queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.attendance.consolidation import (
    clean_feed_lines,
    consolidate_feeds,
    build_school_day_records,
)
from trayline.plans.claims import audit
from trayline.plans.claims.cleaning import claim_origins, clean_claims
from trayline.plans.sales.tables import SalesTables
from trayline.sources.tables import read_table


@dataclass(frozen=True)
class ProgrammeTables:
    """Lazy views of the Parquet tables in ``data_dir``. Nothing is read until a view is used."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def contacts(self) -> DataFrame:
        """The manager directory."""
        return self.table("contacts")

    @cached_property
    def sales(self) -> SalesTables:
        """The point-of-sale tables."""
        return SalesTables.read(self.spark, self.data_dir)

    @cached_property
    def claims(self) -> DataFrame:
        """One cleaned claim per line of the sales file."""
        return clean_claims(self.table("meal_claims"))

    @cached_property
    def claim_origins(self) -> DataFrame:
        """The school and region of each claim."""
        return claim_origins(self.table("meal_claims"))

    @cached_property
    def attendance(self) -> DataFrame:
        """All consolidated attendance records, possibly several per school and day."""
        return consolidate_feeds(self.table("attendance_feeds"))

    @cached_property
    def school_days(self) -> DataFrame:
        """Attendance deduplicated to one record per school and day."""
        return build_school_day_records(
            clean_feed_lines(self.table("attendance_feeds"))
        )

    @cached_property
    def audited_claims(self) -> DataFrame:
        """Claims with both a meal count and an attendance figure to validate it against."""
        return audit.audited_claims(self.claims, self.school_days)

    @cached_property
    def issues(self) -> DataFrame:
        """Claims whose meal count exceeds attendance."""
        return audit.find_issues(self.claims, self.school_days)
