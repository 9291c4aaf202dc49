"""Cross-table data quality queries over the source tables."""

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.quality.foreign_keys import CHECKED_TABLES, count_orphans
from trayline.plans.quality.lateness import ARRIVAL_COLUMNS, compute_weekly_lags
from trayline.sources.tables import read_table


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key in the sales and access tables."""
    return count_orphans(
        {name: read_table(spark, data_dir, name) for name in CHECKED_TABLES}
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly arrival lag for claims, attendance and sales."""
    return compute_weekly_lags(
        {name: read_table(spark, data_dir, name) for name in ARRIVAL_COLUMNS}
    )
