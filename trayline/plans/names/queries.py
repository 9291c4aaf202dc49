"""School name matching over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.names import matching
from trayline.plans.programme import ProgrammeTables
from trayline.sources.store import publish
from trayline.sources.tables import resolve_output_dir


def school_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an attendance name for each claiming school that the audit cannot match."""
    tables = ProgrammeTables(spark, data_dir)
    return matching.suggest_names(tables.claims, tables.school_days)


def school_name_clusters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish and return the mapping from each school name variant to the most frequent one."""
    tables = ProgrammeTables(spark, data_dir)
    with publish(spark, resolve_output_dir(spark, data_dir, output)) as txn:
        txn.replace(
            "school_names",
            matching.cluster_names(tables.claim_origins, tables.attendance),
        )
    return txn.read("school_names")


def over_claims_clustered_names(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the audit with canonical names to include over-claims hidden by typos."""
    tables = ProgrammeTables(spark, data_dir)
    mapping = school_name_clusters(spark, data_dir, output=output)
    return matching.find_issues_by_canonical_name(
        tables.claims, tables.attendance, mapping
    )
