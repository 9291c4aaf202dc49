"""Queries that train and evaluate models on the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.models import demand, jobs
from trayline.plans.programme import ProgrammeTables
from trayline.sources.tables import resolve_output_dir

# Train/test split dates: each is the first day of the model's test period.
RISK_CUTOFF = date(2024, 4, 22)
DEMAND_CUTOFF = date(2024, 4, 29)
ABSENCE_CUTOFF = date(2024, 5, 6)


def menu_item_appeal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each menu item's effect on meals served, controlling for the school."""
    return demand.estimate_item_appeal(
        demand.services(ProgrammeTables(spark, data_dir).sales)
    )


def meal_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEMAND_CUTOFF,
    output: str | None = None
) -> DataFrame:
    """Forecast the meals of each service from its school, planned menu item and weekday."""
    services = demand.services(ProgrammeTables(spark, data_dir).sales)
    return jobs.forecast_demand(
        services, cutoff, resolve_output_dir(spark, data_dir, output)
    )


def absence_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = ABSENCE_CUTOFF,
    output: str | None = None
) -> DataFrame:
    """Impute absences missing from the feeds, and predict held-out days for evaluation."""
    school_days = ProgrammeTables(spark, data_dir).school_days
    return jobs.impute_absences(
        school_days, cutoff, resolve_output_dir(spark, data_dir, output)
    )


def over_claim_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = RISK_CUTOFF,
    output: str | None = None
) -> DataFrame:
    """Score each school's weekly over-claim probability so that staff can intervene early."""
    audited = ProgrammeTables(spark, data_dir).audited_claims
    return jobs.score_risk(audited, cutoff, resolve_output_dir(spark, data_dir, output))


def school_segments(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cluster schools into four segments by breakfast and lunch participation."""
    audited = ProgrammeTables(spark, data_dir).audited_claims
    return jobs.segment_schools(audited, resolve_output_dir(spark, data_dir, output))
