"""Impute missing absence counts using school and weekday factors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.columns import holds
from trayline.plans.attendance.consolidation import SCHOOL_DAY_KEYS
from trayline.plans.models.factors import FactorModel


def prepare_enrolled_days(school_days: DataFrame) -> DataFrame:
    """Select the model input columns for school days with positive membership."""
    return school_days.filter(F.col("membership") > 0).select(
        *SCHOOL_DAY_KEYS,
        F.weekday("att_date").alias("weekday"),
        F.col("membership").alias("exposure"),
        F.col("absences").alias("observed"),
    )


def has_valid_absences() -> Column:
    """Return whether absences are non-null and between 0 and membership, inclusive."""
    return holds(F.col("observed").between(0, F.col("exposure")))


def fit_absences(train_df: DataFrame) -> FactorModel:
    """Fit school and weekday factors relative to the overall absence rate."""
    return (
        FactorModel.overall(train_df)
        .with_factor(train_df, "school", ["school_name"], prior_rows=0.5)
        .with_factor(train_df, "weekday", ["weekday"], prior_rows=5)
    )


def predict_absences(model: FactorModel, enrolled_days: DataFrame) -> DataFrame:
    """Add ``predicted`` absences, capped at membership, and an overall-rate ``baseline``."""
    return model.predict(enrolled_days).withColumns(
        {
            "predicted": F.least("predicted", F.col("exposure").cast("double")),
            "baseline": F.col("exposure") * model.rate,
        }
    )
