"""Jobs that train a model on data before a cutoff date, save it, and evaluate it on the rest.

Each publishes the model and its ``accuracy`` in one transaction, and predicts from the saved copy.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.plans.attendance.consolidation import SCHOOL_DAY_KEYS
from trayline.plans.models import absences, demand, risk, segments
from trayline.plans.models.factors import FactorModel, compute_error_metrics
from trayline.session import materialize
from trayline.sources.store import publish
from trayline.sources.tables import create_literal_df


def forecast_demand(
    services: DataFrame,
    cutoff: date,
    output: str,
    max_surprise: float = demand.MAX_DEVIATION_FACTOR,
) -> DataFrame:
    """Return actual ``meals`` and ``predicted`` meals for services on or after ``cutoff``."""
    services = materialize(services.select(*demand.SERVICE_KEYS, "meals"))
    train_df = services.filter(F.col("sale_date") < cutoff)
    test_df = demand.with_features(services.filter(F.col("sale_date") >= cutoff))
    with publish(services.sparkSession, output) as txn:
        demand.fit_demand(train_df, max_surprise).save(txn)
        model = FactorModel.load(txn)
        forecast = materialize(model.predict(test_df))
        eval_df = demand.with_baseline(forecast, train_df, model.rate)
        txn.replace(
            "accuracy",
            compute_error_metrics(eval_df.withColumnRenamed("meals", "observed")),
        )
    return forecast.select(*demand.SERVICE_KEYS, "meals", "predicted")


def impute_absences(school_days: DataFrame, cutoff: date, output: str) -> DataFrame:
    """Impute null absences, and predict valid days from ``cutoff`` on as a ``held_out`` set."""
    days = materialize(absences.prepare_enrolled_days(school_days))
    train_df = days.filter(absences.has_valid_absences() & (F.col("att_date") < cutoff))
    flagged = days.withColumn(
        "held_out", absences.has_valid_absences() & (F.col("att_date") >= cutoff)
    )
    to_predict = flagged.filter(F.col("held_out") | F.col("observed").isNull())
    with publish(days.sparkSession, output) as txn:
        absences.fit_absences(train_df).save(txn)
        predictions = absences.predict_absences(FactorModel.load(txn), to_predict)
        txn.replace("accuracy", compute_error_metrics(predictions.filter("held_out")))
    return predictions.select(
        *SCHOOL_DAY_KEYS,
        F.col("exposure").alias("membership"),
        F.col("observed").alias("absences"),
        "held_out",
        F.col("predicted").alias("estimated_absences"),
    )


def score_risk(audited: DataFrame, cutoff: date, output: str) -> DataFrame:
    """Return the ``risk`` and outcome of each school week starting on or after ``cutoff``."""
    spark = audited.sparkSession
    features = materialize(risk.build_weekly_features(audited))
    is_train = F.col("week_monday") < cutoff
    with publish(spark, output) as txn:
        weights = list(risk.fit_weights(features.filter(is_train)).items())
        txn.replace(
            "weights",
            create_literal_df(spark, weights, "feature string, weight double"),
        )
        stored_weights = dict(txn.read("weights").take(len(weights)))
        predictions = risk.score(features.filter(~is_train), stored_weights)
        auc_rows = [(risk.area_under_curve(predictions),)]
        txn.replace(
            "accuracy", create_literal_df(spark, auc_rows, "area_under_curve double")
        )
    return predictions


def segment_schools(audited: DataFrame, output: str) -> DataFrame:
    """Return each school's rates and segment, and publish the centroids as ``segments``."""
    schools = segments.with_segment(segments.compute_participation_rates(audited))
    with publish(audited.sparkSession, output) as txn:
        txn.replace("segments", segments.compute_segment_centroids(schools))
    return schools
