"""Weekly over-claim risk model for schools, using features from prior weeks only."""

from collections.abc import Mapping
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trayline.functions.dates import week_monday
from trayline.functions.schools import campus_of
from trayline.plans.claims.audit import is_over

FEATURES = (
    "school_week_share",
    "school_claim_share",
    "campus_week_share",
    "issue_last_week",
)
INTERCEPT = "intercept"

# Prior over-claim rates for schools without history: about 1 in 15 weeks and 1 in 50 claims.
PRIOR_WEEK_SHARE = 0.07
PRIOR_CLAIM_SHARE = 0.02


def build_weekly_features(audited: DataFrame) -> DataFrame:
    """Build the ``had_issue`` label and lagged features for each audited school week.

    Over-claims tend to recur in consecutive weeks and at particular kitchens, so the features are
    the historical rates of the school and its campus, and the school's previous-week outcome.
    """
    weeks = audited.groupBy(
        "school_name", week_monday("sale_date").alias("week_monday")
    ).agg(
        F.bool_or(is_over()).alias("had_issue"),
        F.avg(is_over().cast("int")).alias("claim_share"),
    )
    week_index = F.floor(F.unix_date("week_monday") / 7)
    school_window = Window.partitionBy("school_name").orderBy(week_index)
    campus_window = Window.partitionBy(campus_of("school_name")).orderBy(week_index)
    had_issue = F.col("had_issue").cast("double")
    return weeks.select(
        "school_name",
        "week_monday",
        "had_issue",
        _smoothed_past_mean(had_issue, school_window, PRIOR_WEEK_SHARE).alias(
            "school_week_share"
        ),
        _smoothed_past_mean(
            F.col("claim_share"), school_window, PRIOR_CLAIM_SHARE
        ).alias("school_claim_share"),
        _smoothed_past_mean(had_issue, campus_window, PRIOR_WEEK_SHARE).alias(
            "campus_week_share"
        ),
        F.zeroifnull(F.max(had_issue).over(school_window.rangeBetween(-1, -1))).alias(
            "issue_last_week"
        ),
    )


def fit_weights(train_df: DataFrame) -> dict[str, float]:
    """Fit logistic regression weights, or only an intercept if either class is missing."""
    positives, negatives = _count_outcomes(train_df)
    if not (positives and negatives):
        return {INTERCEPT: log((positives + 1) / (negatives + 1))}
    labelled = train_df.withColumn("label", F.col("had_issue").cast("double"))
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(assembled)
    return {
        INTERCEPT: model.intercept,
        **dict(zip(FEATURES, map(float, model.coefficients))),
    }


def score(features: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Score each school week with a ``risk`` probability between 0 and 1."""
    terms = (
        weight * F.col(name) for name, weight in weights.items() if name != INTERCEPT
    )
    log_odds = sum(terms, F.lit(weights[INTERCEPT]))
    risk = 1 / (1 + F.exp(-log_odds))
    return features.select(
        "school_name", "week_monday", "had_issue", risk.alias("risk")
    )


def area_under_curve(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of the risk scores, or ``None`` if either class is missing."""
    if not all(_count_outcomes(predictions)):
        return None
    labelled = predictions.withColumn("label", F.col("had_issue").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )


def _smoothed_past_mean(value: Column, window: WindowSpec, prior: float) -> Column:
    """Average ``value`` over all earlier weeks, with ``prior`` as one pseudo-observation."""
    preceding = window.rangeBetween(Window.unboundedPreceding, -1)
    return (F.zeroifnull(F.sum(value).over(preceding)) + prior) / (
        F.count(value).over(preceding) + 1
    )


def _count_outcomes(weeks: DataFrame) -> tuple[int, int]:
    had_issue = F.col("had_issue")
    return tuple(weeks.agg(F.count_if(had_issue), F.count_if(~had_issue)).first())
