"""Meal demand forecasting and estimation of menu item effects.

A *series* is one meal type at one site. A *service* is a series serving one item on one day.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayline.operators.joins import broadcast_if_small, lookup_join
from trayline.plans.models.factors import FactorModel
from trayline.plans.sales.extract import bulk_rows
from trayline.plans.sales.tables import SalesTables
from trayline.session import materialize

SERIES_KEYS = ("campus", "site", "meal_type")
SERVICE_KEYS = (*SERIES_KEYS, "menu_item", "sale_date")

# After accounting for school, item and weekday, a larger deviation indicates a data entry error.
MAX_DEVIATION_FACTOR = 1.3


def services(tables: SalesTables) -> DataFrame:
    """Aggregate bulk-entered sales into total ``meals`` and minimum ``sale_id`` per service."""
    return (
        bulk_rows(tables)
        .filter(F.col("total_meal_count") > 0)
        .dropna(subset=list(SERVICE_KEYS))
        .groupBy(*SERVICE_KEYS)
        .agg(
            F.sum("total_meal_count").alias("meals"), F.min("sale_id").alias("sale_id")
        )
    )


def estimate_item_appeal(services_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each menu item's multiplicative effect on the meal counts of the series serving it.

    Meals are modelled as a series' base times an item's ``appeal``. Starting from an appeal of 1,
    each iteration solves for the bases and then the appeals, using one row per series and item.
    """
    agg_exprs = [
        F.sum("services").alias("services"),
        F.sum("meals").alias("meals"),
        F.min("sale_id").alias("sale_id"),
    ]
    pairs = (
        services_df.withColumn("services", F.lit(1))
        .groupBy(*SERIES_KEYS, "menu_item")
        .agg(*agg_exprs)
    )
    # A sale has one series and one item, so the minimum sale ID is a surrogate key for each.
    series_id = F.min("sale_id").over(Window.partitionBy(*SERIES_KEYS))
    pairs = materialize(pairs.withColumn("series_id", series_id).drop(*SERIES_KEYS))
    items = materialize(pairs.groupBy("menu_item").agg(*agg_exprs))
    items = items.withColumnRenamed("sale_id", "item_id")
    maybe_broadcast = partial(broadcast_if_small, row_count=items.count())
    by_series = (
        pairs.join(maybe_broadcast(items.select("menu_item", "item_id")), "menu_item")
        .select("series_id", "item_id", "services", "meals")
        .repartition("series_id")
    )

    appeals = _update_appeals(by_series.withColumn("appeal", F.lit(1.0)))
    for _ in range(iterations - 1):
        appeals = _update_appeals(by_series.join(maybe_broadcast(appeals), "item_id"))
    return items.join(appeals, "item_id").select(
        "menu_item", F.col("services").alias("observation_count"), "meals", "appeal"
    )


def with_features(services_df: DataFrame) -> DataFrame:
    """Add the ``weekday`` and ``exposure`` columns required by the demand model."""
    return services_df.withColumns(
        {"weekday": F.weekday("sale_date"), "exposure": F.lit(1.0)}
    )


def fit_demand(
    train_df: DataFrame, max_surprise: float = MAX_DEVIATION_FACTOR
) -> FactorModel:
    """Fit series, menu item and weekday factors on historical services.

    After the initial series fit, counts are clipped to within a factor of ``max_surprise`` of
    their predictions.
    """
    train_df = with_features(train_df).select(
        *SERIES_KEYS,
        "menu_item",
        "weekday",
        "exposure",
        F.col("meals").alias("observed")
    )
    series_model = FactorModel.overall(train_df).with_factor(
        train_df, "series", SERIES_KEYS, prior_rows=0
    )
    # Join the series factors once: only this lookup grows with the schools and needs a shuffle.
    train_df = series_model.looked_up(train_df)
    return (
        series_model.with_factor(
            train_df, "item", ["menu_item"], max_surprise=max_surprise
        )
        .with_factor(train_df, "weekday", ["weekday"], max_surprise=max_surprise)
        .with_factor(
            train_df, "series", SERIES_KEYS, prior_rows=0, max_surprise=max_surprise
        )
    )


def with_baseline(
    services_df: DataFrame, train_df: DataFrame, overall_mean: float
) -> DataFrame:
    """Add a ``baseline`` forecast: the series' mean meals, falling back to the overall mean."""
    series_means = train_df.groupBy(*SERIES_KEYS).agg(F.avg("meals").alias("baseline"))
    return lookup_join(services_df, series_means, SERIES_KEYS, "left").fillna(
        {"baseline": overall_mean}
    )


def _update_appeals(pairs: DataFrame) -> DataFrame:
    """Solve for each series' base given the current appeals, then re-estimate the appeals."""
    window = Window.partitionBy("series_id")
    base = F.sum("meals").over(window) / F.sum(
        F.col("services") * F.col("appeal")
    ).over(window)
    appeal = F.sum("meals") / F.sum(F.col("services") * F.col("base"))
    return pairs.withColumn("base", base).groupBy("item_id").agg(appeal.alias("appeal"))
