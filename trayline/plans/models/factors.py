"""Multiplicative count model: exposure times an overall rate times one factor per category.

Category cardinality can be as high as the number of schools, so the model is a set of tables. It
is fitted with aggregations and applied with joins, and never has to fit on one machine.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.functions.counts import share
from trayline.operators.joins import lookup_join
from trayline.session import materialize
from trayline.sources.store import Transaction, Snapshot
from trayline.sources.tables import create_literal_df

_FACTOR_PREFIX = "factor_"


@dataclass(frozen=True)
class FactorModel:
    """A count model made up of an overall rate and categorical factors.

    ``rate`` is the ``observed`` count per unit of ``exposure`` over all training rows. Each table
    in ``factors`` has category key columns and a ``factor``. Unseen categories default to 1.
    """

    rate: float
    factors: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def overall(cls, train_df: DataFrame) -> "FactorModel":
        """Fit a model with only the overall rate. It predicts 0 if there is no training data."""
        return cls(
            train_df.agg(share(F.sum("observed"), F.sum("exposure"))).first()[0] or 0.0
        )

    def with_factor(
        self,
        train_df: DataFrame,
        name: str,
        keys: Sequence[str],
        *,
        prior_rows: float = 1.0,
        max_surprise: float | None = None,
    ) -> "FactorModel":
        """Fit or refit the factor for ``keys``, holding the other factors fixed.

        Each category is shrunk towards 1 with a pseudocount of ``prior_rows``. If ``max_surprise``
        is set, counts are clipped to within that factor of their current prediction, so that a
        service entered twice does not inflate the predictions for the others.
        """
        observed = F.col("observed")
        predicted = F.col("predicted")
        if max_surprise:
            capped = F.least(observed, predicted * max_surprise)
            observed = F.greatest(capped, predicted / max_surprise)
        current_factor = (
            F.max(_FACTOR_PREFIX + name) if name in self.factors else F.lit(1.0)
        )
        raw_factor = current_factor * F.coalesce(
            share(F.sum(observed), F.sum(predicted)), F.lit(1.0)
        )
        row_count = F.count("*")
        factor = (row_count * raw_factor + prior_rows) / (row_count + prior_rows)
        factor_df = self._apply(train_df).groupBy(*keys).agg(factor.alias("factor"))
        return replace(self, factors={**self.factors, name: materialize(factor_df)})

    def looked_up(self, train_df: DataFrame) -> DataFrame:
        """Materialize ``train_df`` with the current factors so later fits can skip those joins.

        The result becomes stale once any of those factors is refitted.
        """
        return materialize(self._apply(train_df).drop("predicted"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the column ``predicted``, which is never null or negative."""
        return self._apply(df).select(*df.columns, "predicted")

    def save(self, txn: Transaction) -> None:
        """Write the model's tables within a transaction."""
        with txn.together():
            txn.replace(
                "rate", create_literal_df(txn.spark, [(self.rate,)], "rate double")
            )
            for name, factor_df in self.factors.items():
                txn.replace(_FACTOR_PREFIX + name, factor_df)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "FactorModel":
        """Load a saved model from a snapshot."""
        factors = {
            table_name.removeprefix(_FACTOR_PREFIX): snapshot.read(table_name)
            for table_name in snapshot
            if table_name.startswith(_FACTOR_PREFIX)
        }
        return cls(snapshot.read("rate").first().rate, factors)

    def _apply(self, df: DataFrame) -> DataFrame:
        predicted = F.col("exposure") * self.rate
        for name, factor_df in self.factors.items():
            join_keys = [column for column in factor_df.columns if column != "factor"]
            column = _FACTOR_PREFIX + name
            if column not in df.columns:
                df = lookup_join(
                    df, factor_df.withColumnRenamed("factor", column), join_keys, "left"
                )
                df = df.fillna({column: 1.0})
            predicted *= F.col(column)
        return df.withColumn("predicted", predicted)


def compute_error_metrics(predictions: DataFrame) -> DataFrame:
    """Return the row count and the mean absolute errors of ``predicted`` and ``baseline``."""
    return predictions.agg(
        F.count("*").alias("row_count"),
        F.avg(F.abs(F.col("predicted") - F.col("observed"))).alias("model_error"),
        F.avg(F.abs(F.col("baseline") - F.col("observed"))).alias("baseline_error"),
    )
