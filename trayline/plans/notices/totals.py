"""Control totals for reconciling an audit run and verifying that no rows were lost."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trayline.functions.counts import sum_or_zero
from trayline.operators.joins import union_all
from trayline.plans.notices.composing import has_addressee
from trayline.session import materialize
from trayline.sources.tables import create_literal_df


class ObservedCounts:
    """Control totals collected during materialization to avoid an extra table scan."""

    def __init__(self, feed_numbers: Collection[int]):
        self._metrics = _metrics(feed_numbers)
        self.by_table: dict[str, dict[str, int]] = {}

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and record its metrics as ``name`` for ``compute_control_totals``."""
        if not self._metrics[name]:
            return materialize(df)
        # Metrics are collected in the write tasks, where Spark counts only one attempt per task.
        observation = Observation()
        materialized = materialize(
            df.observe(observation, *_alias_metrics(self._metrics[name]))
        )
        self.by_table[name] = observation.get
        return materialized


def compute_control_totals(
    *,
    claims: DataFrame,
    contacts: DataFrame,
    feeds: DataFrame,
    feed_numbers: Collection[int],
    attendance: DataFrame,
    headings: DataFrame,
    counts: ObservedCounts | None = None,
) -> DataFrame:
    """Return a non-null ``row_count`` per ``metric``, from the inputs through to the notices.

    Tables materialized through ``counts`` reuse their observed metrics and are not rescanned.
    """
    tables = dict(
        claims=claims,
        contacts=contacts,
        feeds=feeds,
        attendance=attendance,
        headings=headings,
    )
    observed_by_table = counts.by_table if counts else {}
    observed_totals = [
        total for name in tables for total in observed_by_table.get(name, {}).items()
    ]
    computed_totals = [
        _aggregate_metrics(tables[name], metrics)
        for name, metrics in _metrics(feed_numbers).items()
        if metrics and name not in observed_by_table
    ]
    schema = "metric string, row_count bigint"
    return union_all(
        [
            create_literal_df(headings.sparkSession, observed_totals, schema),
            *computed_totals,
        ]
    )


def _metrics(feed_numbers: Collection[int]) -> dict[str, dict[str, Column]]:
    row_count = F.count("*")
    feed_metrics = {
        f"feed_{feed}_loaded": F.count_if(F.col("feed") == feed)
        for feed in feed_numbers
    }
    notice_metrics = {
        "issues": sum_or_zero("issue_count"),
        "schools_with_issues": row_count,
        "notices": F.count_if(has_addressee()),
        "schools_without_contact": F.count_if(~has_addressee()),
    }
    return {
        "claims": {"sales_loaded": row_count},
        "contacts": {"contacts_loaded": row_count},
        "feeds": feed_metrics,
        "attendance": {"attendance_consolidated": row_count},
        "headings": notice_metrics,
    }


def _aggregate_metrics(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    return df.agg(*_alias_metrics(metrics)).unpivot(
        [], list(metrics), "metric", "row_count"
    )


def _alias_metrics(metrics: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in metrics.items()]
