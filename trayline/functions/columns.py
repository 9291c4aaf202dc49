"""Helpers for coercing and combining column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def holds(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so it can be safely negated or stored as a flag."""
    return F.coalesce(condition, F.lit(False))


def with_pushdown_barrier(expr: Column) -> Column:
    """Prevent predicate pushdown from copying an expensive ``expr`` into downstream filters.

    Returns a single-row generator, so use it directly in a ``select`` or ``withColumn``.
    """
    return F.explode_outer(F.array(expr))


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first rule whose condition is true, or ``default`` if none is."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
