"""Arithmetic on student and meal counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trayline.functions.columns import ColumnOrName, as_column


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinities with null, as Spark sorts them above or below every count."""
    number = as_column(number).cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def whole_absences(absences: ColumnOrName) -> Column:
    """Round absences half-to-even to a ``bigint``. Non-finite or overflowing values become null."""
    return F.rint(finite_or_null(absences)).try_cast("bigint")


def students_present(membership: ColumnOrName, absences: ColumnOrName) -> Column:
    """Return membership minus rounded absences. May be negative; null if either input is null."""
    return F.try_subtract(membership, whole_absences(absences))


def sum_or_zero(count: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``count`` over the rows matching ``where``, returning 0 if there are none."""
    count = as_column(count)
    return F.coalesce(F.sum(count if where is None else F.when(where, count)), F.lit(0))


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is not positive."""
    denominator = as_column(denominator)
    return as_column(numerator) / F.when(denominator > 0, denominator)
