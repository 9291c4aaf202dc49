"""Point-of-sale tables and the filters that select sales for a report.

Meals have two entry methods. A *bulk* sale records an entire meal service, with a count per price
type. A *person* sale records a single till transaction (one tray), with a line per item.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from datetime import date
from functools import cached_property, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.dates import LoadWindow
from trayline.operators.joins import (
    filter_to_key_range,
    estimate_join_partitions,
    union_all,
)
from trayline.operators.salting import find_hot_keys, salted_join
from trayline.session import run_in_parallel
from trayline.sources.tables import get_code_lookup, read_table

# Error message for a missing start or end date. Callers match on this exact text.
MISSING_DATE_MESSAGE = "Both StartDate and EndDate are required"

SERVING_DAY_KEYS = ("school_id", "sale_date")

_BULK_HEADER_COLUMNS = ("bulk_sale_id", "school_id", "transaction_date")
_TILL_HEADER_COLUMNS = ("person_sale_id", "buyer_school_id", "sale_date")


class MissingDateError(ValueError):
    """Raised when a report request is missing its start or end date."""


@dataclass(frozen=True)
class Period:
    """An inclusive range of serving dates. The range is empty if ``start`` is after ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start is None or self.end is None:
            raise MissingDateError(MISSING_DATE_MESSAGE)

    def covers(self, date_col: str) -> Column:
        """Return a predicate testing whether ``date_col``, cast to a date, is within the period."""
        return F.col(date_col).cast("date").between(self.start, self.end)


def matches_region(region: str | None) -> Column:
    """Return a case-insensitive predicate on the ``region`` column. ``None`` matches all rows."""
    return (
        F.lit(True) if region is None else F.lower("region") == F.lower(F.lit(region))
    )


@dataclass(frozen=True)
class SalesTables:
    """Sale headers, sale lines and their lookup tables."""

    bulk_sales: DataFrame
    bulk_summary_sales: DataFrame
    person_sales: DataFrame
    person_sales_detail: DataFrame
    schools: DataFrame
    code_lists: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "SalesTables":
        """Read the tables from ``data_dir`` in parallel."""
        readers = (
            partial(read_table, spark, data_dir, field.name) for field in fields(cls)
        )
        return cls(*run_in_parallel(spark, *readers))

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self.schools.sparkSession

    @cached_property
    def hot_bulk_sales(self) -> list[int]:
        """Key hashes of bulk sales with enough lines to require salted joins."""
        return find_hot_keys(self.bulk_summary_sales, ["bulk_sale_id"])

    @cached_property
    def hot_person_sales(self) -> list[int]:
        """Key hashes of person sales with enough lines to require salted joins."""
        return find_hot_keys(self.person_sales_detail, ["person_sale_id"])

    @cached_property
    def hot_bulk_schools(self) -> list[int]:
        """Key hashes of schools with enough bulk sales to require salted joins."""
        return find_hot_keys(self.bulk_sales, ["school_id"])

    @cached_property
    def hot_till_schools(self) -> list[int]:
        """Key hashes of schools with enough person sales to require salted joins."""
        return find_hot_keys(self.person_sales, ["buyer_school_id"])

    @cached_property
    def hot_line_schools(self) -> list[int]:
        """Key hashes of schools to salt in line-level joins, due to many sales or a hot sale."""
        hot_keys = {*self.hot_bulk_schools, *self.hot_till_schools}
        for sales_df, sale_id_col, school_id_col, hot_sale_keys in (
            (self.bulk_sales, "bulk_sale_id", "school_id", self.hot_bulk_sales),
            (
                self.person_sales,
                "person_sale_id",
                "buyer_school_id",
                self.hot_person_sales,
            ),
        ):
            if hot_sale_keys:
                hot_sales_df = sales_df.filter(
                    F.xxhash64(sale_id_col).isin(hot_sale_keys)
                )
                hot_keys.update(
                    hot_sales_df.agg(F.collect_set(F.xxhash64(school_id_col))).first()[
                        0
                    ]
                )
        return sorted(hot_keys)

    @cached_property
    def hot_serving_days(self) -> list[int]:
        """``SERVING_DAY_KEYS`` hashes to salt in line aggregations: many sales or a hot sale."""
        hot_keys, header_dfs = set(), []
        for sales_df, columns, hot_sale_keys in (
            (self.bulk_sales, _BULK_HEADER_COLUMNS, self.hot_bulk_sales),
            (self.person_sales, _TILL_HEADER_COLUMNS, self.hot_person_sales),
        ):
            headers_df = sales_df.select(*columns).toDF("sale_id", *SERVING_DAY_KEYS)
            headers_df = headers_df.withColumn(
                "sale_date", F.col("sale_date").cast("date")
            )
            header_dfs.append(headers_df.dropna())
            if hot_sale_keys:
                hot_sales_df = headers_df.filter(
                    F.xxhash64("sale_id").isin(hot_sale_keys)
                )
                hot_keys.update(
                    hot_sales_df.agg(
                        F.collect_set(F.xxhash64(*SERVING_DAY_KEYS))
                    ).first()[0]
                )
        return sorted(
            hot_keys.union(find_hot_keys(union_all(header_dfs), SERVING_DAY_KEYS))
        )

    @cached_property
    def school_count(self) -> int:
        """Row count of the schools table, used to decide whether to broadcast it."""
        return self.schools.count()

    @cached_property
    def bulk_tasks(self) -> int | None:
        """Estimated partition count for joining bulk sales to their lines."""
        return estimate_join_partitions(self.bulk_sales, self.bulk_summary_sales)

    @cached_property
    def person_tasks(self) -> int | None:
        """Estimated partition count for joining person sales to their lines."""
        return estimate_join_partitions(self.person_sales, self.person_sales_detail)

    @cached_property
    def line_tasks(self) -> int | None:
        """Estimated partition count for the combined bulk and person lines and their aggregates."""
        return estimate_join_partitions(
            self.bulk_summary_sales, self.person_sales_detail
        )

    def served_in(self, periods: Sequence[Period]) -> "SalesTables":
        """Filter to sales whose serving date falls within any of ``periods``."""

        def in_any_period(date_col: str) -> Column:
            return reduce(
                or_, (period.covers(date_col) for period in periods), F.lit(False)
            )

        return self._with_headers(
            self.bulk_sales.filter(in_any_period("transaction_date")),
            self.person_sales.filter(in_any_period("sale_date")),
        )

    def posted_in(self, window: LoadWindow) -> "SalesTables":
        """Filter to sales posted during ``window``, regardless of serving date."""
        in_window = window.covers("posted_at")
        return self._with_headers(
            self.bulk_sales.filter(in_window), self.person_sales.filter(in_window)
        )

    def in_region(self, region: str | None) -> "SalesTables":
        """Filter to schools in ``region`` and their sales. ``None`` applies no filter."""
        if region is None:
            return self
        regions_df = get_code_lookup(self.code_lists, "region").filter(
            matches_region(region)
        )
        schools_df = self.schools.join(regions_df, "region_id", "left_semi")
        filtered_tables = self._among(
            schools_df.select("school_id"), ["school_id"], ["buyer_school_id"]
        )
        return replace(filtered_tables, schools=schools_df)

    def on_campus_days(self, campus_days_df: DataFrame) -> "SalesTables":
        """Filter to sales matching the given ``campus`` and ``sale_date`` pairs."""
        keys_df = campus_days_df.join(self.schools, "campus").select(
            "school_id", "sale_date"
        )
        bulk_keys = ["school_id", "transaction_date"]
        till_keys = ["buyer_school_id", "sale_date"]
        return self._among(keys_df, bulk_keys, till_keys)

    def _among(
        self, keys_df: DataFrame, *join_key_sets: Sequence[str]
    ) -> "SalesTables":
        """Semi-join the bulk and person sales to ``keys_df``, matching key columns by position."""

        def semi_join(sales_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
            hot_keys = find_hot_keys(sales_df, join_keys)
            return salted_join(
                sales_df, keys_df.toDF(*join_keys), join_keys, hot_keys, "left_semi"
            )

        join_inputs = zip((self.bulk_sales, self.person_sales), join_key_sets)
        bulk_df, person_df = run_in_parallel(
            self.spark, *(partial(semi_join, *args) for args in join_inputs)
        )
        return replace(self, bulk_sales=bulk_df, person_sales=person_df)

    def _with_headers(self, bulk_df: DataFrame, person_df: DataFrame) -> "SalesTables":
        # Lines have no date column, but sale IDs are clustered by date, so prune by ID range.
        bulk_lines_df, person_lines_df = run_in_parallel(
            self.spark,
            lambda: filter_to_key_range(
                self.bulk_summary_sales, bulk_df, "bulk_sale_id"
            ),
            lambda: filter_to_key_range(
                self.person_sales_detail, person_df, "person_sale_id"
            ),
        )
        return SalesTables(
            bulk_df,
            bulk_lines_df,
            person_df,
            person_lines_df,
            self.schools,
            self.code_lists,
        )
