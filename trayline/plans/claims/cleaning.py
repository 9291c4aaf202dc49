"""Transform raw sales rows into cleaned claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.columns import with_pushdown_barrier
from trayline.functions.dates import parse_date
from trayline.functions.schools import school_name
from trayline.functions.text import null_if_empty

CLAIM_DAY_KEYS = ("school_name", "sale_date")
SCHOOL_MEAL_KEYS = (*CLAIM_DAY_KEYS, "meal_type")
CLAIM_COLUMNS = (
    "seq",
    "school_name",
    "region",
    "sale_date",
    "meal_type",
    "total_meal_count",
)


def clean_claims(sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one claim per batch or streaming sales row, with a school name and a parsed date.

    No rows are dropped or merged, and no values are trimmed. Empty strings and unparseable dates
    become null.
    """
    return sales.select(
        *_claim_source_columns(),
        with_pushdown_barrier(parse_date("sale_date")).alias("sale_date"),
        null_if_empty("meal_type").alias("meal_type"),
        "total_meal_count",
        *extra_columns,
    )


def claim_origins(sales: DataFrame) -> DataFrame:
    """Select each claim's ``seq``, ``school_name`` and ``region`` without parsing dates."""
    return sales.select(*_claim_source_columns())


def _claim_source_columns() -> list[Column]:
    return [
        F.col("seq"),
        school_name(null_if_empty("campus"), null_if_empty("site")).alias(
            "school_name"
        ),
        null_if_empty("region").alias("region"),
    ]
