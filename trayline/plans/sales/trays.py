"""Market basket and item reach analysis of till sales, including non-reimbursable items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.functions.dates import month_start
from trayline.operators.baskets import frequent_pairs
from trayline.operators.salting import find_hot_keys, salted_join


def find_frequent_item_pairs(
    person_sales_detail: DataFrame, min_trays: int = 5
) -> DataFrame:
    """Return item pairs co-occurring in at least ``min_trays`` sales, with confidence and lift."""
    pairs_df = frequent_pairs(_get_distinct_sale_items(person_sales_detail), min_trays)
    return pairs_df.withColumnRenamed("basket_count", "tray_count")


def estimate_item_reach(
    person_sales: DataFrame,
    person_sales_detail: DataFrame,
    relative_error: float = 0.02,
) -> DataFrame:
    """Estimate distinct sales and campuses per menu item, by month and overall (period ``all``).

    HyperLogLog++ sketches have a fixed size, so a popular item costs no more to shuffle than any
    other. Estimates are unaffected by duplicate lines or row order.
    """
    headers_df = person_sales.select(
        "person_sale_id", "buyer_school_id", month_start("sale_date").alias("month")
    ).dropna()
    lines_df = _get_distinct_sale_items(person_sales_detail)
    join_keys = ["person_sale_id"]
    reach_df = (
        salted_join(lines_df, headers_df, join_keys, find_hot_keys(lines_df, join_keys))
        .groupingSets(
            [["menu_item_id", "month"], ["menu_item_id"]], "menu_item_id", "month"
        )
        .agg(
            F.count("*").alias("line_count"),
            F.approx_count_distinct("person_sale_id", relative_error).alias(
                "sales_estimate"
            ),
            F.approx_count_distinct("buyer_school_id", relative_error).alias(
                "campuses_estimate"
            ),
        )
    )
    period_label = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return reach_df.withColumn("month", period_label).withColumnRenamed(
        "month", "period"
    )


def _get_distinct_sale_items(person_sales_detail: DataFrame) -> DataFrame:
    sold_lines_df = person_sales_detail.filter(F.col("sale_count") > 0)
    return sold_lines_df.select("person_sale_id", "menu_item_id").dropna()
