"""Validate foreign key constraints, which Parquet does not enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.counts import sum_or_zero
from trayline.operators.joins import union_all
from trayline.sources.tables import create_literal_df

# Entries are (table, column, target). A target is a table in PRIMARY_KEYS or a code list kind.
FOREIGN_KEYS = (
    ("schools", "region_id", "region"),
    ("bulk_sales", "school_id", "schools"),
    ("bulk_sales", "meal_type_id", "meal_type"),
    ("bulk_sales", "menu_item_id", "menu_item"),
    ("bulk_summary_sales", "bulk_sale_id", "bulk_sales"),
    ("bulk_summary_sales", "price_type_id", "price_type"),
    ("person_sales", "buyer_school_id", "schools"),
    ("person_sales", "buyer_grade_id", "grade"),
    ("person_sales_detail", "person_sale_id", "person_sales"),
    ("person_sales_detail", "meal_type_id", "meal_type"),
    ("person_sales_detail", "menu_item_id", "menu_item"),
    ("person_sales_detail", "price_type_id", "price_type"),
    ("role_assignments", "role_id", "role"),
    ("role_assignments", "user_id", "app_users"),
)
PRIMARY_KEYS = {
    "schools": "school_id",
    "bulk_sales": "bulk_sale_id",
    "person_sales": "person_sale_id",
    "app_users": "user_id",
}
CHECKED_TABLES = sorted(
    {"code_lists", *PRIMARY_KEYS, *(table for table, _, _ in FOREIGN_KEYS)}
)


def count_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, nulls, orphan rows and distinct orphan ids for each foreign key.

    Referencing and referenced ids are unioned and aggregated together, which avoids a join.
    Partial aggregation reduces a hot key shared by millions of rows to one row per task.
    """
    spark = tables["code_lists"].sparkSession
    tagged_ids = (
        _tag_ids_by_foreign_key(name, tables[name]) for name in CHECKED_TABLES
    )
    id_stats = (
        union_all(tagged_ids)
        .groupBy("key_no", "id")
        .agg(
            F.count_if(~F.col("is_target")).alias("uses"),
            F.bool_or("is_target").alias("exists"),
        )
    )
    is_orphan = F.col("id").isNotNull() & ~F.col("exists")
    counts = id_stats.groupBy("key_no").agg(
        F.sum("uses").alias("row_count"),
        sum_or_zero("uses", where=F.col("id").isNull()).alias("null_count"),
        sum_or_zero("uses", where=is_orphan).alias("orphan_count"),
        F.count_if(is_orphan).alias("orphan_ids"),
    )
    check_rows = [
        (key_index, table, column)
        for key_index, (table, column, _) in enumerate(FOREIGN_KEYS)
    ]
    checks = create_literal_df(
        spark, check_rows, "key_no int, table_name string, column_name string"
    )
    return checks.join(counts, "key_no", "left").drop("key_no").fillna(0)


def _tag_ids_by_foreign_key(table_name: str, df: DataFrame) -> DataFrame:
    """Tag each referencing or referenced id in a table with its ``FOREIGN_KEYS`` index."""

    def build_tag(key_no: Column, column: str, is_target: bool) -> Column:
        return F.struct(
            key_no.alias("key_no"),
            F.col(column).alias("id"),
            F.lit(is_target).alias("is_target"),
        )

    tags = []
    for key_index, (table, column, target) in enumerate(FOREIGN_KEYS):
        if table_name == table:
            tags.append(build_tag(F.lit(key_index), column, is_target=False))
        elif table_name == target:
            tags.append(
                build_tag(F.lit(key_index), PRIMARY_KEYS[target], is_target=True)
            )
        elif table_name == "code_lists" and target not in PRIMARY_KEYS:
            tags.append(
                build_tag(
                    F.when(F.col("kind") == target, key_index),
                    "code_id",
                    is_target=True,
                )
            )
    return df.select(F.inline(F.array(*tags)))
