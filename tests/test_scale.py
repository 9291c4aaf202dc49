"""Query plan and scalability tests: pruning, predicate pushdown and data skew handling."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_rows import read_rows
from trayline import catalog
from trayline.operators import salting
from trayline.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_children,
)
from trayline.operators.ordered import (
    GROUP_ROWS_SETTING,
    with_global_row_number,
    with_group_row_number,
)
from trayline.operators.salting import find_hot_keys, salted_join
from trayline.plans.claims.queries import claim_review_sample, over_claims
from trayline.plans.defaults import REPORT_END, REPORT_START
from trayline.plans.notices.queries import school_contact_routing
from trayline.plans.programme import ProgrammeTables
from trayline.plans.sales.exclusions import count_by_reason
from trayline.plans.sales.extract import build_meal_extract, person_rows
from trayline.plans.sales.queries import claim_sales_reconciliation
from trayline.plans.sales.reports import compute_daily_counts
from trayline.plans.sales.tables import Period, SalesTables
from trayline.plans.statements import SqlStatementRegistry
from trayline.session import tune_session
from trayline.sources.schemas import TABLES
from trayline.sources.tables import read_table
from trayline.streaming.claims import start_audit
from trayline.streaming.runner import read_parquet_stream

# Thresholds scaled down to the test data, with automatic broadcast joins disabled.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SALTED_REPORTS = [
    "claim_audit_status",
    "claim_outliers",
    "classify_access_requests",
    "extract_exclusions",
    "meal_count_rollup",
    "over_claims",
    "over_claims_carried_attendance",
    "over_claims_mapped_names",
    "sales_extract",
]


def get_final_plan(df, capsys):
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan")[0]


def write_inflated_tables(spark, data_dir, output_dir, **row_templates):
    """Mirror the tables, adding 60,000 rows across several files to each named table.

    Template values may be column expressions over ``id``, which counts up from 1,000.
    """
    for name in TABLES.keys() - row_templates.keys():
        (output_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    for name, template in row_templates.items():
        source_df = read_table(spark, data_dir, name)
        generated_df = spark.range(1_000, 61_000, numPartitions=16).select(
            *(
                F.lit(template.get(field.name)).cast(field.dataType)
                for field in source_df.schema
            )
        )
        source_df.union(generated_df).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def max_partition_fraction(df):
    # Hash all columns so the optimizer cannot prune the operators that produce them.
    by_partition = df.groupBy(F.spark_partition_id())
    sizes = [
        row[1]
        for row in by_partition.agg(
            F.count("*"), F.max(F.xxhash64(*df.columns))
        ).collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def only_salting(configure):
    """Disable automatic broadcast joins and AQE so only the library's salting handles skew."""
    configure(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"})
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.files.minPartitionNum": "32"}
    )


@pytest.fixture(params=["one sale", "one campus"])
def skewed_sales(request, spark, odd_dir, tmp_path, only_salting):
    """Sales tables in which one sale or one campus has nearly all bulk and person line items."""
    school = next(
        row for row in read_rows(odd_dir, "schools") if row["region_id"] == 101
    )
    row_id = F.col("id")
    sale_id = 1_000 if request.param == "one sale" else row_id
    school_id = F.when(row_id == sale_id, school["school_id"]).otherwise(row_id)
    codes = {
        "meal_type_id": 201,
        "menu_item_id": 1001,
        "price_type_id": 301,
        "buyer_grade_id": 401,
    }
    dates = {"transaction_date": REPORT_START, "sale_date": REPORT_START}
    data_dir = write_inflated_tables(
        spark,
        odd_dir,
        tmp_path,
        bulk_sales={"bulk_sale_id": row_id, "school_id": school_id, **dates, **codes},
        bulk_summary_sales={"bulk_sale_id": sale_id, "meal_count": 1, **codes},
        person_sales={
            "person_sale_id": row_id,
            "buyer_school_id": school_id,
            **dates,
            **codes,
        },
        person_sales_detail={"person_sale_id": sale_id, "sale_count": 1, **codes},
    )
    tables = SalesTables.read(spark, data_dir)
    return replace(tables, code_lists=F.broadcast(tables.code_lists))


@pytest.fixture
def hot_day_dir(spark, odd_dir, tmp_path):
    """A data directory in which one school day has nearly all claims, each an over-claim."""
    issue = over_claims(spark, odd_dir).filter("school_name = 'Oak Academy'").first()
    claim = {"campus": "Oak", "site": "Academy", "sale_date": str(issue.sale_date)}
    claim |= {"seq": F.col("id"), "total_meal_count": 999}
    return write_inflated_tables(spark, odd_dir, tmp_path, meal_claims=claim)


@pytest.fixture
def dealt_shares(spark, monkeypatch):
    """Record the max partition fraction of each large DataFrame repartitioned by meal type."""
    fractions = []
    dataframe_cls = type(spark.range(0))
    repartition = dataframe_cls.repartition

    def repartition_spy(df, num_partitions, *keys):
        repartitioned_df = repartition(df, num_partitions, *keys)
        if "meal_type" in keys and repartitioned_df.count() > 50_000:
            fractions.append(max_partition_fraction(repartitioned_df))
        return repartitioned_df

    monkeypatch.setattr("trayline.operators.joins.ROWS_PER_TASK", 4_000)
    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    return fractions


def test_daily_counts_split_hot_sales_and_days(skewed_sales, dealt_shares):
    assert (
        compute_daily_counts(skewed_sales).agg(F.max("total_meal_count")).first()[0]
        >= 60_000
    )
    assert len(dealt_shares) == 1 and dealt_shares[0] < 1 / 3


def test_detects_hot_day_with_many_distinct_sales(spark, odd_dir, tmp_path):
    sale = {
        "person_sale_id": F.col("id"),
        "buyer_school_id": 7,
        "sale_date": REPORT_START,
    }
    tables = SalesTables.read(
        spark, write_inflated_tables(spark, odd_dir, tmp_path, person_sales=sale)
    )
    day_hash = F.xxhash64(F.lit(7).cast("bigint"), F.lit(REPORT_START))
    assert spark.range(1).select(day_hash).first()[0] in tables.hot_serving_days


def test_reconciliation_splits_hot_school_meal(
    spark, odd_dir, tmp_path, only_salting, dealt_shares
):
    claim = {"campus": "Oak", "site": "Academy", "sale_date": str(REPORT_START)}
    claim |= {"seq": F.col("id"), "meal_type": "Lunch", "total_meal_count": 1}
    data_dir = write_inflated_tables(spark, odd_dir, tmp_path, meal_claims=claim)
    findings_df = claim_sales_reconciliation(spark, data_dir)
    assert len(dealt_shares) == 1 and dealt_shares[0] < 1 / 3
    assert_matches_sql(
        findings_df, data_dir, SqlStatementRegistry()["claim_sales_reconciliation"]
    )


def test_audit_splits_hot_school_day(spark, hot_day_dir, only_salting):
    assert max_partition_fraction(over_claims(spark, hot_day_dir)) < 1 / 3


def test_streaming_audit_splits_hot_school_day(
    spark, hot_day_dir, only_salting, output
):
    claims_stream = read_parquet_stream(
        spark, f"{hot_day_dir}/meal_claims.parquet", "meal_claims"
    )
    start_audit(
        claims_stream, ProgrammeTables(spark, hot_day_dir).school_days, output
    ).awaitTermination()
    sizes = [
        pq.read_metadata(file).num_rows
        for file in Path(output).glob("issues/*/*.parquet")
    ]
    assert sum(sizes) > 60_000 and max(sizes) < sum(sizes) / 3


def test_extract_and_reports_split_hot_sales_and_schools(skewed_sales, monkeypatch):
    extract_df = build_meal_extract(skewed_sales)
    assert extract_df.count() > 60_000 and max_partition_fraction(extract_df) < 1 / 3

    fractions = []

    def salted_join_spy(*args):
        joined_df = salted_join(*args)
        fractions.append(
            max_partition_fraction(joined_df) if joined_df.count() > 50_000 else 0
        )
        return joined_df

    for module in ("tables", "exclusions", "extract"):
        monkeypatch.setattr(
            f"trayline.plans.sales.{module}.salted_join", salted_join_spy
        )
    skewed_sales.in_region("NVAL")
    count_by_reason(skewed_sales)
    person_rows(skewed_sales)
    assert len(fractions) == 8 and 0 < max(fractions) < 1 / 3


def test_extract_splits_hot_keys_without_broadcasting_schools(
    skewed_sales, monkeypatch
):
    monkeypatch.setattr("trayline.operators.joins.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("trayline.plans.sales.extract.MAX_BROADCAST_PLACE_IDS", 0)
    assert max_partition_fraction(build_meal_extract(skewed_sales)) < 1 / 3


def test_finds_all_hot_keys_with_many_shuffle_partitions(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "150"})
    monkeypatch.setattr(salting, "ROWS_PER_SAMPLED_ROW", 3)
    df = spark.range(130_000).select((F.col("id") % 130).alias("key"))
    assert len(find_hot_keys(df, ["key"])) == 130


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_duplicates_and_matches_plain_join(
    spark, configure, how
):
    configure(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"})
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 3 != 0, F.col("id"))
    df = spark.range(90_000, numPartitions=16).select(key.alias("key"))
    lookup_df = spark.range(50_000).selectExpr("int(id) AS key", "id AS number")
    hot_keys = find_hot_keys(df, ["key"])
    salted_df = salted_join(df, lookup_df, ["key"], hot_keys, how)
    assert len(hot_keys) == 2 and max_partition_fraction(salted_df) < 0.4
    assert_same_rows(salted_df.collect(), df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("name", SALTED_REPORTS)
def test_reports_match_sql_with_salted_joins(spark, odd_dir, salt_everything, name):
    assert_matches_sql(
        catalog.reports()[name](spark, odd_dir), odd_dir, SqlStatementRegistry()[name]
    )


def test_join_children_uses_aqe_skew_join(spark, configure, capsys):
    configure(LARGE_SCALE_CONF)
    children_df = spark.range(50_000).select(F.least("id", F.lit(9)).alias("key"), "id")
    joined_df = join_children(
        spark.range(20).toDF("key").distinct(), children_df, "key"
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(joined_df, capsys)


def test_row_numbering_is_distributed_across_partitions(spark, configure):
    configure(
        LARGE_SCALE_CONF
        | {GROUP_ROWS_SETTING: "1000", "spark.sql.shuffle.partitions": "32"}
    )
    df = spark.range(50_000).withColumn("key", F.least("id", F.lit(9)))
    assert (
        max_partition_fraction(with_group_row_number(df, ["key"], "id", "number")) < 0.2
    )
    assert max_partition_fraction(with_global_row_number(df, "id", "number")) < 0.2


def test_audit_prunes_columns_and_parses_each_date_once(
    spark, small_dir, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(over_claims(spark, small_dir), capsys)
    schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert len(schemas) == 2 and not re.search(
        "received_at|attendance", " ".join(schemas)
    )
    assert plan.count("regexp_replace") == 2


def test_extract_pushes_down_date_and_id_range_filters(
    spark, small_dir, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    tables = SalesTables.read(spark, small_dir).served_in(
        [Period(REPORT_START, REPORT_END)]
    )
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: .*", get_final_plan(build_meal_extract(tables), capsys)
        )
    )
    for column in ("transaction_date", "sale_date", "bulk_sale_id", "person_sale_id"):
        assert f"GreaterThanOrEqual({column}," in pushed_filters


def test_routing_avoids_cartesian_product(spark, small_dir, configure, capsys):
    configure(LARGE_SCALE_CONF)
    plan = get_final_plan(school_contact_routing(spark, small_dir), capsys)
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)


def test_sample_is_limited_before_shuffle(spark, small_dir, capsys):
    plan = get_final_plan(claim_review_sample(spark, small_dir), capsys)
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("count", [MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS + 1])
def test_broadcast_if_small_respects_row_threshold(spark, configure, capsys, count):
    configure(LARGE_SCALE_CONF)
    joined_df = spark.range(5).join(broadcast_if_small(spark.range(count), count), "id")
    assert ("Broadcast" in get_final_plan(joined_df, capsys)) == (
        count <= MAX_BROADCAST_ROWS
    )


def test_tune_session_preserves_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tune_session(session)
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert (
        session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
