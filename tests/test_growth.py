"""Scalability tests: large tables avoid broadcasts, minimise shuffles and get enough partitions."""

import io
import re
from contextlib import redirect_stdout
from math import ceil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_rows import read_rows
from tests.sample_files import write_sample_files
from trayline.operators import joins
from trayline.operators.salting import key_hash
from trayline.plans.claims.cleaning import SCHOOL_MEAL_KEYS
from trayline.plans.defaults import RUN_DATE
from trayline.plans.models.queries import meal_demand_forecast
from trayline.plans.names import queries as names
from trayline.plans.notices.jobs import run_compliance_audit
from trayline.plans.programme import ProgrammeTables
from trayline.plans.sales import extract
from trayline.plans.sales import queries as sales
from trayline.plans.sales.tables import SalesTables
from trayline.plans.statements import SqlStatementRegistry
from trayline.sources.store import Snapshot
from trayline.sources.tables import create_literal_df
from trayline.streaming.claims import RUNNING_TOTALS_LOG, start_running_alerts
from trayline.streaming.runner import read_parquet_stream

SALES_TOTAL_REPORTS = [
    "meal_count_rollup",
    "claim_sales_reconciliation",
    "daily_meal_counts",
]
SALE_LINE_REPORTS = ["bulk_summary_sales", "person_sales_detail"]


@pytest.fixture
def plans_of(spark, configure, monkeypatch):
    """Run a query with Spark's default broadcast threshold and return all its physical plans."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        captured_dfs.append(writer._df)
        original_parquet(writer, path)

    def capture_plans(query, *args):
        monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
        captured_dfs.append(query(spark, *args))
        with redirect_stdout(io.StringIO()) as plans:
            for df in captured_dfs:
                df.explain()
        return plans.getvalue()

    return capture_plans


@pytest.fixture
def no_small_lookups(monkeypatch):
    """Set the broadcast row limit to zero so every size-checked table is too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


def extract_broadcast_keys(plans):
    join_lines = re.findall(r"BroadcastHashJoin .*", plans)
    return set(re.findall(r"(\w+)#", " ".join(join_lines)))


def extract_shuffle_partitioning(plans, key):
    pattern = rf"Exchange \w+partitioning\({key}#.*, (\d+)\), (\w+)"
    return {
        (int(num_partitions), origin)
        for num_partitions, origin in re.findall(pattern, plans)
    }


def expected_shuffle_partitioning(spark, data_dir, *tables):
    num_partitions = ceil(
        sum(len(read_rows(data_dir, table)) for table in tables) / joins.ROWS_PER_TASK
    )
    return {
        (
            max(num_partitions, spark.sparkContext.defaultParallelism),
            "REPARTITION_BY_NUM",
        )
    }


def test_clustered_audit_does_not_broadcast_chunks_or_mapping(
    plans_of, odd_dir, no_small_lookups
):
    keys = extract_broadcast_keys(plans_of(names.over_claims_clustered_names, odd_dir))
    assert not keys & {"chunk", "target", "school_name"}


def test_clusters_do_not_broadcast_chunks_or_spellings(
    plans_of, odd_dir, no_small_lookups
):
    keys = extract_broadcast_keys(plans_of(names.school_name_clusters, odd_dir))
    assert not keys & {"chunk", "target", "spelling", "cluster", "node", "other"}


def test_suggestions_do_not_broadcast_chunks_or_names(
    plans_of, odd_dir, no_small_lookups
):
    keys = extract_broadcast_keys(plans_of(names.school_name_suggestions, odd_dir))
    assert not keys & {"chunk", "target", "spelling", "school_name"}


def test_dashboard_scans_sales_once_and_shuffles_facts_once(plans_of, odd_dir):
    plans = plans_of(sales.meal_insights_dataset, odd_dir)
    assert len(re.findall(r"FileScan parquet \[\S*sale_count#", plans)) == 1
    assert not re.search(r"Exchange hashpartitioning\((campus|month_start)#", plans)


def test_dashboard_matches_sql_with_salting_and_no_broadcast(
    spark, odd_dir, no_small_lookups, salt_everything, monkeypatch
):
    monkeypatch.setattr(extract, "MAX_BROADCAST_PLACE_IDS", 0)
    facts_df = sales.meal_insights_dataset(spark, odd_dir)
    assert_matches_sql(
        facts_df, odd_dir, SqlStatementRegistry()["meal_insights_dataset"]
    )


def test_running_totals_use_hash_lookup_and_write_without_extra_shuffle(
    spark, plans_of, odd_dir, tmp_path, output
):
    tables = ProgrammeTables(spark, odd_dir)
    input_dir = tmp_path / "inbox"
    claims_df = tables.table("meal_claims")
    is_first_batch = F.col("seq") <= claims_df.agg(F.median("seq")).first()[0]
    for batch_id, batch_filter in enumerate((is_first_batch, ~is_first_batch)):
        claims_df.filter(batch_filter).coalesce(1).write.parquet(
            f"{input_dir}/{batch_id}"
        )

    def run_alerts(spark):
        stream_df = read_parquet_stream(
            spark, input_dir, "meal_claims", max_files_per_batch=1
        )
        start_running_alerts(stream_df, tables.school_days, output).awaitTermination()
        return Snapshot(spark, output).read("alerts")

    # One shuffle per batch to aggregate claims, plus one in the second to merge the stored totals.
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(.*meal_type#", plans_of(run_alerts))
        )
        == 3
    )
    totals_df = RUNNING_TOTALS_LOG.read(Snapshot(spark, output)).select(
        *SCHOOL_MEAL_KEYS, "lines", "meals"
    )
    expected_df = tables.audited_claims.groupBy(*SCHOOL_MEAL_KEYS).agg(
        F.count("*"), F.sum("total_meal_count")
    )
    assert_same_rows(totals_df.collect(), expected_df.collect())


def test_incremental_extract_does_not_shuffle_sales_by_school(
    plans_of, odd_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = plans_of(sales.incremental_extract_refresh, odd_dir)
    assert (
        "hashpartitioning(sale_id" in plans
        and "hashpartitioning(school_id" not in plans
    )


def test_extract_matches_sql_with_salting_and_no_broadcast(
    spark, odd_dir, no_small_lookups, salt_everything, monkeypatch
):
    monkeypatch.setattr(extract, "MAX_BROADCAST_PLACE_IDS", 0)
    extract_df = extract.build_meal_extract(SalesTables.read(spark, odd_dir))
    assert_matches_sql(extract_df, odd_dir, SqlStatementRegistry()["whole_extract"])


@pytest.mark.parametrize("name", SALES_TOTAL_REPORTS)
def test_sale_line_join_sizes_partitions_by_row_count(
    spark, odd_dir, plans_of, monkeypatch, name
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 40)
    query = getattr(sales, name)
    sale_shuffle_pattern = r"hashpartitioning\(sale_id#\w+, (?:_salt#\w+, )?(\d+)\)"
    planned_partitions = re.findall(sale_shuffle_pattern, plans_of(query, odd_dir))
    required_partitions = [
        ceil(sum(len(read_rows(odd_dir, table)) for table in pair) / 40)
        for pair in (
            ("bulk_sales", "bulk_summary_sales"),
            ("person_sales", "person_sales_detail"),
        )
    ]
    parallelism = spark.sparkContext.defaultParallelism
    assert set(map(int, planned_partitions)) == {
        max(n, parallelism) for n in required_partitions
    }
    assert_matches_sql(query(spark, odd_dir), odd_dir, SqlStatementRegistry()[name])


@pytest.mark.parametrize("many_schools", [False, True])
def test_reconciliation_sizes_partitions_by_row_count(
    spark, odd_dir, plans_of, monkeypatch, many_schools
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 40)
    if many_schools:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(extract, "MAX_BROADCAST_PLACE_IDS", 0)
    plans = plans_of(sales.claim_sales_reconciliation, odd_dir)
    line_partitioning = expected_shuffle_partitioning(
        spark, odd_dir, *SALE_LINE_REPORTS
    )
    combined_partitioning = expected_shuffle_partitioning(
        spark, odd_dir, "meal_claims", *SALE_LINE_REPORTS
    )
    assert extract_shuffle_partitioning(plans, "school_id") == (
        line_partitioning if many_schools else set()
    )
    assert extract_shuffle_partitioning(plans, "place_id") == line_partitioning
    assert extract_shuffle_partitioning(plans, "school_name") == combined_partitioning
    findings_df = sales.claim_sales_reconciliation(spark, odd_dir)
    assert_matches_sql(
        findings_df, odd_dir, SqlStatementRegistry()["claim_sales_reconciliation"]
    )


@pytest.mark.parametrize(
    "name",
    ["claim_sales_reconciliation", "meal_insights_dataset", "issue_menu_item_sales"],
)
def test_salted_aggregation_matches_sql(
    spark, odd_dir, salt_everything, monkeypatch, name
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    tables = SalesTables.read(spark, odd_dir)
    assert tables.line_tasks and tables.hot_serving_days
    assert_matches_sql(
        getattr(sales, name)(spark, odd_dir), odd_dir, SqlStatementRegistry()[name]
    )


def test_daily_counts_size_aggregation_and_write_partitions_by_row_count(
    spark, odd_dir, plans_of, monkeypatch, output
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 40)
    plans = plans_of(sales.daily_meal_counts, odd_dir)
    line_partitioning = expected_shuffle_partitioning(
        spark, odd_dir, *SALE_LINE_REPORTS
    )
    assert extract_shuffle_partitioning(plans, "place_id") == line_partitioning
    assert extract_shuffle_partitioning(plans, "sale_date") == line_partitioning
    counts_df = sales.daily_meal_counts(spark, odd_dir, output=output)
    assert_matches_sql(counts_df, odd_dir, SqlStatementRegistry()["daily_meal_counts"])

    # Output files are split only at task or date partition boundaries.
    ((num_tasks, _),) = line_partitioning
    date_partitions = Snapshot(spark, output).partitions("daily_meal_counts")
    files = list(Path(output).glob("daily_meal_counts/*/sale_date=*/*.parquet"))
    assert 1 < len(date_partitions) <= len(files) < num_tasks + len(date_partitions)


def test_forecast_joins_series_once_to_fit_and_once_to_predict(plans_of, odd_dir):
    plans = plans_of(meal_demand_forecast, odd_dir)
    # The third join is for the baseline.
    assert len(re.findall(r"Join \[_key_hash#\w+, campus#", plans)) == 3


def test_audit_totals_do_not_rescan_inputs(plans_of, tmp_path, output):
    def compute_totals(spark):
        files = write_sample_files(tmp_path / "input")
        return run_compliance_audit(spark, files, output, RUN_DATE).read("totals")

    plans = plans_of(compute_totals).split("== Physical Plan ==")
    (plan,) = [plan for plan in plans if "schools_with_issues" in plan]
    (scan,) = re.findall(r"FileScan parquet \[.*?\]", plan)
    assert "issue_count" in scan


def test_school_merge_pushes_down_feed_filter(plans_of, odd_dir):
    plans = plans_of(lambda spark: ProgrammeTables(spark, odd_dir).attendance)
    assert plans.count("EqualTo(feed,3)") == 1


def test_claims_attendance_join_does_not_shuffle_unused_columns(
    plans_of, odd_dir, configure
):
    def build_issues(spark):
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        return ProgrammeTables(spark, odd_dir).issues

    plans = plans_of(build_issues)
    assert set(re.findall(r"partial_min_by\((\w+)#", plans)) == {
        "membership",
        "absences",
    }
    # Both join sides still read directly from a shuffle, so that a skewed day can be split.
    assert (
        plans.count("Exchange hashpartitioning(xxhash64(") == 2
        and "_key_hash" not in plans
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("salted", [False, True])
def test_lookup_join_returns_same_rows_with_and_without_carry_hash(
    spark, configure, how, salted
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_rows = [
        ("a", 1, 1),
        ("a", 1, 1),
        ("a", None, 2),
        (None, 1, 3),
        ("", 2, 4),
        ("b", 9, 5),
    ]
    lookup_rows = [
        ("a", 1, 10),
        ("a", None, 20),
        (None, 1, 30),
        ("", 2, None),
        ("", 2, 40),
    ]
    left_df = create_literal_df(spark, left_rows, "name string, day int, seq int")
    lookup_df = create_literal_df(
        spark, lookup_rows, "name string, day bigint, figure int"
    )
    join_keys = ["name", "day"]
    hot_hashes = (
        [left_df.filter("seq = 1").select(key_hash(left_df, join_keys)).first()[0]]
        if salted
        else []
    )
    for right_df, expected_matches in ((lookup_df, 4), (lookup_df.limit(0), 0)):
        with_carry_hash = joins.lookup_join(
            left_df, right_df, join_keys, how, hot_hashes
        ).collect()
        without_carry_hash = joins.lookup_join(
            left_df, right_df, join_keys, how, hot_hashes, carry_hash=False
        ).collect()
        assert_same_rows(without_carry_hash, with_carry_hash)
        assert how == "left" or len(without_carry_hash) == expected_matches
