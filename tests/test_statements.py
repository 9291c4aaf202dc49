"""Tests that each query with a reference SQL statement matches that statement's DuckDB result."""

import pytest

from tests.comparing import assert_matches_sql
from trayline import catalog
from trayline.plans.statements import SqlStatementRegistry

QUERIES = catalog.reports() | catalog.steps()
STATEMENTS = SqlStatementRegistry()

# Reports that return a fixed set of rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "audit_run_summary": 12,
    "meal_count_rollup": 1,
    "orphan_references": 14,
    "sales_extract_calls": 4,
}


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", catalog.reports())
def test_report_handles_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
