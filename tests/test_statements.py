"""Jobs against DuckDB statements of what they return, over the mid-size test tables."""

import os

import pytest

from compare import assert_same
from tillroll import sql, tasks


@pytest.mark.parametrize("name", ["clean_transactions", "clean_inventory", "clean_product", "clean_store"])
def test_clean_matches_statement(spark, tables_mid, name):
    df = getattr(tasks, name)(spark, tables_mid)
    assert_same(df, sql.statement(name), tables_mid, [c for c in df.columns if c != "_staged_at"])


@pytest.mark.parametrize("name", ["daily_sales_summary", "quality_summary", "transaction_corrections", "run_decisions"])
def test_odd_tables(spark, tables_odd, name):
    assert os.path.isdir(tables_odd)
    assert_same(getattr(tasks, name)(spark, tables_odd), sql.statement(name), tables_odd)
