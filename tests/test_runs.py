"""Whole-day runs on the small test tables: daily run, recovery and date-scoped marts."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll import tasks
from tillroll.functions.columns import timestamp_literal
from tillroll.plans import marts, refresh

T = dt.datetime(2026, 6, 15, 12, 30)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_run_loads_new_files_once(spark, tables_small):
    lake = tasks.open_lake(spark, tables_small)
    refresh.daily_run(lake, T)
    loaded = {
        f: sorted(r[0] for r in lake.bronze(f).where(F.col("_loaded_at") == timestamp_literal(T))
                  .select("_source_file").distinct().collect())
        for f in ("transactions", "inventory", "product", "store")
    }
    assert len(loaded["transactions"]) == 5 and "2026-05-11/Transactions/Transactions_20260511.csv" in loaded["transactions"]
    assert len(loaded["inventory"]) == 4 and not any("2026-06-09" in p for p in loaded["inventory"])
    assert loaded["product"] == ["2026-06-15/Product/Product_20260615.csv"] and loaded["store"] == []
    assert lake.read_table("gold", "daily_sales_summary").agg(F.max("transaction_date")).first()[0] == dt.date(2026, 6, 14)
    sizes = {f: lake.bronze(f).count() for f in ("transactions", "inventory")}
    refresh.daily_run(lake, T)
    assert {f: lake.bronze(f).count() for f in ("transactions", "inventory")} == sizes
    assert lake.run_log().where(F.col("run_timestamp") == timestamp_literal(T)).count() == 2


def test_recovery_skips_fallback_after_primary_success(spark, tables_small):
    lake = tasks.open_lake(spark, tables_small)
    refresh.daily_run(lake, T)
    out = refresh.recovery_run(lake, dt.datetime(2026, 6, 15, 16, 0)).first()
    assert (out.fallback_ran, out.rebuilt, out.alert, out.subject) == (False, False, False, None)


def test_recovery_after_missing_primary_runs_fallback_and_rebuild(spark, tables_small):
    lake = tasks.open_lake(spark, tables_small)
    out = refresh.recovery_run(lake, dt.datetime(2026, 6, 15, 16, 0)).first()
    assert out.fallback_ran and out.rebuilt and not out.alert
    assert lake.run_log().orderBy(F.desc("run_id")).first().run_type == "FALLBACK"
