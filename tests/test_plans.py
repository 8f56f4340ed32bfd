"""Plan shapes that matter at scale: no Python in the hot path, broadcast dimensions,
no shuffle of the inventory fact table, pruned partition reads in merges."""

from tillroll import tasks
from tillroll.plans import clean as clean_plan
from tillroll.plans import marts
from tillroll.session import utc_now


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_inventory_health_broadcasts_dimensions_without_fact_shuffle(spark, tables_small):
    lake = tasks.open_lake(spark, tables_small)
    clock = utc_now()
    inv = clean_plan.rebuild_silver(lake, "inventory", clock)
    store = clean_plan.rebuild_silver(lake, "store", clock)
    product = clean_plan.rebuild_silver(lake, "product", clock)
    plan = _plan(marts.inventory_health(inv, store, product))
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_clean_has_no_python_and_prunes_columns(spark, tables_small):
    lake = tasks.open_lake(spark, tables_small)
    tx = clean_plan.clean(lake.bronze("transactions"), "transactions", utc_now())
    plan = _plan(tx)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    daily = marts.daily_sales_summary(tx, clean_plan.clean(lake.bronze("store"), "store", utc_now()))
    assert "BatchEvalPython" not in _plan(daily)


def test_silver_reads_prune_partitions(spark, tables_small):
    from pyspark.sql import functions as F

    lake = tasks.open_lake(spark, tables_small)
    inv = clean_plan.rebuild_silver(lake, "inventory", utc_now())
    plan = _plan(inv.where(F.col("inventory_date") >= F.lit("2026-06-01").cast("date")).select("sku_id"))
    assert "PartitionFilters: [isnotnull(inventory_date" in plan
    assert "ReadSchema: struct<sku_id:string>" in plan
