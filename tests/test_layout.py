"""Rows dealt out for writing by date. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from builders import LOAD_2, bronze, inv
from tillroll.operators.dedup import latest_per_key
from tillroll.operators.layout import side_by_side
from tillroll.schemas import INVENTORY

DAYS = [dt.date(2026, 6, 1) + dt.timedelta(days=n) for n in range(6)]


def _stock(spark):
    rows = [inv(f"S{n}", day=day) for day in DAYS for n in range(20)] + [inv(f"N{n}", day=None) for n in range(100)]
    return bronze(spark, "inventory", rows)


def test_a_task_gets_a_bounded_part_of_a_date(spark):
    dealt = side_by_side(_stock(spark), "inventory_date", INVENTORY.key, task_rows=25).withColumn("task", F.spark_partition_id())
    assert dealt.rdd.getNumPartitions() >= 220 // 25
    tasks = {r[0]: r[1] for r in dealt.groupBy("inventory_date").agg(F.count_distinct("task")).collect()}
    assert all(tasks[day] == 1 for day in DAYS) and 1 < tasks[None] <= 4


def test_tasks_get_about_the_same_number_of_rows(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=n) for n in range(120)]
    rows = bronze(spark, "inventory", [inv(f"S{n}", day=day) for day in days for n in range(5)])
    dealt = side_by_side(rows, "inventory_date", INVENTORY.key, task_rows=25)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 600 and max(sizes) <= 30


def test_latest_rows_are_the_same_in_small_shares(spark):
    rows = _stock(spark).union(_stock(spark).withColumn("onhand_qty", F.lit(3)).withColumn("_loaded_at", F.lit(LOAD_2).cast("timestamp_ntz")))
    for crowded in (0, 1000):
        latest = latest_per_key(rows, INVENTORY.key, crowded=crowded, together="inventory_date", task_rows=25)
        assert latest.columns == rows.columns
        assert latest.count() == 220 and latest.where("onhand_qty = 3").count() == 220
