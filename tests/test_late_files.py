"""Files that land after a run, very long fields and very large amounts. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from lakes import make_lake
from tillroll.functions.columns import money_sum
from tillroll.functions.delimited import split_fields
from tillroll.plans import clean as clean_plan
from tillroll.plans import refresh
from tillroll.schemas import LANDING_FILES_SCHEMA, LANDING_LINES_SCHEMA

T = dt.datetime(2026, 6, 15, 12, 30)


def _stock_file(day: str, sku: str):
    path = f"{day}/Inventory/Inventory_{day.replace('-', '')}.csv"
    stock = (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()
    lines = ["CHANNEL_ID|CHANNEL_DESC|SKU_ID|STORE_ID|INVENTORY_DATE|ONHAND|INTRANSIT|ONORDER|RECEIPTS|DROPSHIP", f"R|RETAIL|{sku}|7|{stock}|5|0|0|0|0"]
    return (path, "Inventory", dt.date.fromisoformat(day), T), [(path, k + 1, line) for k, line in enumerate(lines)]


def test_file_that_lands_before_a_rerun_reaches_silver(spark):
    first, first_lines = _stock_file("2026-06-14", "0000000001")
    late, late_lines = _stock_file("2026-06-15", "0000000002")
    lake = make_lake(spark, files=[first], lines=first_lines)
    refresh.daily_run(lake, T)
    lake.replace_table("landing", "lines", spark.createDataFrame(first_lines + late_lines, LANDING_LINES_SCHEMA))
    lake.replace_table("landing", "files", spark.createDataFrame([first, late], LANDING_FILES_SCHEMA))
    refresh.daily_run(lake, T)
    skus = {row.sku_id for row in clean_plan.silver(lake, "inventory").collect()}
    assert skus == {"0000000001", "0000000002"}


def test_field_of_a_million_characters_is_split(spark):
    long = "x|" * 500_000
    row = spark.createDataFrame([(f'a|"{long}"|b',)], "line string").select(split_fields("line").alias("f")).first()
    assert row.f == ["a", long, "b"]


def test_very_large_amounts_are_summed(spark):
    rows = spark.createDataFrame([(1e12,), (1e15,), (None,)], "amount double")
    assert rows.select(money_sum(F.col("amount"))).first()[0] == 1e12 + 1e15


def test_load_stamped_before_the_newest_one_is_merged_and_keeps_newer_rows(spark):
    from builders import CLOCK, LOAD_1, LOAD_2, LOAD_3, bronze, txn

    lake = make_lake(spark, bronze_rows={"transactions": [txn(tid="A", qty=1, load=LOAD_1)]})
    assert refresh.merge_pending(lake, "transactions", CLOCK) == 1
    lake.append_bronze("transactions", bronze(spark, "transactions", [txn(tid="A", qty=3, load=LOAD_3)]))
    assert refresh.merge_pending(lake, "transactions", CLOCK) == 1
    late = [txn(tid="A", qty=2, load=LOAD_2), txn(tid="B", qty=5, load=LOAD_2)]
    lake.append_bronze("transactions", bronze(spark, "transactions", late))
    assert refresh.merge_pending(lake, "transactions", CLOCK) == 2
    assert {r.transaction_id: r.quantity_sold for r in clean_plan.silver(lake, "transactions").collect()} == {"A": 3, "B": 5}
    assert refresh.merge_pending(lake, "transactions", CLOCK) == 0


def test_refresh_reads_only_the_folders_of_new_loads(spark):
    from builders import CLOCK, LOAD_1, LOAD_2, bronze, txn
    from tillroll.plans.merge_marks import pending_rows
    from tillroll.schemas import TRANSACTIONS

    lake = make_lake(spark, bronze_rows={"transactions": [txn(tid="A", load=LOAD_1)]})
    refresh.merge_pending(lake, "transactions", CLOCK)
    lake.append_bronze("transactions", bronze(spark, "transactions", [txn(tid="B", load=LOAD_2)]))
    files = pending_rows(lake, TRANSACTIONS).inputFiles()
    assert files and all("/load_id=1/" in name for name in files)
