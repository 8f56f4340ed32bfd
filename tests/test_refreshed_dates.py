"""Refreshes that keep the stock dates that did not change. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from builders import CLOCK, LOAD_1, LOAD_2, bronze, inv, shop
from lakes import make_lake
from tillroll.plans import marts, refresh

DAYS = [dt.date(2026, 6, 1) + dt.timedelta(days=n) for n in range(6)]


def _files(lake):
    """Names of the data files of the inventory mart, per stock date."""
    found = lake.read_table("gold", "inventory_health").select("inventory_date", F.input_file_name().alias("f")).distinct()
    return {(r[0], r[1]) for r in found.collect()}


def test_refresh_writes_only_stock_dates_that_changed(spark):
    lake = make_lake(spark, bronze_rows={"inventory": [inv(day=d) for d in DAYS[:3]], "store": [shop(name="Old")]})
    refresh.full_rebuild(lake, CLOCK)
    before = _files(lake)
    lake.append_bronze("inventory", bronze(spark, "inventory", [inv(day=DAYS[1], onhand=2, load=LOAD_2), inv(day=DAYS[4], load=LOAD_2)]))
    refresh.incremental_refresh(lake, None, CLOCK)
    assert {day for day, _ in _files(lake) & before} == {DAYS[0], DAYS[2]}
    stock = {r.inventory_date: (r.onhand_qty, r.store_name) for r in marts.mart(lake, "inventory_health").collect()}
    assert stock == {DAYS[0]: (10, "Old"), DAYS[1]: (2, "Old"), DAYS[2]: (10, "Old"), DAYS[4]: (10, "Old")}

    lake.replace_bronze("store", bronze(spark, "store", [shop(name="New", load=LOAD_2)]))
    refresh.incremental_refresh(lake, None, CLOCK)
    assert {r.store_name for r in marts.mart(lake, "inventory_health").collect()} == {"New"}

    # A merge outside the refresh leaves the mart behind, so the next refresh writes all of it.
    lake.append_bronze("inventory", bronze(spark, "inventory", [inv(day=DAYS[0], onhand=1, load=LOAD_1 + dt.timedelta(days=9))]))
    refresh.merge_pending(lake, "inventory", CLOCK)
    refresh.incremental_refresh(lake, None, CLOCK)
    assert {r.onhand_qty for r in marts.mart(lake, "inventory_health").where("inventory_date = '2026-06-01'").collect()} == {1}
