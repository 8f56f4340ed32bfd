"""Reject trend, id widths, stock movements and forecasts on rows made up for the tests."""

import datetime as dt

from builders import CLOCK, LOAD_2, bronze, inv, shop, txn
from tillroll.plans import checks, merchandising
from tillroll.plans.clean import clean
from tillroll.schemas import GOLD_TABLES, LANDING_FILES_SCHEMA, LANDING_LINES_SCHEMA
from tillroll.sources import landing

DAY = dt.date(2026, 6, 1)


def _silver(spark, feed, rows):
    return clean(bronze(spark, feed, rows), feed, CLOCK)


def test_reject_trend_counts_each_line_once(spark):
    day = dt.date(2026, 6, 2)
    early, late = dt.datetime(2026, 6, 2, 6), dt.datetime(2026, 6, 3, 6)
    files = [("a", "Inventory", day, early), ("a", "Store", day, late), ("b", "Inventory", day, early), ("c", "Other", day, early)]
    good, bad = "R|RETAIL|1|7|2026-06-01|5|0|0|0|0", "R|RETAIL|1|7|2026-06-01|five|0|0|0|0"
    landed = [("a", 1, "H"), ("a", 2, good), ("a", 3, bad), ("a", 4, bad), ("a", 5, ""), ("c", 2, bad), ("unlisted", 2, bad)]
    archived = [("a", 9, bad), ("b", 2, good), ("b", 3, good.replace("|7|", "|x|"))]
    lines = landing.with_archive(*(spark.createDataFrame(rows, LANDING_LINES_SCHEMA) for rows in (landed, archived)))
    out = landing.reject_trend(spark.createDataFrame(files, LANDING_FILES_SCHEMA), lines).collect()
    assert sorted(map(tuple, out)) == [("Inventory", day, "onhand_qty", 2, 5, 40.0), ("Inventory", day, "store_id", 1, 5, 20.0)]


def test_id_widths(spark):
    store = _silver(spark, "store", [shop(1001), shop(1002), shop(7), shop(None)])
    sold = _silver(spark, "transactions", [txn("A", store="7"), txn("B", store="1001"), txn("C", store="9"), txn("D", store=None)])
    out = {(r.id_width, r.padded_id): (r.store_ids, r.collides, r.lines) for r in checks.store_id_width_collisions(store, sold).collect()}
    assert out == {
        (3, "100"): ([1001, 1002], True, 1), (3, "007"): ([7], False, 1), (3, "009"): ([], False, 1),
        (4, "1001"): ([1001], False, 1), (4, "1002"): ([1002], False, 0), (4, "0007"): ([7], False, 1), (4, "0009"): ([], False, 1),
    }


def test_stock_movements(spark):
    days = [DAY + dt.timedelta(days=k) for k in range(5)]
    stock = [inv(day=days[0], onhand=10), inv(day=days[0], onhand=2, channel="W"), inv(day=days[3], onhand=9, receipts_qty=4),
             inv(day=days[4], onhand=9), inv(day=days[2], onhand=None), inv(sku="S2", day=days[0])]
    sold = [txn("A", day=days[0], qty=3), txn("B", day=days[1], qty=5), txn("C", day=days[3], qty=-1), txn("D", day=days[3], qty=None),
            txn("E", day=days[2], qty=50, store="x1")]
    for row, shipped in zip(sold, ("1", "001", "1", "1", "x1")):
        row["store_id_fullfilled"] = shipped
    out = merchandising.stock_movement_check(_silver(spark, "inventory", stock), _silver(spark, "transactions", sold))
    assert sorted(map(tuple, out.collect())) == [
        ("S1", 1, days[3], days[0], 12, 4, 4, 9, -3), ("S1", 1, days[4], days[3], 9, 0, 0, 9, 0),
    ]
    # Stock and sales meet in one shuffle by SKU and shop, which their history uses too.
    initial = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert initial.split("Union")[0].count("Exchange") == 1


def test_forecast_learns_only_from_earlier_days(spark):
    def forecast(last_amount):
        days = [DAY + dt.timedelta(days=k) for k in range(120)]
        rows = [txn(str(k), day=day, amount=100.0 if day.weekday() == 5 else 10.0) for k, day in enumerate(days)]
        rows[-1]["total_extended_line_amount"] = last_amount
        return {r.forecast_date: r for r in merchandising.shop_revenue_forecast(_silver(spark, "transactions", rows)).collect()}

    usual, changed = forecast(10.0), forecast(9000.0)
    latest = DAY + dt.timedelta(days=119)
    assert len(usual) == 56 and min(usual) == latest - dt.timedelta(days=27)
    assert all(r.forecast_revenue == (100.0 if day.weekday() == 5 else 10.0) for day, r in usual.items())
    assert all((r.actual_revenue is None) == (day > latest) for day, r in usual.items())
    assert all(changed[day].forecast_revenue == r.forecast_revenue for day, r in usual.items() if day <= latest)


def test_forecast_of_no_sales_is_empty(spark):
    assert merchandising.shop_revenue_forecast(_silver(spark, "transactions", [])).count() == 0


def test_latest_count_is_found_among_cleaned_rows(spark):
    later = DAY + dt.timedelta(days=1)
    rows = [inv(store=1, onhand=30), inv(store=2, onhand=0), inv(sku="S2", day=later, onhand=5), inv(sku="S2", day=later, onhand=None, load=LOAD_2)]
    raw = bronze(spark, "inventory", rows)
    stock = clean(raw, "inventory", CLOCK, dealt_by=("sku_id", "store_id"))
    sold = _silver(spark, "transactions", [txn(qty=4, store_id_fullfilled="2")])
    day = merchandising.latest_counted_day(stock, raw)
    assert day == DAY and merchandising.latest_counted_day(stock.limit(0), raw) is None
    plan = merchandising.stock_transfer_plan(stock, sold, day=day)
    assert [tuple(r) for r in plan.collect()] == [("S1", 1, 2, 4)]
    moved = plan._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert moved.count("Exchange hashpartitioning(sku_id") <= 4


def test_rows_are_counted_without_shuffling_keys(spark):
    tables = {feed: bronze(spark, feed, []) for feed in checks.FEED_ORDER}
    tables["inventory"] = bronze(spark, "inventory", [inv(), inv(onhand=3), inv(None), inv(None, store=None)])
    counts = checks.table_row_counts(tables, tables, {name: tables["store"] for name in GOLD_TABLES})
    found = {(r.layer, r.table_name): (r.rows, r.distinct_keys) for r in counts.collect()}
    assert found["bronze", "inventory"] == (4, 3) and found["silver", "store"] == (0, 0)
    assert "hashpartitioning" in counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in counts.select("layer", "rows")._jdf.queryExecution().executedPlan().toString()
