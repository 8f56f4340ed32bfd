"""Mart rules: gates, padded shop join, NULL handling and stock status."""

import datetime as dt

from builders import CLOCK, bronze, inv, shop, txn
from tillroll.plans import marts
from tillroll.plans.clean import clean


def _silver(spark, feed, rows):
    return clean(bronze(spark, feed, rows), feed, CLOCK)


def test_gates_differ_between_sales_marts(spark):
    lines = [
        txn(tid="A", line=1, qty=2, amount=100.0, cost=40.0),
        txn(tid="A", line=2, qty=1, amount=-5.0, cost=3.0),
        txn(tid="A", line=3, qty=-1, amount=-50.0, cost=-20.0),
    ]
    tx = _silver(spark, "transactions", lines)
    store = _silver(spark, "store", [shop(store_id=1)])
    product = _silver(spark, "product", [{"sku_id": "S1", "brand": "B", "_loaded_at": CLOCK, "_source_file": "p"}])
    daily = marts.daily_sales_summary(tx, store).collect()
    assert len(daily) == 1
    d = daily[0]
    assert (d.total_units_sold, d.total_revenue, d.gross_profit, d.total_transactions) == (2, 100.0, 60.0, 1)
    perf = marts.product_sales_performance(tx, product).collect()
    assert len(perf) == 1
    p = perf[0]
    assert (p.total_units_sold, p.total_revenue, p.gross_profit, p.brand) == (3, 95.0, 52.0, "B")


def test_null_cost_is_skipped(spark):
    tx = _silver(spark, "transactions", [txn(tid="A", line=1, cost=4.0), txn(tid="A", line=2, cost=None)])
    store = _silver(spark, "store", [shop(store_id=1)])
    d = marts.daily_sales_summary(tx, store).first()
    assert (d.total_revenue, d.total_cost, d.gross_profit) == (20.0, 4.0, 16.0)


def test_padded_join(spark):
    tx = _silver(spark, "transactions", [txn(tid="A", store="1"), txn(tid="B", store="001"), txn(tid="C", store="123")])
    store = _silver(spark, "store", [shop(store_id=1, name="One"), shop(store_id=123, name="A"), shop(store_id=1234, name="B")])
    rows = sorted((r.store_id, r.store_name) for r in marts.daily_sales_summary(tx, store).collect())
    assert rows == [("001", "One"), ("1", "One"), ("123", "A"), ("123", "B")]


def test_unknown_shop_keeps_null_attributes(spark):
    tx = _silver(spark, "transactions", [txn(tid="A", store="999")])
    store = _silver(spark, "store", [shop(store_id=1)])
    r = marts.daily_sales_summary(tx, store).first()
    assert r.store_id == "999" and r.store_name is None


def test_inventory_health_status_and_gate(spark):
    rows = [inv(sku=f"S{i}", onhand=v) for i, v in enumerate([-1, 0, 4, 5, None])]
    rows.append(inv(sku=None, onhand=1))
    rows.append(inv(sku="S9", onhand=3, intransit_qty=None, day=None))
    health = marts.inventory_health(
        _silver(spark, "inventory", rows), _silver(spark, "store", [shop(store_id=1)]),
        _silver(spark, "product", [{"sku_id": "S0", "brand": "B", "_loaded_at": CLOCK, "_source_file": "p"}]),
    )
    out = {r.sku_id: r for r in health.collect()}
    assert None not in out
    assert [out[f"S{i}"].stock_status for i in range(5)] == ["LOW STOCK", "OUT OF STOCK", "LOW STOCK", "IN STOCK", "IN STOCK"]
    assert out["S0"].brand == "B" and out["S1"].brand is None
    assert out["S9"].total_available_qty is None and out["S9"].inventory_date is None
    assert out["S2"].store_name == "Shop" and out["S2"].total_available_qty == 4
    assert out["S3"].inventory_date == dt.date(2026, 6, 1)


def test_latest_stock_day_is_that_of_the_mart(spark):
    day = dt.date(2026, 6, 2)
    rows = [inv(), inv(day=day, onhand=None), inv(day=day, onhand=1), inv(sku=None, day=day + dt.timedelta(1)), inv(store=None, day=day + dt.timedelta(2)), inv(day=None)]
    health = marts.inventory_health(*[_silver(spark, f, r) for f, r in (("inventory", rows), ("store", []), ("product", []))])
    assert marts.latest_stock_day(bronze(spark, "inventory", rows)) == day == max(r[0] for r in health.select("inventory_date").dropna().collect())
    assert marts.latest_stock_day(bronze(spark, "inventory", [])) is None
