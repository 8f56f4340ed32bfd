"""Small hand-made tables for edge-case tests.

All rows here are made up for the tests: invented sales, stock and shop records.
"""

from __future__ import annotations

import datetime as dt

from tillroll.schemas import FEEDS

LOAD_1 = dt.datetime(2026, 6, 1, 12, 30)
LOAD_2 = dt.datetime(2026, 6, 2, 12, 30)
LOAD_3 = dt.datetime(2026, 6, 3, 12, 30)
CLOCK = dt.datetime(2026, 6, 3, 13, 0)


def bronze(spark, feed: str, rows: list[dict]):
    """A Bronze DataFrame of `feed` with the given values and NULL elsewhere."""
    schema = FEEDS[feed].bronze_schema()
    names = schema.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def txn(tid="T1", line=1, day=dt.date(2026, 6, 1), qty=1, amount=10.0, cost=4.0, store="001", sku="S1",
        load=LOAD_1, source="2026-06-02/Transactions/Transactions_20260602.csv", **extra) -> dict:
    row = {
        "transaction_id": tid, "line_id": line, "transaction_date": day, "quantity_sold": qty,
        "total_extended_line_amount": amount, "total_cost": cost, "store_id_origin": store, "sku_id": sku,
        "discount_amount": 0.0, "unit_net_selling_price": amount, "_loaded_at": load, "_source_file": source,
    }
    row.update(extra)
    return row


def inv(sku="S1", store=1, day=dt.date(2026, 6, 1), onhand=10, channel="R", load=LOAD_1,
        source="2026-06-02/Inventory/Inventory_20260602.csv", **extra) -> dict:
    row = {
        "channel_id": channel, "sku_id": sku, "store_id": store, "inventory_date": day, "onhand_qty": onhand,
        "intransit_qty": 0, "onorder_qty": 0, "receipts_qty": 0, "drop_ship_qty": 0,
        "_loaded_at": load, "_source_file": source,
    }
    row.update(extra)
    return row


def shop(store_id=1, name="Shop", status="Aperto", load=LOAD_1, source="2026-06-01/Store/Store_20260601.csv", **extra) -> dict:
    row = {"store_id": store_id, "store_name": name, "store_status": status, "store_open_date": dt.date(2020, 1, 1),
           "city": "C", "region": "R", "country": "IT", "store_type": "Mall", "_loaded_at": load, "_source_file": source}
    row.update(extra)
    return row
