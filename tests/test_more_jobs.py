"""Jobs checked against hand-worked results or brute force on made-up inputs."""

import datetime as dt
import math

from builders import LOAD_1, shop, txn
from lakes import make_lake
from tillroll.plans import bronze as bronze_plan

# Landed lines below are made up for the tests.
S_DAY = dt.date(2026, 6, 11)
S_PATH = "2026-06-11/Store/Store_20260611.csv"
P_PATH = "2026-06-11/Product/Product_20260611.csv"


def _store_line(store_id, name, perimeter="LFL"):
    return f"Retail|R|{store_id}|{name}|Aperto|2020-01-01|||1|1|IT|D|R|C|S|Z|L|K|1|1|1||A|2021-01-01|Comp|{perimeter}|x|y"


def _listing(path, feed):
    return (path, feed, S_DAY, dt.datetime(2026, 6, 11, 6))


def test_store_snapshot_diff(spark):
    old = [shop(store_id=1, name="One", perimeter="LFL", like_store_id=None), shop(store_id=2, name="Two", perimeter="LFL")]
    lines = [(S_PATH, 1, "HEADER"), (S_PATH, 2, _store_line(1, "One")), (S_PATH, 3, _store_line(3, "Three"))]
    lake = make_lake(spark, bronze_rows={"store": old}, files=[_listing(S_PATH, "Store")], lines=lines)
    out = {r.store_id: (r.change, r.changed_columns) for r in bronze_plan.store_snapshot_diff(lake, S_DAY, LOAD_1).collect()}
    assert out[2] == ("dropped", []) and out[3] == ("added", [])
    assert out[1][0] == "changed" and "channel_desc" in out[1][1] and "store_name" not in out[1][1]
    assert bronze_plan.store_snapshot_diff(lake, dt.date(2026, 6, 12), LOAD_1).count() == 0


def test_dimension_repair(spark):
    lines = [(S_PATH, 1, "HEADER"), (S_PATH, 2, _store_line(5, "Five")), (S_PATH, 3, _store_line(5, "Five again")),
             (P_PATH, 1, "HEADER")]
    files = [_listing(S_PATH, "Store"), _listing(P_PATH, "Product")]
    lake = make_lake(spark, bronze_rows={"store": [shop(store_id=1)]}, files=files, lines=lines)
    out = {r.feed: r for r in bronze_plan.dimension_repair(lake, S_DAY, LOAD_1).collect()}
    assert (out["Store"].files_found, out["Store"].rows_loaded, out["Store"].swapped, out["Store"].silver_rows) == (1, 2, True, 1)
    assert (out["Product"].files_found, out["Product"].rows_loaded, out["Product"].swapped) == (1, 0, False)
    assert [r.store_id for r in lake.bronze("store").collect()] == [5, 5]


def test_backfill_replaces_bronze(spark):
    t_path = "2026-06-11/Transactions/Transactions_20260611.csv"
    line = "R|Retail|NEW|2026-06-10|Normal Sales|1|S1|001|001|In Store|1|10|10|0|10|10|4|4|Full Price|N|2025-01-01|10|x|y"
    files = [_listing(t_path, "Transactions"), _listing(t_path, "Transactions")]
    lake = make_lake(spark, bronze_rows={"transactions": [txn(tid="OLD")]}, files=files,
                     lines=[(t_path, 1, "HEADER"), (t_path, 2, line)])
    out = bronze_plan.backfill(lake, "transactions", LOAD_1).collect()
    assert [(r.transaction_id, r._source_file, r._loaded_at) for r in out] == [("NEW", t_path, LOAD_1)]
