"""The latest row per key, for keys with few rows and with very many."""

import datetime as dt

from tests.builders import LOAD_1, LOAD_2, LOAD_3, bronze, inv
from tillroll.operators.dedup import latest_per_key

KEY = ("channel_id", "sku_id", "store_id", "inventory_date")


def _rows(spark):
    """Invented stock rows: one key with many versions, NULL keys, single rows."""
    rows = [inv("HOT", onhand=n, load=LOAD_1 + dt.timedelta(minutes=n)) for n in range(40)]
    rows += [inv(None, store=None, onhand=n, load=load) for n, load in enumerate((LOAD_2, LOAD_3, LOAD_1))]
    rows += [inv(f"S{n}", onhand=n) for n in range(5)] + [inv("S1", onhand=None, load=LOAD_2)]
    return bronze(spark, "inventory", rows)


def test_crowded_and_other_keys_keep_the_same_rows(spark):
    expected = {("HOT", 39), (None, 1), ("S0", 0), ("S1", None), ("S2", 2), ("S3", 3), ("S4", 4)}
    for crowded in (0, 10, 1_000_000):
        latest = latest_per_key(_rows(spark), KEY, crowded=crowded)
        assert latest.columns == _rows(spark).columns
        got = [(r["sku_id"], r["onhand_qty"]) for r in latest.collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_rows_of_ordinary_keys_are_shuffled_unsorted(spark):
    latest = latest_per_key(_rows(spark), KEY)
    latest.collect()
    plan = latest._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    below_the_shuffle = plan.split("Exchange hashpartitioning(channel_id")[-1]
    assert "Scan" in below_the_shuffle and "Sort" not in below_the_shuffle


def test_rows_dealt_by_shop_are_grouped_without_another_shuffle(spark):
    for crowded in (10, 1_000_000):
        latest = latest_per_key(_rows(spark), KEY, crowded=crowded, dealt_by=("sku_id", "store_id"))
        assert sorted(latest.collect(), key=str) == sorted(latest_per_key(_rows(spark), KEY).collect(), key=str)
    per_shop = latest.groupBy("sku_id", "store_id").agg({"onhand_qty": "sum"})
    assert per_shop._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
