"""Basket, catalogue and volume reports against plain Python. All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest

from builders import CLOCK, LOAD_1, bronze, txn
from lakes import make_lake
from tillroll.plans import baskets, catalogue, checks
from tillroll.plans import clean as clean_plan

DAY = dt.date(2026, 3, 2)


def _clean(spark, rows, feed="transactions"):
    return clean_plan.clean(bronze(spark, feed, rows), feed, CLOCK)


@pytest.mark.parametrize("block", [500, 7])
def test_pairs_bought_together(spark, block):
    rng = random.Random(1)
    skus = [f"S{k}" for k in range(60)] + [None]
    rows = [txn(tid=rng.choice([f"T{rng.randrange(40)}", "HUGE", None]), line=k, sku=rng.choice(skus), qty=rng.choice([1, 2, 0, -1, None]))
            for k in range(700)]
    held = defaultdict(set)
    for row in rows:
        if row["transaction_id"] and row["sku_id"] and (row["quantity_sold"] or 0) > 0:
            held[row["transaction_id"]].add(row["sku_id"])
    single = Counter(sku for basket in held.values() for sku in basket)
    pairs = Counter(pair for basket in held.values() for pair in combinations(sorted(basket), 2))
    expected = {pair: (n, single[pair[0]], single[pair[1]], pytest.approx(n * len(held) / single[pair[0]] / single[pair[1]]))
                for pair, n in pairs.items() if n >= 2}
    got = baskets.skus_bought_together(_clean(spark, rows), 2, block).collect()
    assert len(got) == len(expected) and {(r.sku_a, r.sku_b): tuple(r[2:]) for r in got} == expected


def test_baskets_of_any_period_are_counted_once(spark):
    rng = random.Random(2)
    rows = [txn(tid=f"T{rng.randrange(120)}", line=k, day=rng.choice([None, *(DAY + dt.timedelta(days=d) for d in range(45))]),
                store=rng.choice(["7", "007", "1203", None]), qty=rng.choice([1, 3, -1]), amount=float(rng.randrange(50))) for k in range(600)]
    lake = make_lake(spark)
    baskets.write_basket_parts(lake, _clean(spark, rows))
    periods = [(DAY, DAY), (DAY, DAY + dt.timedelta(days=20)), (DAY + dt.timedelta(days=5), DAY + dt.timedelta(days=99)), (dt.date(2020, 1, 1),) * 2]
    expected = {}
    for start, end in periods:
        kept = [r for r in rows if r["transaction_date"] and start <= r["transaction_date"] <= end and r["quantity_sold"] >= 0]
        for level in ("shop", "chain"):
            groups = defaultdict(list)
            for r in kept:
                groups[r["store_id_origin"] and r["store_id_origin"].zfill(3) if level == "shop" else None].append(r)
            for shop, lines in groups.items():
                ids, revenue = len({r["transaction_id"] for r in lines}), sum(r["total_extended_line_amount"] for r in lines)
                expected[start, end, level, shop] = (ids, sum(r["quantity_sold"] for r in lines), revenue, pytest.approx(revenue / ids))
    got = baskets.average_basket(lake, periods).collect()
    assert len(got) == len(expected) and {tuple(r[:4]): tuple(r[4:]) for r in got} == expected
    assert {(r.period_start.day, r.period_end.day) for r in baskets.average_basket(lake).collect()} == {(1, 31), (1, 30)}


def test_sales_take_the_catalogue_of_their_day(spark):
    def product(sku, price, folder, historic=False):
        return {"sku_id": sku, "unit_retail_price": price, "_loaded_at": LOAD_1,
                "_source_file": f"{'historic_data/' if historic else ''}{folder}/Product/x.csv"}

    snapshots = [product("A", 1.0, "2026-03-03", historic=True), product("A", 2.0, "2026-03-06"), product("A", 1.5, "2026-03-06"),
                 product("B", 9.0, "2026-03-06"), product(None, 5.0, "2026-03-03"), product("C", 5.0, "no date")]
    days = {0: None, 1: dt.date(2026, 3, 1), 2: dt.date(2026, 3, 2), 4: dt.date(2026, 3, 4), 5: dt.date(2026, 3, 5), 9: dt.date(2026, 3, 9)}
    rows = [txn(tid=f"{sku}{k}", sku=sku, day=day) for sku in ("A", "B", "C", None) for k, day in days.items()]
    got = {r.transaction_id: (r.known_then, r.unit_retail_price) for r in
           catalogue.sales_as_of_catalogue(_clean(spark, rows), bronze(spark, "product", snapshots)).collect()}
    assert len(got) == len(rows)
    assert [got[f"A{k}"] for k in days] == [(None, None), (False, 1.0), (True, 1.0), (True, 1.0), (True, 2.0), (True, 2.0)]
    assert [got[f"B{k}"] for k in days] == [(None, None), (False, 9.0), (False, 9.0), (False, 9.0), (True, 9.0), (True, 9.0)]
    assert {got[f"{sku}{k}"] for sku in ("C", None) for k in days} == {(None, None)}


def test_swapped_catalogues_stay_in_the_history(spark):
    lake = make_lake(spark, bronze_rows={"product": [{"sku_id": "A", "_loaded_at": LOAD_1, "_source_file": "old"}]})
    for name in ("B", "C"):
        lake.replace_bronze("product", bronze(spark, "product", [{"sku_id": name, "_loaded_at": LOAD_1, "_source_file": name}]))
    assert sorted(r.sku_id for r in lake.bronze_history("product").collect()) == ["A", "B", "C"]


def test_orphans_match_skus_one_typing_error_away(spark):
    rng = random.Random(3)
    text = lambda: "".join(rng.choices("ab é", k=rng.randint(1, 5)))
    sold, known = {text() for _ in range(60)}, {text() for _ in range(60)}

    def near(a, b):
        cut = lambda s: {s[:k] + s[k + 1:] for k in range(len(s))}
        return a in cut(b) or b in cut(a) or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)

    expected = {(a, b) for a in sold - known for b in known if near(a, b)}
    rows = [txn(tid=f"T{k}", sku=sku, unit_retail_price=price) for k, sku in enumerate(sorted(sold)) for price in (2.0,)]
    products = [{"sku_id": sku, "unit_retail_price": 3.0, "_loaded_at": LOAD_1, "_source_file": "x"} for sku in known]
    got = catalogue.orphan_sku_matches(_clean(spark, rows), _clean(spark, products, "product")).collect()
    assert len(got) == len(expected) and {(r.orphan_sku, r.catalogue_sku) for r in got} == expected
    assert {tuple(r[2:5]) for r in got} == {(1, 2.0, 3.0)}


def test_unusual_volumes(spark):
    rng = random.Random(4)
    closed, sold = {20, 27}, Counter()
    for k in range(100):
        if k not in closed:
            for shop, first in (("001", 0), ("002", 50)):
                if k >= first and rng.random() < 0.95:
                    sold[shop, DAY + dt.timedelta(days=k)] = 30 if k % 31 == 30 else rng.randint(2, 5)
    rows = [txn(tid=f"{shop}{day}{n}", day=day, store=shop.lstrip("0")) for (shop, day), lines in sold.items() for n in range(lines)]
    open_days, expected = sorted({day for _, day in sold}), {}
    for shop in ("001", "002"):
        first = min(day for s, day in sold if s == shop)
        for day in open_days:
            history = [sold[shop, d] for d in open_days if first <= d < day and d.weekday() == day.weekday()][-8:]
            if day >= first and len(history) >= 4:
                usual = median(history)
                spread = median(abs(n - usual) for n in history)
                expected[shop, day] = (sold[shop, day], usual, spread, abs(sold[shop, day] - usual) > 5 * max(spread, 1))
    got = checks.unusual_daily_volumes(_clean(spark, rows)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == expected and any(r.unusual for r in got)


def test_reports_of_no_sales(spark):
    nothing, products = _clean(spark, []), _clean(spark, [], "product")
    assert checks.unusual_daily_volumes(nothing).isEmpty() and baskets.skus_bought_together(nothing).isEmpty()
    assert catalogue.orphan_sku_matches(nothing, products).isEmpty()
    assert catalogue.sales_as_of_catalogue(nothing, bronze(spark, "product", [])).isEmpty()
