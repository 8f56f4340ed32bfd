"""Approximate aggregates stay inside their stated error bounds."""

import math

from pyspark.sql import functions as F

from builders import CLOCK, bronze, txn
from tillroll.operators import sketches
from tillroll.plans.clean import clean


def test_distinct_and_quantiles(spark):
    rows = []
    for store, n in (("001", 3000), ("002", 40)):
        for i in range(n):
            rows.append(txn(tid=f"{store}-{i}", store=store, sku=f"K{i % (n // 2 + 1)}", amount=float(i % 97)))
    rows.append(txn(tid="none", store="003", sku=None))
    tx = clean(bronze(spark, "transactions", rows), "transactions", CLOCK)
    exact = {r.store_id_origin: r.n for r in tx.groupBy("store_id_origin").agg(F.count_distinct("sku_id").alias("n")).collect()}
    for r in sketches.distinct_skus_per_store_day(tx).collect():
        e = exact[r.store_id_origin]
        assert abs(r.distinct_skus - e) <= 0.15 * e + 1
    amounts = {}
    for r in tx.select("store_id_origin", "total_extended_line_amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in sketches.line_amount_quantiles(tx).collect():
        vals = sorted(amounts[r.store_id_origin])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = vals.index(v) + 1
            hi = len(vals) - vals[::-1].index(v)
            target = math.ceil(q * len(vals))
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)
