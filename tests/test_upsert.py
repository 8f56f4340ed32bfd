"""Partition-scoped upserts: matches, inserts, moved lines, replay, idle runs and pruning."""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import CLOCK, LOAD_1, LOAD_2, LOAD_3, inv, txn
from lakes import make_lake
from tillroll.plans import clean as clean_plan
from tillroll.plans.refresh import merge_after

D1, D2, D3 = dt.date(2026, 5, 1), dt.date(2026, 5, 2), dt.date(2026, 5, 3)


def _files(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                out[os.path.join(root, f)] = os.path.getmtime(os.path.join(root, f))
    return out


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_transactions_merge_moves_line_and_keeps_untouched(spark):
    rows = [
        txn(tid="A", day=D1, qty=1, load=LOAD_1),
        txn(tid="B", day=D2, qty=1, load=LOAD_1),
        txn(tid="C", day=D3, qty=1, load=LOAD_1),
        txn(tid="A", day=D2, qty=5, load=LOAD_2),  # correction moves A from D1 to D2
        txn(tid="N", day=D3, qty=9, load=LOAD_2),
        txn(tid=None, day=D3, qty=7, load=LOAD_1),
        txn(tid=None, day=D3, qty=8, load=LOAD_2),
    ]
    lake = make_lake(spark, bronze_rows={"transactions": rows})
    merge_after(lake, "transactions", LOAD_1, CLOCK)
    silver = clean_plan.silver(lake, "transactions")
    got = sorted((r.transaction_id or "-", str(r.transaction_date), r.quantity_sold) for r in silver.collect())
    assert got == [("-", "2026-05-03", 7), ("-", "2026-05-03", 8), ("A", "2026-05-02", 5),
                   ("B", "2026-05-02", 1), ("C", "2026-05-03", 1), ("N", "2026-05-03", 9)]
    version = _local(lake.current_version("silver", "transactions"))
    emptied = f"{version}/transaction_date=2026-05-01"
    assert not os.path.isdir(emptied) or not any(f.endswith(".parquet") for f in os.listdir(emptied))
    first = sorted(map(tuple, silver.drop("_staged_at").collect()), key=repr)
    merge_after(lake, "transactions", LOAD_1, CLOCK)  # the same batch again
    again = sorted(map(tuple, clean_plan.silver(lake, "transactions").drop("_staged_at").collect()), key=repr)
    assert again == first


def test_idle_merge_writes_nothing(spark):
    lake = make_lake(spark, bronze_rows={"transactions": [txn(tid="A", load=LOAD_1)]})
    merge_after(lake, "transactions", LOAD_1, CLOCK)
    version = _local(lake.current_version("silver", "transactions"))
    before = _files(version)
    assert merge_after(lake, "transactions", LOAD_1, CLOCK) == 0
    assert _files(version) == before


def test_inventory_merge_leaves_older_partitions_untouched(spark):
    rows = [inv(day=D1, onhand=1, load=LOAD_1), inv(day=D2, onhand=2, load=LOAD_1), inv(day=D3, onhand=3, load=LOAD_1),
            inv(day=D2, onhand=20, load=LOAD_2), inv(sku="S2", day=D3, onhand=30, load=LOAD_2),
            inv(sku="S3", day=None, onhand=4, load=LOAD_2)]
    lake = make_lake(spark, bronze_rows={"inventory": rows})
    merge_after(lake, "inventory", LOAD_1, CLOCK)  # builds Silver as of LOAD_1 and merges LOAD_2
    version = _local(lake.current_version("silver", "inventory"))
    old = {p: m for p, m in _files(version).items() if "inventory_date=2026-05-01" in p}
    extra = [inv(day=D3, onhand=33, load=LOAD_3)]
    lake2 = make_lake(spark, bronze_rows={"inventory": rows + extra})
    merge_after(lake2, "inventory", LOAD_2, CLOCK)
    v2 = _local(lake2.current_version("silver", "inventory"))
    old2 = {p: m for p, m in _files(v2).items() if "inventory_date=2026-05-01" in p or "inventory_date=2026-05-02" in p}
    merge_after(lake2, "inventory", LOAD_2, CLOCK)
    assert {p: m for p, m in _files(v2).items() if "inventory_date=2026-05-01" in p or "inventory_date=2026-05-02" in p} == old2
    silver = {(r.sku_id, str(r.inventory_date)): r.onhand_qty for r in clean_plan.silver(lake2, "inventory").collect()}
    assert silver == {("S1", "2026-05-01"): 1, ("S1", "2026-05-02"): 20, ("S1", "2026-05-03"): 33,
                      ("S2", "2026-05-03"): 30, ("S3", "None"): 4}
    assert old


def test_incremental_equals_rebuild_for_full_keys(spark, tables_odd):
    from tillroll.tasks import open_lake, second_latest_load

    lake = open_lake(spark, tables_odd)
    cut = second_latest_load(lake, "transactions")
    merge_after(lake, "transactions", cut, CLOCK)
    merged = clean_plan.silver(lake, "transactions").where(F.col("transaction_id").isNotNull()).drop("_staged_at")
    rebuilt = clean_plan.clean(lake.bronze("transactions"), "transactions", CLOCK).where(
        F.col("transaction_id").isNotNull()).drop("_staged_at")
    assert merged.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(merged).count() == 0


def test_null_date_partition_is_emptied_when_its_line_moves(spark):
    rows = [txn(tid="A", day=None, qty=1, load=LOAD_1), txn(tid="B", day=D1, qty=1, load=LOAD_1),
            txn(tid="A", day=D2, qty=4, load=LOAD_2)]
    lake = make_lake(spark, bronze_rows={"transactions": rows})
    merge_after(lake, "transactions", LOAD_1, CLOCK)
    got = sorted((r.transaction_id, str(r.transaction_date), r.quantity_sold) for r in clean_plan.silver(lake, "transactions").collect())
    assert got == [("A", "2026-05-02", 4), ("B", "2026-05-01", 1)]


def test_stopped_merge_is_made_good_by_a_rebuild(spark, monkeypatch):
    import shutil

    import pytest

    from tillroll.operators import upsert as merging

    rows = [txn(tid="OLD", qty=1, day=D1, load=LOAD_1), txn(tid="MOVED", qty=1, day=D2, load=LOAD_1),
            txn(tid="NEW", qty=2, day=D1, load=LOAD_2), txn(tid="MOVED", qty=3, day=D1, load=LOAD_2)]
    lake = make_lake(spark, bronze_rows={"transactions": rows})

    def stopped(spark, table_path, *rest):
        # The old partition is gone and the new one is not there yet.
        shutil.rmtree(f"{_local(table_path)}/transaction_date={D1}")
        raise RuntimeError("simulated stop")  # made up for the test

    with monkeypatch.context() as patch:
        patch.setattr(merging, "_replace_partitions", stopped)
        with pytest.raises(RuntimeError):
            merge_after(lake, "transactions", LOAD_1, CLOCK)
    merge_after(lake, "transactions", LOAD_1, CLOCK)
    got = sorted((r.transaction_id, r.quantity_sold) for r in clean_plan.silver(lake, "transactions").collect())
    assert got == [("MOVED", 3), ("NEW", 2), ("OLD", 1)]


def test_stock_merge_scans_only_the_dates_of_its_batch(spark, monkeypatch):
    from tillroll.operators import upsert as merging

    rows = [inv(day=D1, onhand=1, load=LOAD_1), inv(day=D2, onhand=2, load=LOAD_1), inv(day=D2, onhand=3, load=LOAD_2)]
    lake = make_lake(spark, bronze_rows={"inventory": rows})
    plans = []
    replace = merging._replace_partitions

    def noted(spark, table_path, result, *rest):
        plans.append((table_path.rsplit("/", 1)[1], result._jdf.queryExecution().executedPlan().toString()))
        replace(spark, table_path, result, *rest)

    monkeypatch.setattr(merging, "_replace_partitions", noted)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    merge_after(lake, "inventory", LOAD_1, CLOCK)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    ((table, plan),) = plans
    scans = [line for line in plan.splitlines() if "FileScan" in line and table in line]
    filters = [line.split("PartitionFilters: [")[1].split("]")[0] for line in scans]
    assert filters and all("2026-05-02" in text for text in filters), filters
