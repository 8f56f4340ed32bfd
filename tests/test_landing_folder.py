"""Loading real files from a landing folder. All files are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest

from lakes import make_inputs
from tillroll.plans import bronze as bronze_plan
from tillroll.session import new_workspace
from tillroll.sources import landing
from tillroll.sources.lake import Lake

T = dt.datetime(2026, 6, 11, 12, 30)


def _write(root, path, lines):
    target = os.path.join(root, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8", newline="") as file:
        file.write("".join(f"{line}\n" for line in lines))


def _sale(tid, quantity=1):
    return f"R|Retail|{tid}|2026-06-10|Normal Sales|1|S1|001|001|In Store|{quantity}|1|1|0|1|1|1|1|P|N|2025-01-01|1|x|y"


def _folder():
    root = tempfile.mkdtemp(prefix="tillroll-landing-")
    _write(root, "2026-06-11/Transactions/Transactions_20260611.csv", ["HEAD", _sale("A"), "", _sale("B", "many"), _sale("C")])
    _write(root, "2026-06-10/Transactions/Transactions_20260610.csv", ["HEAD"])
    _write(root, "2026-06-11/Inventory/Inventory_20260611.csv", ["HEAD", "R|RETAIL|S1|7|2026-06-10|5|0|0|0|0"])
    _write(root, "2026-06-11/Product/Product_20260611.csv", ["HEAD"])
    _write(root, "2026-06-10/Store/Store_20260610.csv", ["HEAD", "R|R|7|Shop"])
    _write(root, "2026-06-11/Store/notes.txt", ["not a feed"])
    return root


def test_lines_of_files_read_in_many_splits(spark):
    root, path = tempfile.mkdtemp(prefix="tillroll-landing-"), "2026-06-11/Transactions/Transactions_20260611.csv"
    body = ["HEAD\r", *(f"line {k} é" if k % 7 else "" for k in range(30_000))]
    _write(root, path, body)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = landing.read_files(spark, root, [path], new_workspace(spark, "text")).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [row.line for row in lines] == body and [row.line_no for row in lines].count(1) == 1
    assert [(r.file_path, r.feed, str(r.file_date)) for r in landing.list_folder(spark, root).collect()] == [(path, "Transactions", "2026-06-11")]


def test_folder_load_resumes_after_a_stop_and_loads_no_file_twice(spark, monkeypatch):
    inputs = make_inputs(spark)
    lake = Lake(spark, new_workspace(spark, "test-lake"), inputs=inputs, landing=_folder())

    def stopped(*args, **kwargs):
        raise RuntimeError("simulated stop")  # made up for the test

    with monkeypatch.context() as patch:
        patch.setattr(bronze_plan, "use_snapshot", stopped)
        with pytest.raises(RuntimeError):
            bronze_plan.load_landing_folder(lake, T)
    report = {r.file_path.split("/")[-1]: tuple(r[2:]) for r in bronze_plan.load_landing_folder(lake, T).collect()}
    assert report == {
        "Transactions_20260611.csv": ("SKIPPED", 0, 0), "Transactions_20260610.csv": ("SKIPPED", 0, 0),
        "Inventory_20260611.csv": ("SKIPPED", 0, 0), "Product_20260611.csv": ("EMPTY", 0, 0), "Store_20260610.csv": ("SKIPPED", 0, 0),
    }
    assert sorted(r.transaction_id for r in lake.bronze("transactions").collect()) == ["A", "C"]
    assert [(r.line_no, r.bad_column) for r in lake.rejected_lines("transactions").collect()][0][1] == "quantity_sold"
    assert lake.bronze("inventory").count() == 1

    fresh = Lake(spark, new_workspace(spark, "test-lake"), inputs=inputs, landing=lake.landing)
    report = {r.file_path.split("/")[-1]: tuple(r[2:]) for r in bronze_plan.load_landing_folder(fresh, T).collect()}
    assert report["Transactions_20260611.csv"] == ("LOADED", 2, 1) and report["Transactions_20260610.csv"] == ("EMPTY", 0, 0)
