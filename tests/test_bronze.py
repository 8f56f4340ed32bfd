"""Bronze loads: new files once, late files, rejects, guarded snapshot swaps and the run log."""

import datetime as dt

from builders import LOAD_1, shop, txn
from lakes import make_lake
from tillroll.plans import bronze as bronze_plan

# Landed lines below are made up for the tests.
HEADER_TX = "CHANNEL_ID|CHANNEL_DESC|TRANSACTION_ID|TRANSACTION_DATE|..."
HEADER_ST = "CHANNEL_DESC|CHANNEL_ID|STORE_ID|..."
T1 = "2026-06-11/Transactions/Transactions_20260611.csv"
T_LATE = "2026-05-11/Transactions/Transactions_20260511.csv"
S1 = "2026-06-11/Store/Store_20260611.csv"
LOADED = "2026-06-02/Transactions/Transactions_20260602.csv"


def _tx_line(tid, qty="1"):
    return f"R|Retail|{tid}|2026-06-10|Normal Sales|1|S1|001|001|In Store|{qty}|10|10|0|10|10|4|4|Full Price|N|2025-01-01|10|x|y"


def _listing(path, feed, day, hour=6):
    return (path, feed, day, dt.datetime.combine(day, dt.time(hour)))


def _lake(spark, extra_files=(), extra_lines=()):
    files = [_listing(T1, "Transactions", dt.date(2026, 6, 11)), _listing(LOADED, "Transactions", dt.date(2026, 6, 2)),
             _listing(T1, "Transactions", dt.date(2026, 6, 11), 9), *extra_files]
    lines = [(T1, 1, HEADER_TX), (T1, 2, _tx_line("A")), (T1, 3, _tx_line("B", "abc")), (T1, 4, ""),
             (LOADED, 2, _tx_line("OLD")), *extra_lines]
    return make_lake(spark, bronze_rows={"transactions": [txn(tid="X", source=LOADED)], "store": [shop()]},
                     files=files, lines=lines)


def test_ingest_loads_new_files_once(spark):
    lake = _lake(spark)
    when = dt.datetime(2026, 6, 12, 12, 30)
    added = bronze_plan.ingest_new_files(lake, "transactions", when).collect()
    assert [(r.transaction_id, r._source_file, r._loaded_at) for r in added] == [("A", T1, when)]
    assert lake.bronze("transactions").count() == 2
    assert bronze_plan.ingest_new_files(lake, "transactions", when).count() == 0
    assert lake.bronze("transactions").count() == 2
    rejects = lake.rejected_lines("transactions").collect()
    assert [(r.line_no, r.bad_column, r.bad_value) for r in rejects] == [(3, "quantity_sold", "abc")]


def test_half_written_load_is_ignored_and_loaded_again(spark):
    lake = _lake(spark)
    # What a load that was stopped while its files moved into place leaves behind: rows without a success marker.
    own = lake.own_bronze("transactions")
    part = lake.spark.createDataFrame([("A", T1)], "transaction_id string, _source_file string")
    part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{own}/load_id=1")
    assert [r.transaction_id for r in lake.bronze("transactions").collect()] == ["X"]
    bronze_plan.ingest_new_files(lake, "transactions", dt.datetime(2026, 6, 12, 12, 30))
    assert sorted(r.transaction_id for r in lake.bronze("transactions").collect()) == ["A", "X"]


def test_file_without_an_accepted_line_is_taken_once(spark):
    lake = _lake(spark, extra_files=[_listing(T_LATE, "Transactions", dt.date(2026, 5, 11))],
                 extra_lines=[(T_LATE, 2, _tx_line("BAD", "many"))])
    when = dt.datetime(2026, 6, 12, 12, 30)
    for _ in range(2):
        bronze_plan.ingest_new_files(lake, "transactions", when)
    assert sorted(r.file_path for r in lake.rejected_lines("transactions").collect()) == [T_LATE, T1]
    assert {r.file_path for r in lake.loaded_paths("transactions").collect()} == {LOADED, T1, T_LATE}
    assert lake.next_load("transactions") == 2


def test_month_late_file_loads_on_a_later_run(spark):
    lake = _lake(spark)
    bronze_plan.ingest_new_files(lake, "transactions", dt.datetime(2026, 6, 12, 12, 30))
    late = _lake(spark, extra_files=[_listing(T_LATE, "Transactions", dt.date(2026, 5, 11), 20)],
                 extra_lines=[(T_LATE, 2, _tx_line("LATE"))])
    bronze_plan.ingest_new_files(late, "transactions", dt.datetime(2026, 6, 12, 12, 30))
    assert sorted(r.transaction_id for r in late.bronze("transactions").collect()) == ["A", "LATE", "X"]


def test_snapshot_swap_only_when_file_has_rows(spark):
    store_line = "Retail|R|7|Shop 7|Aperto|2020-01-01|||1|1|IT|D|R|C|S|Z|L|K|1|1|1||A|2021-01-01|Comp|LFL|x|y"
    lake = _lake(spark, extra_files=[_listing(S1, "Store", dt.date(2026, 6, 11))],
                 extra_lines=[(S1, 1, HEADER_ST), (S1, 2, store_line)])
    swapped, table = bronze_plan.swap_snapshot(lake, "store", dt.date(2026, 6, 12), LOAD_1)
    assert not swapped and [r.store_id for r in table.collect()] == [1]
    swapped, table = bronze_plan.swap_snapshot(lake, "store", dt.date(2026, 6, 11), LOAD_1)
    assert swapped and [(r.store_id, r.perimeter, r._source_file) for r in table.collect()] == [(7, "LFL", S1)]


def test_daily_load_logs_one_row_and_rerun_loads_nothing(spark):
    lake = _lake(spark)
    t = dt.datetime(2026, 6, 12, 12, 30)
    first = bronze_plan.daily_bronze_load(lake, t).first()
    assert (first.run_id, first.status, first.transactions_rows, first.store_rows) == (1, "SUCCESS", 2, 1)
    second = bronze_plan.daily_bronze_load(lake, t).first()
    assert (second.run_id, second.transactions_rows) == (2, 2)
    assert lake.run_log().count() == 2
    assert bronze_plan.catch_up_load(lake, dt.datetime(2026, 6, 12, 16, 0)).count() == 0


def test_file_arrival_status(spark):
    files = spark.createDataFrame(
        [_listing(T1, "Transactions", dt.date(2026, 6, 11), 13), _listing(T1, "Transactions", dt.date(2026, 6, 11), 6),
         _listing("2026-06-11/Inventory/Inventory_copy (1).csv", "Inventory", dt.date(2026, 6, 11))],
        "file_path string, feed string, file_date date, arrived_at timestamp_ntz",
    )
    out = {(r.feed, r.status, r.files, r.arrivals, r.late_arrivals) for r in bronze_plan.file_arrival_check(files).collect()}
    assert out == {("Transactions", "OK", 1, 2, 1), ("Inventory", "MISNAMED", 1, 1, 0),
                   ("Product", "MISSING", 0, 0, 0), ("Store", "MISSING", 0, 0, 0)}


def test_required_files_fail_the_run(spark):
    lake = _lake(spark)
    row = bronze_plan.daily_bronze_load(lake, dt.datetime(2026, 6, 11, 12, 30), require_files=True).first()
    assert row.status == "FAILED" and "Inventory: MISSING" in row.error_message
    assert lake.bronze("transactions").count() == 1
