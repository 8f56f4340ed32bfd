"""Restated sales days and withdrawn files, on sales and stock made up for the tests."""

import datetime as dt
import random

from builders import  bronze
from tillroll import tasks
from tillroll.plans import marts
from tillroll.plans.clean import clean, silver
from tillroll.plans.refresh import full_rebuild
from tillroll.schemas import GOLD_TABLES

DAY_1, DAY_2 = dt.date(2026, 6, 1), dt.date(2026, 6, 2)
OLD, WRONG = "2026-06-02/Transactions/Transactions_20260602.csv", "2026-06-03/Transactions/Transactions_20260603.csv"


def _counting(rows):
    """Per key the date, amount and units of the lines that count, from rows in load order."""
    lines = {}
    for row in rows:
        good = row["transaction_id"] is not None and (row["quantity_sold"] or -1) >= 0 and (row["total_extended_line_amount"] or -1) >= 0
        lines[row["transaction_id"], row["line_id"]] = (
            (row["transaction_date"], row["total_extended_line_amount"], row["quantity_sold"]) if good else None
        )
    return {key: line for key, line in lines.items() if line}


def test_last_restatement_is_the_current_state(spark, tables_mid):
    last = {}
    for row in sorted(tasks.restated_sales_days(spark, tables_mid).collect(), key=lambda r: r.loaded_at):
        assert (row.revenue_before, row.units_before) == last.get(row.transaction_date, (0.0, 0))
        last[row.transaction_date] = (row.revenue_after, row.units_after)
    lines = tasks.clean_transactions(spark, tables_mid).where(
        "dq_transaction_id = 'PASS' and dq_quantity = 'PASS' and dq_amount = 'PASS'"
    )
    now = lines.groupBy("transaction_date").agg({"total_extended_line_amount": "sum", "quantity_sold": "sum"}).collect()
    totals = {r.transaction_date: (round(r["sum(total_extended_line_amount)"], 2), r["sum(quantity_sold)"]) for r in now}
    assert {day: values for day, values in last.items() if day in totals} == totals
    assert all(values == (0.0, 0) for day, values in last.items() if day not in totals)


def _tables(lake):
    rows = {}
    for name in ("transactions", "inventory", "product", "store"):
        rows[name] = sorted(map(str, silver(lake, name).drop("_staged_at").collect()))
    for name in GOLD_TABLES:
        rows[name] = sorted(map(str, marts.mart(lake, name).collect()))
    return rows
