"""DuckDB statements that state what several jobs return, used to test them.

Each file reads the raw tables under their own names (``bronze_transactions`` ...)
and may use the result of another statement by its name (``clean_store``,
``daily_sales_summary`` ...); :func:`statement` puts the statements it uses in front
as common table expressions.
"""

from __future__ import annotations

import re
from importlib import resources

# Jobs whose result a statement here states exactly.
STATED_JOBS = (
    "daily_sales_summary", "product_sales_performance", "inventory_health",
    "quality_summary", "high_water_mark", "orphan_skus", "negative_stock_by_store", "value_distribution",
    "missing_business_dates", "duplicate_keys", "kpi_summary", "revenue_trend", "top_stores", "top_brands",
    "stock_status_trend", "stock_shares", "revenue_by_region_month", "department_margin", "run_decisions",
    "recent_runs", "task_failure_summary", "snapshot_size_trend", "file_arrival_check", "late_fact_rows",
    "file_load_audit", "transaction_corrections", "daily_quality_scorecard", "mart_reconciliation",
    "padded_store_collisions", "load_latency", "shifted_store_rows", "table_row_counts", "quarantined_rows",
    "failure_digest", "freshness", "like_for_like_growth", "runs_on_day", "step_durations",
    "resolve_like_store_chains", "stock_cover_days", "return_rate_by_department",
    "stock_transfer_plan",
)


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    """The statement stored as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _body(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def _uses(body: str, candidates) -> list[str]:
    return [n for n in candidates if re.search(rf"\b{re.escape(n)}\b", body)]


def statement(name: str) -> str:
    """A standalone statement: the named file preceded by the statements it uses."""
    known = names()
    order: list[str] = []

    def visit(n: str, seen: tuple) -> None:
        for dep in _uses(_body(text(n)), [k for k in known if k != n]):
            if dep not in order and dep not in seen:
                visit(dep, seen + (dep,))
                order.append(dep)

    visit(name, (name,))
    body = _body(text(name))
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_body(text(dep))}\n)" for dep in order)
    if body.upper().startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {ctes},\n{body[len('WITH RECURSIVE'):].lstrip()}"
    if body.upper().startswith("WITH"):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
