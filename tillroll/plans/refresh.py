"""Silver and Gold refresh jobs and the scheduled daily and recovery runs.

The incremental refresh merges the Bronze loads that Silver does not hold yet (each fact
feed keeps a mark of its merged loads in the lake's state folder), rebuilds
both dimensions and then all three marts.  The full rebuild recomputes everything
from Bronze and moves both marks to the newest load, which resets the
change feeds so the next refresh merges only later loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import timestamp_literal
from tillroll.operators.upsert import UpsertResult, upsert
from tillroll.plans import bronze as bronze_plan
from tillroll.plans import clean as clean_plan
from tillroll.plans import marts
from tillroll.plans import runlog
from tillroll.plans.merge_marks import merged_mark, newest_mark, pending_rows, set_merged_mark
from tillroll.schemas import FEEDS, GOLD_TABLES, INVENTORY, TRANSACTIONS, Feed

REFRESH_SCHEMA = "layer string, table_name string, rows bigint, merged bigint"
FEED_NAMES = ("transactions", "inventory", "product", "store")


def latest_load(lake, feed: Feed) -> dt.datetime | None:
    """The newest load time in Bronze."""
    return lake.bronze(feed).agg(F.max("_loaded_at").alias("m")).first()["m"]


# ------------------------------------------------------------------ merges
def bootstrap_silver(lake, feed: Feed, cutoff: dt.datetime | None, clock: dt.datetime) -> None:
    """Create a missing Silver fact table from the Bronze rows loaded at or before `cutoff`."""
    rows = lake.bronze(feed)
    if cutoff is not None:
        rows = rows.where(F.col("_loaded_at") <= timestamp_literal(cutoff))
    else:
        rows = rows.where(F.lit(False))
    clean_plan.write_silver(lake, feed, clean_plan.clean(rows, feed, clock))


def merge_rows(
    lake, feed: Feed, rows: DataFrame, clock: dt.datetime, prune: bool = True, per_load_null_keys: bool = False
) -> UpsertResult:
    """Merge Bronze rows into Silver.

    If an earlier merge stopped while it replaced partitions, some of them may be missing; the
    Silver table is then first rebuilt from all of Bronze.
    """
    unfinished = f"{lake.state_dir('merged')}/{feed.name}-unfinished.txt"
    if lake.storage.read_text(unfinished):
        clean_plan.write_silver(lake, feed, clean_plan.clean(lake.bronze(feed), feed, clock, per_load_null_keys=True))
    batch = clean_plan.clean(rows, feed, clock, per_load_null_keys=per_load_null_keys)

    def begin_replacing():
        lake.storage.touch(unfinished, "replacing partitions")
        if feed.name == INVENTORY.name:
            lake.storage.touch(_health_note(lake))

    result = upsert(
        lake.spark, lake.current_version("silver", feed.name), feed.silver_schema(), batch, feed.key,
        feed.date_column, date_in_key=feed.date_column in feed.key,
        staging_dir=lake.state_dir("staging"), prune=prune,
        before_replacing=begin_replacing,
    )
    lake.storage.touch(unfinished)
    return result


def merge_after(
    lake, feed: Feed | str, cutoff: dt.datetime | None, clock: dt.datetime,
    prune: bool = True, per_load_null_keys: bool = False,
) -> int:
    """Merge Bronze rows loaded after `cutoff` into Silver; returns the merged batch size.

    Skipped (0) when no row was loaded after the cutoff.  The inventory merge reads and
    rewrites only partitions dated at or after the batch's earliest date.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    if not lake.has_table("silver", feed.name):
        bootstrap_silver(lake, feed, cutoff, clock)
    newest, rows = newest_mark(lake, feed), lake.bronze(feed)
    if cutoff is not None:
        rows = rows.where(F.col("_loaded_at") > timestamp_literal(cutoff))
    merged = merge_rows(lake, feed, rows, clock, prune, per_load_null_keys).merged
    if merged or merged_mark(lake, feed) is None:
        set_merged_mark(lake, feed, newest)
    return merged


def merge_pending(lake, feed: Feed | str, clock: dt.datetime) -> int:
    """Merge the loads that Silver does not hold yet; returns the merged batch size."""
    return _merge_pending(lake, feed, clock).merged


def _merge_pending(lake, feed: Feed | str, clock: dt.datetime) -> UpsertResult:
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    if not lake.has_table("silver", feed.name):
        bootstrap_silver(lake, feed, None, clock)
    newest = newest_mark(lake, feed)
    result = merge_rows(lake, feed, pending_rows(lake, feed), clock)
    set_merged_mark(lake, feed, newest)
    return result


def _health_note(lake) -> str:
    """Where the lake notes which tables the inventory mart was made from; empty once stock changes."""
    return f"{lake.state_dir('merged')}/inventory-health.txt"


def _write_gold(lake, merged: dict, stock_dates: list | None = None, noted: str | None = None) -> DataFrame:
    """Refresh the marts and report the rows of all Silver and Gold tables.

    The inventory mart keeps all but `stock_dates` if it was made, as `noted` before the merge, from the same
    stock, shops and products as there are now.
    """
    silver = {f: clean_plan.silver(lake, f) for f in FEED_NAMES}  # Listing a table's many dates takes long: once is enough.

    def sources() -> str:
        return " ".join(str(lake.current_version(*table)) for table in (("silver", "inventory"), ("gold", "inventory_health")))

    looks = " ".join((
        marts.fingerprint(silver["store"], marts.HEALTH_SHOP_COLUMNS), marts.fingerprint(silver["product"], marts.HEALTH_PRODUCT_COLUMNS)
    ))
    gold = marts.write_marts(
        lake, silver["transactions"], silver["inventory"], silver["store"], silver["product"],
        stock_dates if noted == f"{sources()} {looks}" else None,
    )
    lake.storage.touch(_health_note(lake), f"{sources()} {looks}")
    rows = [("silver", f, silver[f].count(), merged.get(f, 0)) for f in FEED_NAMES]
    for g in GOLD_TABLES:
        rows.append(("gold", g, gold[g].count(), 0))
    return lake.spark.createDataFrame(rows, REFRESH_SCHEMA)


def incremental_refresh(lake, cutoff: dt.datetime | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Merge new fact rows, rebuild both dimensions, then refresh all three marts.

    New are the loads that each feed's mark does not cover, or, with `cutoff`, all rows loaded
    after it.  The sales marts are rebuilt even when both merges are skipped; the inventory mart is
    written only for the stock dates that the merge touched, unless shops or products changed.
    """
    from tillroll.session import utc_now

    clock = clock or utc_now()
    merged, stock_dates, noted = {}, None, lake.storage.read_text(_health_note(lake))
    for feed in (TRANSACTIONS, INVENTORY):
        if cutoff is None:
            result = _merge_pending(lake, feed, clock)
            merged[feed.name], stock_dates = result.merged, result.partitions_rewritten
        else:
            merged[feed.name] = merge_after(lake, feed, cutoff, clock)
    for name in ("product", "store"):
        clean_plan.rebuild_silver(lake, name, clock)
    return _write_gold(lake, merged, stock_dates, noted)


def full_rebuild(lake, clock: dt.datetime | None = None) -> DataFrame:
    """Rebuild all four Silver tables from all of Bronze, then the marts; reset the feeds."""
    from tillroll.session import utc_now

    clock = clock or utc_now()
    marks = {feed: newest_mark(lake, feed) for feed in (TRANSACTIONS, INVENTORY)}
    for name in FEED_NAMES:
        clean_plan.rebuild_silver(lake, name, clock)
    report = _write_gold(lake, {})
    for feed, mark in marks.items():
        set_merged_mark(lake, feed, mark)
    return report


# --------------------------------------------------------- scheduled runs
def daily_run(lake, run_time: dt.datetime | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Bronze load of new files and the day's snapshots, then the Silver and Gold refresh.

    `run_time` is wall-clock time in the business zone, by default now.
    """
    from tillroll.session import business_time, utc_now

    clock = clock or utc_now()
    run_time = run_time or business_time()
    just_before = run_time - dt.timedelta(microseconds=1)
    for feed in (TRANSACTIONS, INVENTORY):
        if not lake.has_table("silver", feed.name):
            bootstrap_silver(lake, feed, just_before, clock)
            set_merged_mark(lake, feed, newest_mark(lake, feed, until=just_before))
    bronze_plan.daily_bronze_load(lake, run_time, "PRIMARY")
    refreshed = incremental_refresh(lake, None, clock)
    rows = [("bronze", f, lake.bronze(f).count()) for f in FEED_NAMES]
    rows.append(("log", "run_log", lake.run_log().count()))
    layered = lake.spark.createDataFrame(rows, "layer string, table_name string, rows bigint")
    return layered.unionByName(refreshed.select("layer", "table_name", "rows"))


def recovery_run(lake, run_time: dt.datetime | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Fallback load when the primary failed, rebuild after a successful fallback, digest
    when nothing succeeded that day.  `run_time` is business-zone time, by default now."""
    from tillroll.session import business_time, utc_now

    clock = clock or utc_now()
    run_time = run_time or business_time()
    day = run_time.date()
    logged = bronze_plan.catch_up_load(lake, run_time)
    fallback_ran = logged.limit(1).count() > 0
    decision = runlog.run_decisions(lake.run_log(), day, day).first()
    rebuilt = bool(decision["fallback_success"])
    if rebuilt:
        full_rebuild(lake, clock)
    alert = bool(decision["needs_alert"])
    subject = body = None
    if alert:
        digest = runlog.failure_digest(lake.run_log(), day, day).first()
        subject, body = digest["subject"], digest["body"]
    return lake.spark.createDataFrame(
        [(day, fallback_ran, rebuilt, alert, subject, body)],
        "run_date date, fallback_ran boolean, rebuilt boolean, alert boolean, subject string, body string",
    )
