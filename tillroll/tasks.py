"""Ready-to-run tasks: each takes a session and a folder of existing tables.

A task opens a fresh lake over the folder (its tables are read in place, never
written), runs one job end to end with the real clock, writes what the job writes
into the lake's own folder under ``spark.checkpoint.dir`` and returns the job's
result as a DataFrame.  They are the command-line and scheduler entry points of the
library; the jobs themselves live in ``tillroll.plans`` and ``tillroll.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import clean as clean_plan
from tillroll.plans import marts
from tillroll.session import business_time, new_workspace, utc_now
from tillroll.sources.lake import Lake


def open_lake(spark: SparkSession, tables_dir: str) -> Lake:
    """A new lake in a fresh work folder, reading existing tables from `tables_dir`."""
    return Lake(spark, new_workspace(spark), inputs=tables_dir)


def _silver(lake: Lake, *feeds, clock=None) -> dict[str, DataFrame]:
    clock = clock or utc_now()
    return {f: clean_plan.rebuild_silver(lake, f, clock) for f in feeds}


# ------------------------------------------------------------------ Silver
def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver transactions rebuilt from all of Bronze."""
    return _silver(open_lake(spark, tables_dir), "transactions")["transactions"]


def clean_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver inventory rebuilt from all of Bronze, partitioned by stock date."""
    return _silver(open_lake(spark, tables_dir), "inventory")["inventory"]


def clean_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver product rebuilt from all Bronze catalogue rows."""
    return _silver(open_lake(spark, tables_dir), "product")["product"]


def clean_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver store rebuilt from all Bronze shop rows."""
    return _silver(open_lake(spark, tables_dir), "store")["store"]


# -------------------------------------------------------------------- Gold
def daily_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sales mart over fully rebuilt Silver transactions and store."""
    lake = open_lake(spark, tables_dir)
    s = _silver(lake, "transactions", "store")
    return lake.replace_table("gold", "daily_sales_summary", marts.daily_sales_summary(s["transactions"], s["store"]))


def product_sales_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product sales mart over fully rebuilt Silver transactions and product."""
    lake = open_lake(spark, tables_dir)
    s = _silver(lake, "transactions", "product")
    return lake.replace_table(
        "gold", "product_sales_performance", marts.product_sales_performance(s["transactions"], s["product"])
    )


def inventory_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory health mart over fully rebuilt Silver inventory, store and product."""
    lake = open_lake(spark, tables_dir)
    s = _silver(lake, "inventory", "store", "product")
    health = marts.health_to_write(s["inventory"], s["store"], s["product"])
    return lake.replace_table("gold", "inventory_health", health, "inventory_date")


# ------------------------------------------------------------ parameters
def second_latest_load(lake: Lake, feed: str):
    """Default cutoff: the second-newest distinct load time of a Bronze table."""
    from pyspark.sql import functions as F

    rows = lake.bronze(feed).select("_loaded_at").distinct().orderBy(F.desc("_loaded_at")).limit(2).collect()
    return rows[-1][0] if len(rows) == 2 else None


def newest_landed_day(lake: Lake, feed_label: str | None = None):
    """Latest file date in the landing listing (optionally of one feed)."""
    from pyspark.sql import functions as F

    files = lake.landing_files()
    if feed_label:
        files = files.where(F.col("feed") == feed_label)
    return files.agg(F.max("file_date").alias("d")).first()["d"]


def _at(day, hh: int, mm: int):
    import datetime as dt

    return dt.datetime.combine(day, dt.time(hh, mm))


def _clean_all(lake: Lake, clock=None) -> dict[str, DataFrame]:
    clock = clock or utc_now()
    return {f: clean_plan.clean(lake.bronze(f), f, clock) for f in ("transactions", "inventory", "product", "store")}


# ------------------------------------------------------------ validation
def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table and layer after a full rebuild, with distinct keys for Bronze and Silver."""
    from tillroll.plans import checks

    lake = open_lake(spark, tables_dir)
    silver = _clean_all(lake)
    gold = {
        "daily_sales_summary": marts.daily_sales_summary(silver["transactions"], silver["store"]),
        "product_sales_performance": marts.product_sales_performance(silver["transactions"], silver["product"]),
        "inventory_health": marts.inventory_health(silver["inventory"], silver["store"], silver["product"]),
    }
    bronze = {f: lake.bronze(f) for f in silver}
    return checks.table_row_counts(bronze, silver, gold)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key groups occurring on more than one Bronze row."""
    from tillroll.plans import checks

    lake = open_lake(spark, tables_dir)
    return checks.duplicate_keys({f: lake.bronze(f) for f in checks.FEED_ORDER})


def value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per store status and perimeter value of Silver store."""
    from tillroll.plans import checks

    lake = open_lake(spark, tables_dir)
    return checks.value_distribution(clean_plan.clean(lake.bronze("store"), "store", utc_now()))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date span and row counts of both Silver fact tables."""
    from tillroll.plans import checks

    lake = open_lake(spark, tables_dir)
    s = _clean_all(lake)
    return checks.high_water_mark(s["transactions"], s["inventory"])


def shifted_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows loaded shifted from the old file layout, per source file."""
    from tillroll.plans import checks

    return checks.shifted_store_rows(open_lake(spark, tables_dir).bronze("store"))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure counts and rates of every Silver quality flag."""
    from tillroll.plans import checks

    return checks.quality_summary(_clean_all(open_lake(spark, tables_dir)))


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver fact rows held out of marts by their quality gates."""
    from tillroll.plans import checks

    s = _clean_all(open_lake(spark, tables_dir))
    return checks.quarantined_rows(s["transactions"], s["inventory"])


def missing_business_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dates without rows inside each Silver fact table's date span."""
    from tillroll.plans import checks

    s = _clean_all(open_lake(spark, tables_dir))
    return checks.missing_business_dates(s["transactions"], s["inventory"])


def orphan_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs sold but missing from the product catalogue."""
    from tillroll.plans import checks

    s = _clean_all(open_lake(spark, tables_dir))
    return checks.orphan_skus(s["transactions"], s["product"])


def negative_stock_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, Silver stock rows with negative or missing on-hand quantity."""
    from tillroll.plans import checks

    s = _clean_all(open_lake(spark, tables_dir))
    return checks.negative_stock_by_store(s["inventory"])


def padded_store_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop ids that collide once padded to three characters, and the lines they attract."""
    from tillroll.plans import checks

    s = _clean_all(open_lake(spark, tables_dir))
    return checks.padded_store_collisions(s["store"], s["transactions"])


def store_id_width_collisions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops and sales lines that share a padded id, for ids of three and of four characters."""
    from tillroll.plans import checks

    lake = open_lake(spark, tables_dir)
    store, sold = (clean_plan.clean(lake.bronze(f), f, utc_now()) for f in ("store", "transactions"))
    return checks.store_id_width_collisions(store, sold)


def late_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Bronze fact file, rows older than the file's own business day."""
    from tillroll.plans import checks

    lake = open_lake(spark, tables_dir)
    return checks.late_fact_rows(lake.bronze("transactions"), lake.bronze("inventory"))


def transaction_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction lines re-sent with changed values."""
    from tillroll.plans import checks

    lake = open_lake(spark, tables_dir)
    bronze = lake.bronze("transactions")
    return checks.transaction_corrections(bronze, clean_plan.clean(bronze, "transactions", utc_now()))


def daily_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date and flag, failures of both Silver fact tables."""
    from tillroll.plans import checks

    s = _clean_all(open_lake(spark, tables_dir))
    return checks.daily_quality_scorecard(s["transactions"], s["inventory"])


def file_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Bronze table and source file: rows, load times and landing listing."""
    from tillroll.plans import checks

    lake = open_lake(spark, tables_dir)
    return checks.file_load_audit({f: lake.bronze(f) for f in checks.FEED_ORDER}, lake.landing_files())


def load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from first arrival to load for every landed file present in Bronze."""
    from tillroll.plans import checks

    lake = open_lake(spark, tables_dir)
    return checks.load_latency(lake.landing_files(), {f: lake.bronze(f) for f in checks.FEED_ORDER})


# ------------------------------------------------------------- dashboard
def _daily_and_store(lake: Lake):
    clock = utc_now()
    tx = clean_plan.clean(lake.bronze("transactions"), "transactions", clock)
    store = clean_plan.clean(lake.bronze("store"), "store", clock)
    return marts.daily_sales_summary(tx, store), store


def _performance(lake: Lake):
    clock = utc_now()
    tx = clean_plan.clean(lake.bronze("transactions"), "transactions", clock)
    product = clean_plan.clean(lake.bronze("product"), "product", clock)
    return marts.product_sales_performance(tx, product)


def _health(lake: Lake):
    s = _clean_all(lake)
    return marts.inventory_health(s["inventory"], s["store"], s["product"])


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard KPI row over all dates."""
    from tillroll.plans import dashboard

    daily, store = _daily_and_store(open_lake(spark, tables_dir))
    return dashboard.kpi_summary(daily, store)


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, profit and units per day."""
    from tillroll.plans import dashboard

    daily, _ = _daily_and_store(open_lake(spark, tables_dir))
    return dashboard.revenue_trend(daily, "day")


def top_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten shops with the highest revenue over all dates."""
    from tillroll.plans import dashboard

    daily, _ = _daily_and_store(open_lake(spark, tables_dir))
    return dashboard.top_stores(daily, 10)


def top_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten brands with the most units over all dates."""
    from tillroll.plans import dashboard

    return dashboard.top_brands(_performance(open_lake(spark, tables_dir)), 10)


def stock_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-stock and low-stock shares on the latest stock date."""
    from tillroll.plans import dashboard

    lake = open_lake(spark, tables_dir)
    return dashboard.stock_shares(_health(lake), marts.latest_stock_day(lake.bronze("inventory")))


def stock_status_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock status counts per stock date."""
    from tillroll.plans import dashboard

    return dashboard.stock_status_trend(_health(open_lake(spark, tables_dir)))


def revenue_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per region and country."""
    from tillroll.plans import dashboard

    daily, _ = _daily_and_store(open_lake(spark, tables_dir))
    return dashboard.revenue_by_region_month(daily)


def department_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly margin per division and department."""
    from tillroll.plans import dashboard

    return dashboard.department_margin(_performance(open_lake(spark, tables_dir)))


def like_for_like_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of like-for-like shops over the latest 28 days against a year earlier."""
    from tillroll.plans import dashboard

    daily, store = _daily_and_store(open_lake(spark, tables_dir))
    return dashboard.like_for_like_growth(daily, store)


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date, the revenue gap between the two sales marts and its causes."""
    from tillroll.plans import dashboard

    lake = open_lake(spark, tables_dir)
    s = _clean_all(lake)
    daily = marts.daily_sales_summary(s["transactions"], s["store"])
    perf = marts.product_sales_performance(s["transactions"], s["product"])
    return dashboard.mart_reconciliation(daily, perf, s["transactions"])


def freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest load attempt and latest sales date."""
    from tillroll.plans import dashboard

    lake = open_lake(spark, tables_dir)
    daily, _ = _daily_and_store(lake)
    return dashboard.freshness(spark, lake.run_log(), daily)


def operations_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables and rows per layer with the latest load attempt."""
    from tillroll.plans import dashboard

    lake = open_lake(spark, tables_dir)
    counts = table_row_counts(spark, tables_dir)
    return dashboard.operations_panel(spark, counts, lake.run_log())


# ------------------------------------------------------------- sketches
def approx_distinct_skus_per_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct SKUs per selling shop and date."""
    from tillroll.operators import sketches

    lake = open_lake(spark, tables_dir)
    return sketches.distinct_skus_per_store_day(clean_plan.clean(lake.bronze("transactions"), "transactions", utc_now()))


def approx_line_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate line revenue quantiles per selling shop."""
    from tillroll.operators import sketches

    lake = open_lake(spark, tables_dir)
    return sketches.line_amount_quantiles(clean_plan.clean(lake.bronze("transactions"), "transactions", utc_now()))


def approx_task_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile run time per task."""
    from tillroll.plans import runlog

    return runlog.task_duration_percentiles(open_lake(spark, tables_dir).task_history())


# --------------------------------------------------------------- run log
def runs_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-log rows of the latest day with runs."""
    from pyspark.sql import functions as F

    from tillroll.plans import runlog

    log = open_lake(spark, tables_dir).run_log()
    day = log.agg(F.max(F.to_date("run_timestamp")).alias("d")).first()["d"]
    return runlog.runs_on(log, day)


def run_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, whether fallback, rebuild and alert are needed."""
    from tillroll.plans import runlog

    return runlog.run_decisions(open_lake(spark, tables_dir).run_log())


def failure_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert subject and body for every day without a successful load."""
    from tillroll.plans import runlog

    return runlog.failure_digest(open_lake(spark, tables_dir).run_log())


def recent_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five newest load attempts."""
    from tillroll.plans import runlog

    return runlog.recent_runs(open_lake(spark, tables_dir).run_log(), 5)


def step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent executions of the inventory merge task with their durations."""
    from tillroll.plans import runlog

    return runlog.step_durations(open_lake(spark, tables_dir).task_history())


def snapshot_size_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension sizes per run and their change since the previous run."""
    from tillroll.plans import runlog

    return runlog.snapshot_size_trend(open_lake(spark, tables_dir).run_log())


def task_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scheduled task, executions by state and run times."""
    from tillroll.plans import runlog

    return runlog.task_failure_summary(open_lake(spark, tables_dir).task_history())


# ------------------------------------------------------------- landing
def scan_delimited_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed data line split into fields."""
    from tillroll.sources import landing

    return landing.scan_lines(open_lake(spark, tables_dir).landing_lines())


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that cannot load, with the first failing column."""
    from tillroll.sources import landing

    lake = open_lake(spark, tables_dir)
    return landing.reject_report(lake.landing_files(), lake.landing_lines())


def reject_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per feed, file date and failing column, archived files included."""
    from tillroll.sources import landing

    lake = open_lake(spark, tables_dir)
    return landing.reject_trend(lake.landing_files(), landing.with_archive(lake.landing_lines(), lake.archive_lines()))


def file_arrival_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and file date, landed files and a status."""
    from tillroll.plans import bronze

    return bronze.file_arrival_check(open_lake(spark, tables_dir).landing_files())


def resolve_like_store_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's like-for-like anchor shop through the comparable-shop pointers."""
    from tillroll.plans import stores

    lake = open_lake(spark, tables_dir)
    return stores.resolve_like_store_chains(clean_plan.clean(lake.bronze("store"), "store", utc_now()))


def store_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops the newest store file adds, drops or changes against Silver store."""
    from tillroll.plans import bronze

    lake = open_lake(spark, tables_dir)
    return bronze.store_snapshot_diff(lake, newest_landed_day(lake, "Store"), utc_now())


# ------------------------------------------------------------ Bronze loads
def ingest_new_transaction_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append landed transaction files never loaded before."""
    from tillroll.plans import bronze

    return bronze.ingest_new_files(open_lake(spark, tables_dir), "transactions", business_time())


def ingest_new_inventory_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append landed inventory files never loaded before."""
    from tillroll.plans import bronze

    return bronze.ingest_new_files(open_lake(spark, tables_dir), "inventory", business_time())


def swap_product_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swap Bronze product to the newest product file when it yields rows."""
    from tillroll.plans import bronze

    lake = open_lake(spark, tables_dir)
    return bronze.swap_snapshot(lake, "product", newest_landed_day(lake, "Product"), business_time())[1]


def swap_store_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swap Bronze store to the newest store file when it yields rows."""
    from tillroll.plans import bronze

    lake = open_lake(spark, tables_dir)
    return bronze.swap_snapshot(lake, "store", newest_landed_day(lake, "Store"), business_time())[1]


def backfill_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace Bronze transactions with every landed transaction file, then rebuild Silver and the marts."""
    from tillroll.plans import bronze
    from tillroll.plans.refresh import full_rebuild

    lake = open_lake(spark, tables_dir)
    out = bronze.backfill(lake, "transactions", business_time())
    full_rebuild(lake)
    return out


def backfill_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace Bronze inventory with every landed inventory file, then rebuild Silver and the marts."""
    from tillroll.plans import bronze
    from tillroll.plans.refresh import full_rebuild

    lake = open_lake(spark, tables_dir)
    out = bronze.backfill(lake, "inventory", business_time())
    full_rebuild(lake)
    return out


def daily_bronze_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The primary Bronze load for the newest landed day at 12:30."""
    from tillroll.plans import bronze

    lake = open_lake(spark, tables_dir)
    return bronze.daily_bronze_load(lake, _at(newest_landed_day(lake), 12, 30), "PRIMARY")


def catch_up_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fallback load for the newest landed day at 16:00, when the primary did not succeed."""
    from tillroll.plans import bronze

    lake = open_lake(spark, tables_dir)
    return bronze.catch_up_load(lake, _at(newest_landed_day(lake), 16, 0))


def dimension_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload both dimensions from the newest landed day's files."""
    from tillroll.plans import bronze

    lake = open_lake(spark, tables_dir)
    return bronze.dimension_repair(lake, newest_landed_day(lake), business_time())


def run_missed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run for every day since the latest logged one."""
    from tillroll.plans import recovery

    return recovery.run_missed_days(open_lake(spark, tables_dir))


def rebuild_lake_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tables rebuilt from landed and archived files alone."""
    from tillroll.plans import recovery

    return recovery.rebuild_from_landing(open_lake(spark, tables_dir))


# ------------------------------------------------------------ Silver merges
def upsert_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver transactions as of the second-newest load, merged with the newest load."""
    from tillroll.plans import refresh

    lake = open_lake(spark, tables_dir)
    refresh.merge_after(lake, "transactions", second_latest_load(lake, "transactions"), utc_now())
    return clean_plan.silver(lake, "transactions")


def upsert_inventory_pruned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver inventory as of the second-newest load, merged with the newest load, date-pruned."""
    from tillroll.plans import refresh

    lake = open_lake(spark, tables_dir)
    refresh.merge_after(lake, "inventory", second_latest_load(lake, "inventory"), utc_now())
    return clean_plan.silver(lake, "inventory")


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh after the newest load: merge it, rebuild dimensions and marts."""
    from tillroll.plans import refresh

    lake = open_lake(spark, tables_dir)
    cutoffs = [c for c in (second_latest_load(lake, "transactions"), second_latest_load(lake, "inventory")) if c]
    return refresh.incremental_refresh(lake, max(cutoffs) if cutoffs else None, utc_now())


def full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every Silver and Gold table from all of Bronze."""
    from tillroll.plans import refresh

    return refresh.full_rebuild(open_lake(spark, tables_dir), utc_now())


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled daily run for the newest landed day at 12:30."""
    from tillroll.plans import refresh

    lake = open_lake(spark, tables_dir)
    return refresh.daily_run(lake, _at(newest_landed_day(lake), 12, 30), utc_now())


def recovery_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The afternoon recovery run for the newest landed day at 16:00."""
    from tillroll.plans import refresh

    lake = open_lake(spark, tables_dir)
    return refresh.recovery_run(lake, _at(newest_landed_day(lake), 16, 0), utc_now())


def merge_property_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental against rebuilt, pruned against unpruned, and replayed merges."""
    from tillroll.plans import properties

    return properties.merge_property_check(spark, tables_dir)


def incremental_inventory_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory health refreshed for only the dates the newest load touched."""
    from tillroll.plans import properties

    lake = open_lake(spark, tables_dir)
    return properties.incremental_inventory_health(lake, second_latest_load(lake, "inventory"), utc_now())


# ------------------------------------------------------------- streaming
def stream_transaction_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction files loaded by the landing stream."""
    from pyspark.sql import functions as F

    from tillroll.functions.columns import timestamp_literal
    from tillroll.streaming.files import stream_files

    lake = open_lake(spark, tables_dir)
    start = utc_now()
    stream_files(lake, "transactions")
    return lake.bronze("transactions").where(F.col("_loaded_at") >= timestamp_literal(start))


def stream_inventory_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory files loaded by the landing stream."""
    from pyspark.sql import functions as F

    from tillroll.functions.columns import timestamp_literal
    from tillroll.streaming.files import stream_files

    lake = open_lake(spark, tables_dir)
    start = utc_now()
    stream_files(lake, "inventory")
    return lake.bronze("inventory").where(F.col("_loaded_at") >= timestamp_literal(start))


def stream_transactions_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver transactions kept by the Bronze change stream."""
    from tillroll.streaming.silver import stream_to_silver

    lake = open_lake(spark, tables_dir)
    stream_to_silver(lake, "transactions")
    return clean_plan.silver(lake, "transactions")


def stream_inventory_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver inventory kept by the Bronze change stream."""
    from tillroll.streaming.silver import stream_to_silver

    lake = open_lake(spark, tables_dir)
    stream_to_silver(lake, "inventory")
    return clean_plan.silver(lake, "inventory")


def streaming_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sales mart kept current by the transaction change stream."""
    from tillroll.streaming.sales import stream_daily_sales

    return stream_daily_sales(open_lake(spark, tables_dir))


# --------------------------------------------------------- merchandising
def stock_cover_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of stock left per shop and SKU on the latest stock date."""
    from tillroll.plans import merchandising

    lake = open_lake(spark, tables_dir)
    s = _clean_all(lake)
    health = marts.inventory_health(s["inventory"], s["store"], s["product"])
    return merchandising.stock_cover_days(s["transactions"], health, marts.latest_stock_day(lake.bronze("inventory")))


def return_rate_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly return rates per division and department."""
    from tillroll.plans import merchandising

    lake = open_lake(spark, tables_dir)
    s = _clean_all(lake)
    return merchandising.return_rate_by_department(s["transactions"], s["product"])


def stock_movement_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock changes that receipts and sales since the previous count don't explain."""
    from tillroll.plans import merchandising

    lake = open_lake(spark, tables_dir)
    return merchandising.stock_movement_check(_stock_by_shop(lake), *_cleaned(lake, "transactions"), rows=lake.bronze("inventory").count())


def shop_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's daily revenue for the next four weeks, with the last four as a check."""
    from tillroll.plans import merchandising

    sold = clean_plan.clean(open_lake(spark, tables_dir).bronze("transactions"), "transactions", utc_now())
    return merchandising.shop_revenue_forecast(sold)


def _cleaned(lake: Lake, *feeds: str) -> list[DataFrame]:
    return [clean_plan.clean(lake.bronze(feed), feed, utc_now()) for feed in feeds]


def _stock_by_shop(lake: Lake) -> DataFrame:
    """Cleaned stock rows, those of each SKU and shop in one partition."""
    return clean_plan.clean(lake.bronze("inventory"), "inventory", utc_now(), dealt_by=("sku_id", "store_id"))


def skus_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of SKUs that at least two transactions hold together."""
    from tillroll.plans import baskets

    return baskets.skus_bought_together(*_cleaned(open_lake(spark, tables_dir), "transactions"))


def average_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and revenue per transaction of every month, per shop and for the chain."""
    from tillroll.plans import baskets

    lake = open_lake(spark, tables_dir)
    baskets.write_basket_parts(lake, *_cleaned(lake, "transactions"))
    return baskets.average_basket(lake)


def sales_as_of_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line with the catalogue as it was on its date."""
    from tillroll.plans import catalogue

    lake = open_lake(spark, tables_dir)
    return catalogue.sales_as_of_catalogue(*_cleaned(lake, "transactions"), lake.bronze_history("product"))


def orphan_sku_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue SKUs one typing error away from those sold but missing."""
    from tillroll.plans import catalogue

    return catalogue.orphan_sku_matches(*_cleaned(open_lake(spark, tables_dir), "transactions", "product"))


def unusual_daily_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops and dates with far more or fewer sales lines than usual for the weekday."""
    from tillroll.plans import checks

    return checks.unusual_daily_volumes(*_cleaned(open_lake(spark, tables_dir), "transactions"))


def stream_missing_file_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alarm per feed and day whose file hadn't landed by 12:30."""
    from tillroll.streaming.alarms import replay_alarms

    return replay_alarms(open_lake(spark, tables_dir))


def stream_inventory_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory health mart kept current by the inventory change stream."""
    from tillroll.streaming.inventory import stream_inventory_health as run

    return run(open_lake(spark, tables_dir))


def stock_transfer_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock moves from shops with units to spare to shops about to run out."""
    from tillroll.plans import merchandising

    lake = open_lake(spark, tables_dir)
    stock = _stock_by_shop(lake)
    day = merchandising.latest_counted_day(stock, lake.bronze("inventory"))
    return merchandising.stock_transfer_plan(stock, *_cleaned(lake, "transactions"), day=day)


def restated_sales_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each load changed in the revenue and units of each sales day."""
    from tillroll.plans import corrections

    return corrections.restated_sales_days(open_lake(spark, tables_dir).bronze("transactions"))


def withdraw_fact_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the latest file of each fact table out of Bronze, Silver and the marts."""
    from tillroll.plans import corrections

    return corrections.withdraw_fact_files(open_lake(spark, tables_dir))
