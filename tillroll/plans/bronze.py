"""Bronze loads: new fact files, dated dimension snapshots, backfills and the daily run.

Fact feeds append only files never loaded before; a file's lines are parsed on the
executors and each load lands in its own folder.  Dimension feeds replace the whole
table with the run date's snapshot, but only when that file yields rows.
"""

from __future__ import annotations

import datetime as dt
import traceback
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import date_literal
from tillroll.plans import clean as clean_plan
from tillroll.schemas import FEEDS, INVENTORY, PRODUCT, RUN_LOG_SCHEMA, STORE, TRANSACTIONS, Feed
from tillroll.sources import landing


def _feed(feed) -> Feed:
    return FEEDS[feed] if isinstance(feed, str) else feed


def _stage(lake, df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new staging folder of this run and read it back."""
    path = f"{lake.state_dir('staging')}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return lake.spark.read.schema(df.schema).parquet(path)


def load_new_files(lake, feed: Feed, listed: DataFrame, loaded_at: dt.datetime) -> tuple[DataFrame, DataFrame] | None:
    """Append the files among `listed` that were never loaded before as one load; None if there are none.

    Returns their paths and parsed lines.  Rejected lines are set aside with the load.  The load history names every
    file taken, so one without an accepted line is not read again either.
    """
    new = landing.feed_files(listed, feed).join(lake.loaded_paths(feed), "file_path", "left_anti")
    new = _stage(lake, new, f"new-{feed.name}")
    if new.isEmpty():
        return None
    parsed = _stage(lake, landing.parse_lines(lake.lines_of(new), feed), f"parsed-{feed.name}")
    lake.append_bronze(feed, landing.accepted_rows(parsed, feed, loaded_at), new, landing.rejected_rows(parsed, feed))
    return new, parsed


def ingest_new_files(lake, feed, loaded_at: dt.datetime) -> DataFrame:
    """Append the feed's landed files never loaded before; returns the appended rows.

    A run with no new files writes nothing.
    """
    feed = _feed(feed)
    loaded = load_new_files(lake, feed, lake.landing_files(), loaded_at)
    if loaded is None:
        return lake.spark.createDataFrame([], feed.bronze_schema())
    return landing.accepted_rows(loaded[1], feed, loaded_at)


def snapshot_lines(lake, feed: Feed, day: dt.date) -> DataFrame:
    """Parsed lines of the feed's file for `day` (none when it is absent), staged."""
    path = landing.dated_file_path(feed, day)
    lines = lake.lines_of(lake.spark.createDataFrame([(path,)], "file_path string")).where(F.col("file_path") == path)
    return _stage(lake, landing.parse_lines(lines, feed), f"snapshot-{feed.name}")


def snapshot_rows(lake, feed, day: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """Accepted rows of the feed's file for `day`, as Bronze rows (empty when absent)."""
    feed = _feed(feed)
    return landing.accepted_rows(snapshot_lines(lake, feed, day), feed, loaded_at)


def swap_snapshot(lake, feed, day: dt.date, loaded_at: dt.datetime) -> tuple[bool, DataFrame]:
    """Replace a Bronze dimension with the run date's snapshot when it yields rows.

    The new snapshot is staged completely first; an absent, header-only or wholly
    rejected file leaves the table as it is.  Returns (swapped, the table afterwards).
    """
    feed = _feed(feed)
    return use_snapshot(lake, feed, snapshot_lines(lake, feed, day), loaded_at)


def use_snapshot(lake, feed: Feed, parsed: DataFrame, loaded_at: dt.datetime) -> tuple[bool, DataFrame]:
    """Make the accepted ones of a snapshot's staged lines the whole Bronze dimension, unless there are none."""
    rows = landing.accepted_rows(parsed, feed, loaded_at)
    if rows.isEmpty():
        return False, lake.bronze(feed)
    return True, lake.replace_bronze(feed, rows, rejects=landing.rejected_rows(parsed, feed))


LOAD_REPORT = "file_path string, feed string, outcome string, rows_loaded bigint, rows_rejected bigint"


def load_landing_folder(lake, run_time: dt.datetime) -> DataFrame:
    """The day's Bronze load, reported file by file.

    Fact files never loaded before are appended; the snapshots of the run date replace their
    tables if they yield rows.  ``outcome`` is LOADED, EMPTY (no accepted line) or SKIPPED
    (a fact file loaded before, or a snapshot of another day).  Each feed loads whole or not at all,
    so a run that stopped halfway can be repeated: what it finished is skipped, the rest loads.
    """
    listed = _stage(lake, lake.landing_files(), "listing")
    report = lake.spark.createDataFrame([], LOAD_REPORT)
    for feed in FEEDS.values():
        files = landing.feed_files(listed, feed)
        if feed.fact:
            taken, parsed = load_new_files(lake, feed, listed, run_time) or (files.limit(0), None)
        else:
            taken = files.where(F.col("file_path") == landing.dated_file_path(feed, run_time.date()))
            parsed = snapshot_lines(lake, feed, run_time.date())
            use_snapshot(lake, feed, parsed, run_time)
        report = report.unionByName(_file_outcomes(files, taken, parsed, feed))
    return report


def _file_outcomes(files: DataFrame, taken: DataFrame, parsed: DataFrame | None, feed: Feed) -> DataFrame:
    rows, rejected = F.coalesce("rows_loaded", F.lit(0)), F.coalesce("rows_rejected", F.lit(0))
    if parsed is None:
        counts = files.select("file_path", F.lit(0).alias("rows_loaded"), F.lit(0).alias("rows_rejected"))
    else:
        counts = parsed.groupBy("file_path").agg(
            F.count_if(F.col("bad_column").isNull()).alias("rows_loaded"), F.count_if(F.col("bad_column").isNotNull()).alias("rows_rejected")
        )
    outcome = F.when(F.col("taken").isNull(), "SKIPPED").when(rows > 0, "LOADED").otherwise("EMPTY")
    return files.join(taken.withColumn("taken", F.lit(True)), "file_path", "left").join(counts, "file_path", "left").select(
        "file_path", F.lit(feed.file_label).alias("feed"), outcome.alias("outcome"),
        rows.cast("bigint").alias("rows_loaded"), rejected.cast("bigint").alias("rows_rejected"),
    )


def backfill(lake, feed, loaded_at: dt.datetime) -> DataFrame:
    """Replace a Bronze fact table with every landed file of the feed, loaded once each."""
    feed = _feed(feed)
    paths = landing.feed_files(lake.landing_files(), feed)
    parsed = _stage(lake, landing.parse_lines(lake.lines_of(paths), feed), f"backfill-{feed.name}")
    return lake.replace_bronze(feed, landing.accepted_rows(parsed, feed, loaded_at), paths, landing.rejected_rows(parsed, feed))


def bronze_counts(lake) -> dict[str, int]:
    return {name: lake.bronze(name).count() for name in ("transactions", "inventory", "product", "store")}


class MissingFiles(Exception):
    """The run date's files of some feeds have not landed."""


def require_dated_files(lake, day: dt.date) -> None:
    """Raise unless every feed has exactly one conforming file for `day`."""
    checked = file_arrival_check(lake.landing_files(), day, day).where(F.col("status") != "OK")
    problems = [f"{r.feed}: {r.status}" for r in checked.collect()]
    if problems:
        raise MissingFiles(f"files for {day.isoformat()} not as expected: " + ", ".join(problems))


def daily_bronze_load(lake, run_time: dt.datetime, run_type: str = "PRIMARY", require_files: bool = False) -> DataFrame:
    """Load new fact files and swap both snapshots for the run date, then log the attempt.

    Steps run in order with load time `run_time`; the first error stops the rest (steps
    already finished stay).  One run-log row is appended even on failure and returned.
    A missing file is not an error unless `require_files` is set, in which case the run
    fails before loading when any feed lacks exactly one conforming file for the day.
    """
    day = run_time.date()
    steps = [lambda: require_dated_files(lake, day)] if require_files else []
    steps += [
        lambda: ingest_new_files(lake, TRANSACTIONS, run_time),
        lambda: ingest_new_files(lake, INVENTORY, run_time),
        lambda: swap_snapshot(lake, PRODUCT, day, run_time),
        lambda: swap_snapshot(lake, STORE, day, run_time),
    ]
    error = None
    for step in steps:
        try:
            step()
        except Exception as exc:  # the run log records any failure of a step
            error = f"{type(exc).__name__}: {exc}\n{traceback.format_exc()}".strip()
            break
    try:
        counts = bronze_counts(lake)
    except Exception:
        counts = {k: None for k in ("transactions", "inventory", "product", "store")}
    last = lake.run_log().agg(F.max("run_id").alias("m")).first()["m"]
    row = (
        (last or 0) + 1, run_time, run_type, "FAILED" if error else "SUCCESS",
        counts["transactions"], counts["inventory"], counts["product"], counts["store"], error,
    )
    log_row = lake.spark.createDataFrame([row], RUN_LOG_SCHEMA)
    lake.append_run_log(log_row)
    return log_row


def primary_succeeded(lake, day: dt.date) -> bool:
    log = lake.run_log()
    hit = log.where(
        (F.to_date("run_timestamp") == date_literal(day)) & (F.col("run_type") == "PRIMARY") & (F.col("status") == "SUCCESS")
    )
    return hit.limit(1).count() > 0


def catch_up_load(lake, run_time: dt.datetime) -> DataFrame:
    """The daily load as FALLBACK, only when no PRIMARY run succeeded that day."""
    if primary_succeeded(lake, run_time.date()):
        return lake.spark.createDataFrame([], RUN_LOG_SCHEMA)
    return daily_bronze_load(lake, run_time, "FALLBACK")


def dimension_repair(lake, day: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """Reload product and store Bronze from one date's files and rebuild their Silver tables."""
    out = []
    files = lake.landing_files()
    for feed in (PRODUCT, STORE):
        path = landing.dated_file_path(feed, day)
        folder = f"{day.isoformat()}/{feed.file_label}/"
        found = files.where(F.col("file_path").startswith(folder)).select("file_path").distinct().count()
        staged = _stage(lake, snapshot_rows(lake, feed, day, loaded_at), f"repair-{feed.name}")
        rows = staged.count()
        swapped = found == 1 and rows > 0
        if swapped:
            lake.replace_bronze(feed, staged)
        silver = clean_plan.rebuild_silver(lake, feed, loaded_at)
        out.append((feed.file_label, path, found, rows, swapped, silver.count()))
    return lake.spark.createDataFrame(
        out, "feed string, file_path string, files_found bigint, rows_loaded bigint, swapped boolean, silver_rows bigint"
    )


ARRIVAL_CUTOFF = dt.time(12, 30)
_FOLDER = r"^(\d{4}-\d{2}-\d{2})/([^/]+)/([^/]+)$"


def file_arrival_check(files: DataFrame, d1: dt.date | None = None, d2: dt.date | None = None) -> DataFrame:
    """Per feed and calendar date: files landed, arrivals, late arrivals and a status."""
    if d1 is None or d2 is None:
        span = files.agg(F.min("file_date").alias("lo"), F.max("file_date").alias("hi")).first()
        d1, d2 = d1 or span["lo"], d2 or span["hi"]
    labels = [f.file_label for f in FEEDS.values()]
    spark = files.sparkSession
    schema = "feed string, file_date date, files bigint, arrivals bigint, late_arrivals bigint, status string"
    if d1 is None:
        return spark.createDataFrame([], schema)
    dated = files.select(
        F.try_to_date(F.regexp_extract("file_path", _FOLDER, 1), "yyyy-MM-dd").alias("file_date"),
        F.regexp_extract("file_path", _FOLDER, 2).alias("feed"),
        F.regexp_extract("file_path", _FOLDER, 3).alias("name"),
        "file_path", "arrived_at",
    ).where(F.col("feed").isin(*labels) & F.col("file_date").isNotNull())
    cutoff = F.timestamp_add("MINUTE", F.lit(ARRIVAL_CUTOFF.hour * 60 + ARRIVAL_CUTOFF.minute), F.col("file_date").cast("timestamp_ntz"))
    per_day = dated.groupBy("feed", "file_date").agg(
        F.count_distinct("file_path").alias("files"),
        F.count("*").alias("arrivals"),
        F.count_if(F.col("arrived_at") > cutoff).alias("late_arrivals"),
        F.min("name").alias("__name"),
    )
    calendar = spark.range(1).select(
        F.explode(F.array(*[F.lit(x) for x in labels])).alias("feed"),
        F.sequence(date_literal(d1), date_literal(d2)).alias("__days"),
    ).select("feed", F.explode("__days").alias("file_date"))
    joined = calendar.join(per_day, ["feed", "file_date"], "left")
    expected = F.concat(F.col("feed"), F.lit("_"), F.date_format("file_date", "yyyyMMdd"), F.lit(".csv"))
    files_n = F.coalesce(F.col("files"), F.lit(0))
    status = (
        F.when(files_n == 0, F.lit("MISSING"))
        .when((files_n == 1) & (F.col("__name") == expected), F.lit("OK"))
        .when(files_n == 1, F.lit("MISNAMED"))
        .otherwise(F.lit("EXTRA"))
    )
    return joined.select(
        "feed", "file_date", files_n.cast("bigint").alias("files"),
        F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint").alias("arrivals"),
        F.coalesce(F.col("late_arrivals"), F.lit(0)).cast("bigint").alias("late_arrivals"),
        status.alias("status"),
    )


def store_snapshot_diff(lake, day: dt.date, clock: dt.datetime) -> DataFrame:
    """Shops the run date's store file adds, drops or changes against Silver store."""
    new_rows = _stage(lake, snapshot_rows(lake, STORE, day, clock), "diff-store")
    schema = "store_id bigint, change string, changed_columns array<string>"
    if new_rows.limit(1).count() == 0:
        return lake.spark.createDataFrame([], schema)
    cols = STORE.column_names
    new = clean_plan.clean(new_rows, STORE, clock).where(F.col("store_id").isNotNull()).select(*cols)
    old = clean_plan.clean(lake.bronze(STORE), STORE, clock).where(F.col("store_id").isNotNull()).select(*cols)
    n, o = new.alias("n"), old.alias("o")
    joined = n.join(o, F.col("n.store_id") == F.col("o.store_id"), "full_outer")
    compared = [c for c in cols if c != "store_id"]
    changed = F.filter(
        F.array(*[F.when(~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    out = joined.select(
        F.coalesce(F.col("n.store_id"), F.col("o.store_id")).alias("store_id"),
        F.when(F.col("o.store_id").isNull(), F.lit("added"))
        .when(F.col("n.store_id").isNull(), F.lit("dropped"))
        .otherwise(F.lit("changed")).alias("change"),
        F.when(F.col("n.store_id").isNotNull() & F.col("o.store_id").isNotNull(), changed)
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
