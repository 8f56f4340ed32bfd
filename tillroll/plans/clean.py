"""Silver cleaning: type, deduplicate and quality-flag Bronze rows.

One function serves all four feeds and both paths (full rebuild and the batch of an
incremental merge).  Flags never remove rows; the marts apply their own gates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import db2_timestamp, flag_column, timestamp_literal
from tillroll.operators.dedup import latest_per_key
from tillroll.schemas import FEEDS, Feed



def conform(df: DataFrame, feed: Feed, staged_at: dt.datetime) -> DataFrame:
    """Bronze columns to Silver types, lineage kept, `_staged_at` added and flags computed."""
    cols = [
        db2_timestamp(c).alias(c) if c in feed.timestamp_columns else F.col(c)
        for c in feed.column_names
    ]
    typed = df.select(*cols, "_source_file", "_loaded_at", timestamp_literal(staged_at).alias("_staged_at"))
    return typed.withColumns({f.name: flag_column(f) for f in feed.flags})


def clean(bronze: DataFrame, feed: Feed | str, staged_at: dt.datetime, per_load_null_keys: bool = False, dealt_by=None) -> DataFrame:
    """The latest-loaded row per key, typed and flagged (no write).

    Where the business date is part of the key, the rows of a date come out side by side; with `dealt_by`,
    those that agree in these key columns come out in one partition instead.
    With `per_load_null_keys`, a key with a NULL part keeps one row per load instead of
    one overall, which is what merging the loads one after another produces.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    columns = [f.name for f in feed.bronze_schema().fields]
    rows = bronze.select(*columns)
    together = feed.date_column if feed.date_column in feed.key and not dealt_by else None
    if not per_load_null_keys:
        return conform(latest_per_key(rows, feed.key, together=together, dealt_by=dealt_by), feed, staged_at)
    any_null = F.lit(False)
    for k in feed.key:
        any_null = any_null | F.col(k).isNull()
    rows = rows.withColumn("__load", F.when(any_null, F.col("_loaded_at")))
    latest = latest_per_key(rows, [*feed.key, "__load"], together=together, dealt_by=dealt_by).drop("__load")
    return conform(latest, feed, staged_at)


def write_silver(lake, feed: Feed | str, silver: DataFrame) -> DataFrame:
    """Replace a Silver table with cleaned rows (facts partitioned by business date).

    Each task should have few dates to write.  Cleaning leaves rows so where the date is part of the key;
    others are rebalanced, which also splits a date that is too large for one task.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    if feed.fact and feed.date_column in feed.key:
        return lake.replace_table("silver", feed.name, silver, feed.date_column)
    if feed.fact:
        return lake.replace_table("silver", feed.name, silver.hint("rebalance", F.col(feed.date_column)), feed.date_column)
    return lake.replace_table("silver", feed.name, silver)


def rebuild_silver(lake, feed: Feed | str, staged_at: dt.datetime) -> DataFrame:
    """Rebuild one Silver table from all of its Bronze table and return it read back."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    return write_silver(lake, feed, clean(lake.bronze(feed), feed, staged_at))


def silver(lake, feed: Feed | str) -> DataFrame:
    """The current Silver table of a feed."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    return lake.read_table("silver", feed.name, feed.silver_schema())
