"""How far the loads of each fact feed have reached Silver.

Loads are told apart by their ids, which only grow, and not by their load times: a load that runs
late, or is stamped with an earlier day, still counts as new until it is merged.  One writer per
feed is assumed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import timestamp_literal
from tillroll.schemas import Feed


@dataclass(frozen=True)
class Mark:
    """Loads up to ``load_id`` are in Silver; with ``until``, only their rows loaded by then."""

    load_id: int
    until: dt.datetime | None = None


def _path(lake, feed: Feed) -> str:
    return f"{lake.state_dir('merged')}/{feed.name}.txt"


def merged_mark(lake, feed: Feed) -> Mark | None:
    """The feed's recorded mark, if it has one."""
    load_id, _, until = (lake.storage.read_text(_path(lake, feed)) or "").partition("\n")
    return Mark(int(load_id), dt.datetime.fromisoformat(until) if until else None) if load_id else None


def set_merged_mark(lake, feed: Feed, mark: Mark) -> None:
    lake.storage.touch(_path(lake, feed), f"{mark.load_id}\n{mark.until.isoformat() if mark.until else ''}")


def newest_mark(lake, feed: Feed, until: dt.datetime | None = None) -> Mark:
    """The mark of a Silver table that holds every load there is now."""
    return Mark(max(lake.loads(feed), default=0), until)


def pending_rows(lake, feed: Feed) -> DataFrame:
    """Bronze rows not yet in Silver; the folders of merged loads are not read."""
    mark, loads = merged_mark(lake, feed), lake.loads(feed)
    if mark is None:
        return lake.bronze(feed, loads)
    rows = lake.bronze(feed, [n for n in loads if n > mark.load_id])
    if mark.until is None:
        return rows
    older = lake.bronze(feed, [n for n in loads if n <= mark.load_id])
    return rows.unionByName(older.where(F.col("_loaded_at") > timestamp_literal(mark.until)))
