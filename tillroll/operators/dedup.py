"""Latest row per key, in one shuffle of the rows.

The survivor of each key group is the greatest row under a total order given by
``order`` columns followed by every remaining column, with NULL lowest.  Taking
``max`` of a struct whose fields are those columns gives exactly that order.
NULL key parts compare equal, as grouping does.

Most keys have few rows, so reducing them before the shuffle would sort each task's whole
input and save nothing.  Their rows are dealt out by key first and sorted behind the shuffle, in as
many partitions as keep each one small enough to sort in memory.  Keys that may hold a large share of
the table are found by counting rows per hash bucket; each task reduces those before the shuffle, so
that none lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.layout import SHARE, TASK_ROWS, deal, side_by_side

#: Keys are counted in so many hash buckets.
BUCKETS = 1 << 16
#: A bucket with more rows is reduced before the shuffle.
CROWDED = 1_000_000


def latest_per_key(
    df: DataFrame, keys, order=("_loaded_at", "_source_file"), crowded: int = CROWDED,
    together: str | None = None, task_rows: int = TASK_ROWS, dealt_by=None,
) -> DataFrame:
    """One row per distinct key: latest by `order`, then by the other columns in table order.

    Keys whose hash bucket has more than `crowded` rows are reduced before the shuffle; the result is the same.
    With `together`, a date among the keys, the rows of each date come out side by side, as writing by date
    needs them.  With `dealt_by`, some of the keys, all rows that agree in these come out in one partition, so
    grouping by them takes no other shuffle.  Rows are counted right away, the rest is lazy.
    """
    keys = list(keys)
    bucket = F.pmod(F.xxhash64(*(dealt_by or keys)), F.lit(BUCKETS))
    sizes = df.groupBy(bucket.alias("__bucket")).count()
    # At most one bucket for every `crowded` rows is full.
    rows, full = sizes.agg(F.sum("count"), F.collect_list(F.when(F.col("count") > crowded, F.col("__bucket")))).first()
    few = df.where(~bucket.isin(full)) if full else df
    if together:
        dealt = side_by_side(few, together, keys, task_rows, counted=df)
        # Keys are sorted last column first: stock rows of one shop then lie together, and files take less room.
        few = _greatest(dealt, [together, SHARE, *(k for k in reversed(keys) if k != together)], order).drop(SHARE)
    else:
        few = _greatest(deal(few, rows or 0, dealt_by or keys, task_rows), keys, order)
    if not full:
        return few
    many = _greatest(df.where(bucket.isin(full)), keys, order)
    return (many.repartition(together) if together else many).union(few)


def _greatest(df: DataFrame, keys: list[str], order) -> DataFrame:
    ranked = [*order, *(c for c in df.columns if c not in order and c not in keys)]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*ranked)).alias("__row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns])
