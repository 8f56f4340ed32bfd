"""Dealing rows out so that those of one date are written by few tasks.

Spark sorts a task's rows by partition column before it writes them.  Tasks of bounded size do that in
memory, whatever the size of the table, and each writes few folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About so many rows go to one task.
TASK_ROWS = 500_000
#: The task that a row is dealt to.
SHARE = "__share"


def deal(df: DataFrame, rows: int, by, task_rows: int = TASK_ROWS) -> DataFrame:
    """`df`, which has about so many `rows`, dealt out by the columns `by` in as many partitions as it needs."""
    if rows <= task_rows:  # Spark joins partitions that are nearly empty.
        return df.repartition(*by)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // task_rows)), *by)


def side_by_side(df: DataFrame, date: str, keys, task_rows: int = TASK_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """`df` with the rows of each value of the column `date` in one partition, or in shares by `keys` where they are many.

    Dates are lined up and the line is cut into tasks of about `task_rows` rows, so none gets several times as many.
    Adds the column ``__share``, the number of the task.  Rows are counted per date right away, in `counted` if
    that is cheaper to read and has about the same rows.
    """
    sizes = [tuple(r) for r in (df if counted is None else counted).groupBy(date).count().collect()]
    rows = sum(size for _, size in sizes)
    if rows <= task_rows:  # Spark joins partitions that are nearly empty.
        return df.withColumn(SHARE, F.lit(0)).repartition(date)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // task_rows))
    line, start = [], 0
    for value, size in sorted(sizes, key=lambda s: (s[0] is not None, s[0])):
        line.append((value, start, size, -(-size // task_rows)))
        start += size
    places = df.sparkSession.createDataFrame(line, "__date date, __start bigint, __size bigint, __shares bigint")
    part = F.pmod(F.xxhash64(*keys), "__shares") + 0.5
    middle = F.col("__start") + part * F.col("__size") / F.col("__shares")
    placed = df.join(F.broadcast(places), F.col(date).eqNullSafe(F.col("__date")), "left")
    share = F.coalesce(F.floor(middle * tasks / rows), F.lit(0)).cast("int")
    return placed.select(*df.columns, share.alias(SHARE)).repartitionById(tasks, SHARE)
