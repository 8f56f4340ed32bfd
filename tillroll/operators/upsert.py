"""Keyed upsert into a date-partitioned Parquet table, rewriting only touched partitions.

A batch row whose key has no NULL part replaces the target row with that key (all
columns, NULLs included); other batch rows are inserted; nothing is deleted.  Only
the partitions that hold matched or new rows are read and rewritten:

* the batch's own dates, and, when the date is not part of the key (a correction can
  move a line to another day), the dates where the batch's keys live today, found by
  a semi-join of the target's key columns against the batch keys;
* a partition that loses its last row (the NULL-date one included) is emptied with a
  static partition overwrite.

Untouched partitions keep their files, and where the date is part of the key no other
partition is read either.  Spark puts the new partitions in place once all of them are written; a merge
stopped during that last step may leave some missing, so the caller is told before it begins.
Replaying a batch converges: rows with a NULL key part that carry the same load time
as a batch row are replaced rather than duplicated.  A batch row older than the target's
row (by load time, then source file) does not replace it, so loads may be merged in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import timestamp_literal
from tillroll.sources.lake import Storage

#: What decides between two rows of one key.
ORDER = ("_loaded_at", "_source_file")


@dataclass
class UpsertResult:
    merged: int
    partitions_rewritten: list
    partitions_emptied: list


def _any_null(keys) -> F.Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def _dates(rows: DataFrame, partition_col: str) -> list:
    return [r[0] for r in rows.select(partition_col).distinct().collect()]


def _partition_filter(col: str, values: list) -> F.Column:
    real = [v for v in values if v is not None]
    cond = F.col(col).isin(*[F.lit(v.isoformat()).cast("date") for v in real]) if real else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def _empty_partitions(spark: SparkSession, table_path: str, schema, partition_col: str, dates: list) -> None:
    """Empty the given partitions with Spark's static partition overwrite of no rows."""
    name = f"tillroll_upsert_{uuid.uuid4().hex}"
    data_cols = [f for f in schema.fields if f.name != partition_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + [schema[partition_col]])
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{table_path}'")
    try:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for d in dates:
            value = "NULL" if d is None else f"DATE'{d.isoformat()}'"
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = {value}) "
                f"SELECT {nothing} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _replace_partitions(spark: SparkSession, table_path: str, rows: DataFrame, partition_col: str, emptied: list) -> None:
    """Put `rows` in place of the partitions that they belong to, and empty others."""
    # Rebalancing keeps a date's rows together in few files and splits a date that is too large for one task.
    (
        rows.hint("rebalance", F.col(partition_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_path)
    )
    if emptied:
        _empty_partitions(spark, table_path, rows.schema, partition_col, emptied)


def upsert(
    spark: SparkSession,
    table_path: str,
    schema,
    batch: DataFrame,
    keys,
    partition_col: str,
    date_in_key: bool,
    staging_dir: str,
    prune: bool = True,
    before_replacing: Callable[[], None] = lambda: None,
) -> UpsertResult:
    """Merge a cleaned, key-unique `batch` into the partitioned table at `table_path`.

    `schema` is the table schema (column order of the result).  With `prune` off the
    whole target is read and rewritten, which gives the same rows at a cost that grows
    with the table instead of the batch.  `before_replacing` is called when the first
    partition is about to be replaced.
    """
    keys = list(keys)
    columns = schema.fieldNames()
    batch_path = f"{staging_dir}/batch-{uuid.uuid4().hex}"
    batch.select(*columns).write.parquet(batch_path)
    staged_batch = spark.read.schema(schema).parquet(batch_path)
    merged = staged_batch.count()
    if merged == 0:
        Storage(spark).delete_own(batch_path)
        return UpsertResult(0, [], [])

    target = spark.read.schema(schema).parquet(table_path).select(*columns)
    if date_in_key and prune:  # Only rows of the batch's own dates can have its keys.
        target = target.where(_partition_filter(partition_col, _dates(staged_batch, partition_col)))
    # Only target rows loaded since the batch's oldest can be newer than a batch row; usually there are none.
    oldest = staged_batch.agg(F.min("_loaded_at").alias("m")).first()["m"]
    newer = target if oldest is None else target.where(F.col("_loaded_at") >= timestamp_literal(oldest))
    newer = newer.select(*[F.col(c).alias(f"__t_{c}") for c in (*keys, *ORDER)])
    same_key = [F.col(k) == F.col(f"__t_{k}") for k in keys]
    is_newer = F.struct(*[F.col(f"__t_{c}") for c in ORDER]) > F.struct(*[F.col(c) for c in ORDER])
    staged_batch = staged_batch.join(newer, [*same_key, is_newer], "left_anti")
    batch_dates = set(_dates(staged_batch, partition_col))

    # Target rows replaced by the batch: equal full key, or (NULL key part) same key
    # null-safely and the same load, so that a replayed batch does not duplicate them.
    b = staged_batch.select(
        *[F.col(k).alias(f"__b_{k}") for k in keys],
        F.col("_loaded_at").alias("__b_loaded"), _any_null(keys).alias("__b_nullkey"),
    )
    match = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"__b_{k}"))
        match = cond if match is None else match & cond
    match = match & (~F.col("__b_nullkey") | (F.col("_loaded_at") == F.col("__b_loaded")))

    touched = set(batch_dates)
    emptied: list = []
    if not date_in_key:
        # Lines may move between dates: per date, how many target rows the batch
        # replaces and how many there are, from one scan of the key columns.
        flagged = target.select(*keys, "_loaded_at", partition_col).join(b, match, "left").select(
            partition_col, F.col("__b_nullkey").isNotNull().alias("__hit")
        )
        per_date = flagged.groupBy(partition_col).agg(
            F.count("*").alias("__rows"), F.count_if("__hit").alias("__hits")
        ).where(F.col("__hits") > 0)
        for r in per_date.collect():
            touched.add(r[0])
            if r["__hits"] == r["__rows"] and r[0] not in batch_dates:
                emptied.append(r[0])
    touched_list = sorted(touched, key=lambda d: (d is None, d))
    existing = target.where(_partition_filter(partition_col, touched_list)) if prune else target
    survivors = existing.join(b, match, "left_anti")
    result = survivors.unionByName(staged_batch)

    before_replacing()
    _replace_partitions(spark, table_path, result, partition_col, emptied)
    Storage(spark).delete_own(batch_path)
    return UpsertResult(merged, [d for d in touched_list if d not in emptied], emptied)
