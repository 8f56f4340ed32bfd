"""Run a function over Arrow batches of a DataFrame and stage results for reuse."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillroll
from tillroll.session import new_workspace


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors once a session, so that their Python finds it."""
    context = spark.sparkContext
    if not any(name.endswith("/tillroll.zip") for name in context.listFiles):
        package = os.path.dirname(os.path.abspath(tillroll.__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="tillroll-"), "tillroll")
        context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), "tillroll"))


def map_stream(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]], schema: str, rows: int = 1000
) -> DataFrame:
    """Apply ``function`` to each partition's stream of Arrow batches, cut to ``rows`` rows at most.

    ``function`` yields one dictionary of columns (lists or arrays, in the order of
    ``schema``) for each batch of results. It runs in the tasks, so it must not keep more
    than it needs from the batches it has seen.
    """
    ship_library(df.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[field.name], type=field.type) for field in arrow], schema=arrow
            )

    return df.mapInArrow(run, schema)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch on its own; see ``map_stream``."""
    return map_stream(df, lambda batches: map(function, batches), schema)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared checkpoint folder and read it back.

    Later steps then start from the files: they neither compute the rows again nor depend on
    the executors that made them.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(df: DataFrame, by: list[str], order: list[str], name: str) -> DataFrame:
    """``df``, staged, with the ``rank`` of every row in ``order`` among those that agree in ``by``, from 0.

    Rows are dealt by ranges of both, so that a large group is spread over many tasks; each
    task then needs only the number of the group's rows in the tasks before it.
    """
    dealt = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    dealt = staged(dealt.withColumn("rank", F.monotonically_increasing_id()), name).withColumn("task", F.shiftright("rank", 33))
    made = dealt.groupBy(*by, "task").agg(F.count("*").alias("made"), F.min("rank").alias("first"))
    earlier = Window.partitionBy(*by).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shift = made.select(*by, "task", (F.coalesce(F.sum("made").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return dealt.join(F.broadcast(shift), [*by, "task"]).select(*df.columns, (F.col("rank") + F.col("shift")).alias("rank"))
