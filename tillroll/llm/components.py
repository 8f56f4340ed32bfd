"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id``, ``component_id``.

    Alternating star contraction: each round hangs every node's larger neighbours on its
    smallest one, then every node and its smaller neighbours on the smallest of these. The
    links never outnumber those given, and about log(n) rounds leave one star per component.
    Every round ends in a checkpoint, so a lost executor costs at most one round. Links that
    repeat, that have a null end or that join an id to itself are ignored.
    """
    links = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("a"), F.col(b).alias("b"))
        .where("a <> b").select("u", "v").distinct().checkpoint()
    )
    seen = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        links = (
            large.join(smallest, "u")
            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
            .distinct().checkpoint()
        )
        now = _digest(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.hash("u", "v"))).first())
