"""Shop-dimension jobs: like-for-like anchor shops through comparable-shop pointers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import pad_id
from tillroll.operators.pointers import resolve_pointers


def like_store_edges(store: DataFrame, width: int = 3) -> DataFrame:
    """Each shop's comparable shop: the smallest id whose padded form equals its padded pointer."""
    shops = store.where(F.col("store_id").isNotNull())
    by_pad = shops.groupBy(pad_id("store_id", width).alias("__pad")).agg(F.min("store_id").alias("next"))
    pointing = shops.where(F.col("like_store_id").isNotNull()).select(
        F.col("store_id").alias("node"), pad_id("like_store_id", width).alias("__pad")
    )
    return pointing.join(by_pad, "__pad", "inner").select("node", "next")


def resolve_like_store_chains(store: DataFrame, width: int = 3) -> DataFrame:
    """Per shop: the anchor shop reached by following pointers, hops taken and cycle flag."""
    nodes = store.where(F.col("store_id").isNotNull()).select(F.col("store_id").alias("node")).distinct()
    resolved = resolve_pointers(nodes, like_store_edges(store, width))
    return resolved.select(
        F.col("node").alias("store_id"), F.col("root").alias("root_store_id"),
        F.col("hops").cast("int").alias("hops"), "cycle",
    )
