"""Transitive resolution of single-successor pointers by pointer doubling.

Each node points to at most one other node.  Every round joins the pointer table
with itself, so a node's pointer jumps twice as far as in the round before; chains
of length L resolve in about log2(L) rounds of ordinary shuffle joins.  A node that
never reaches a node without a successor lies on or leads into a cycle, which is
detected once its hop count exceeds the number of nodes.  Lineage is cut after every
round with a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_pointers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Root, hops and cycle flag for every node.

    `nodes` has one column ``node``; `edges` has ``node`` and ``next`` with at most one row
    per node, every ``next`` being a node.  Output: node, root (NULL on a cycle), hops
    (pointers followed to the root, 0 for a root, NULL on a cycle), cycle.
    """
    n_nodes = nodes.count()
    state = nodes.join(edges, "node", "left").select(
        "node", F.col("next").alias("ptr"),
        F.when(F.col("next").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("hops"),
    )
    state = state.checkpoint()
    while True:
        other = state.select(F.col("node").alias("__k"), F.col("ptr").alias("__kptr"), F.col("hops").alias("__khops"))
        stepped = state.join(other, state["ptr"] == other["__k"], "left")
        move = F.col("ptr").isNotNull() & F.col("__kptr").isNotNull()
        state = stepped.select(
            "node",
            F.when(move, F.col("__kptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(move, F.col("hops") + F.col("__khops")).otherwise(F.col("hops")).alias("hops"),
            move.alias("__moved"),
        ).checkpoint()
        if state.where(F.col("__moved") & (F.col("hops") <= n_nodes)).limit(1).count() == 0:
            break
        state = state.drop("__moved")
    state = state.drop("__moved") if "__moved" in state.columns else state
    other = state.select(F.col("node").alias("__k"), F.col("ptr").alias("__kptr"))
    final = state.join(other, state["ptr"] == other["__k"], "left")
    is_root = F.col("ptr").isNull()
    reaches_root = F.col("ptr").isNotNull() & F.col("__kptr").isNull()
    return final.select(
        "node",
        F.when(is_root, F.col("node")).when(reaches_root, F.col("ptr")).alias("root"),
        F.when(is_root | reaches_root, F.col("hops")).alias("hops"),
        (~(is_root | reaches_root)).alias("cycle"),
    )
