"""Interleave sources so that every stretch of the result has them in their target weights."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A source's shuffled documents are cut into two to this power parts, whose sizes add up in parallel.
PART_BITS = 12
#: Multiples of the golden ratio, less their whole part, spread evenly however many there are.
GOLDEN = (5**0.5 - 1) / 2


def target_shares(
    sizes: DataFrame, weights: dict[str, float] | None = None, slots: int = 1000, power: float = 0.5, least: int = 20
) -> DataFrame:
    """How each row of ``sizes`` (``key``, ``source``, ``size``) takes part in a period of ``slots``.

    Returns ``key``, its exact ``share`` in slots, the ``entry`` whose slots it uses, and the
    ``phase`` of its first block. Sources of fewer than ``least`` slots use one entry together,
    as whole slots would be too coarse for them; their phases are spread evenly.

    Shares follow ``weights``. A source that they don't name, or every source without them,
    weighs its share of all sizes to ``power``: with 0.5, small sources are seen more often
    than their size alone would have it. One that weighs nothing comes after the others.
    """
    total = sizes.agg(F.sum("size").alias("total"))
    weight = F.pow(F.col("size") / F.col("total"), power)
    if weights:
        given = F.from_json(F.lit(json.dumps(weights)), "map<string, double>")
        weight = F.coalesce(F.try_element_at(given, "source").cast("double"), weight)
    weighed = sizes.join(F.broadcast(total)).select("key", weight.alias("weight"))
    sources = weighed.agg(F.sort_array(F.collect_list(F.struct("weight", "key"))).alias("all"))
    # Added up in a fixed order, so that every run gives the same shares.
    total = F.aggregate("all", F.lit(0.0), lambda total, one: total + one["weight"])
    each = sources.withColumn("total", total).select("total", F.posexplode("all").alias("nth", "one"))
    each = each.select("nth", "one.key", F.greatest(F.lit(1e-6), F.col("one.weight") / F.col("total") * slots).alias("share"))
    own = F.col("share") >= least
    return each.select(
        "key", "share",
        F.when(own, F.col("key")).otherwise("").alias("entry"),
        F.when(own, 0.5).otherwise((F.col("nth") + 0.5) * GOLDEN % 1).alias("phase"),
    )


def period(units: DataFrame) -> DataFrame:
    """A fair period: ``key``, ``units``, the ``places`` of its blocks, and the ``length`` of the period.

    Block j of a source with u of T slots is released at slot floor(j T / u) and due by
    ceil((j + 1) T / u). Each slot goes to the released block that is due first. All blocks
    then meet their windows, so no source is ever a whole block away from its share.
    The table has one row per source, and the fold sees only these.
    """
    ordered = units.agg(F.sort_array(F.collect_list(F.struct("key", "units"))).alias("sources"), F.sum("units").cast("int").alias("length"))
    released = lambda done, source: F.floor(done * F.col("length") / source["units"])
    due = lambda done, source: F.ceil((done + 1) * F.col("length") / source["units"])

    def step(state: Column, slot: Column) -> Column:
        waiting = F.transform(
            "sources",
            lambda source, k: F.when(
                (F.get(state["done"], k) < source["units"]) & (released(F.get(state["done"], k), source) <= slot),
                F.struct(due(F.get(state["done"], k), source).alias("due"), k.alias("k")),
            ),
        )
        chosen = F.array_min(waiting)["k"]
        done = F.transform(state["done"], lambda count, k: F.when(k == chosen, count + 1).otherwise(count))
        return F.struct(done.alias("done"), F.concat(state["order"], F.array(chosen)).alias("order"))

    start = F.struct(F.transform("sources", lambda _: F.lit(0)).alias("done"), F.array().cast("array<int>").alias("order"))
    slots = F.when(F.col("length") > 0, F.sequence(F.lit(0), F.col("length") - 1)).otherwise(F.array().cast("array<int>"))
    order = F.aggregate(slots, start, step, lambda state: state["order"])
    placed = ordered.select("sources", "length", F.posexplode(order).alias("slot", "k"))
    return placed.groupBy(F.get("sources", F.col("k"))["key"].alias("key")).agg(
        F.count("*").alias("units"), F.sort_array(F.collect_list("slot")).alias("places"), F.first("length").alias("length")
    )


def mixing_order(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    block_chars: int = 100_000,
    slots: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Where each document belongs in the mix: ``doc_id``, ``source``, ``block``, ``slot``, ``start``, ``n_chars``.

    Sorting by ``slot`` and ``start`` mixes the sources. A source's documents are shuffled by a
    hash and counted off in blocks of ``block_chars`` characters; a document belongs to the
    block in which it starts, so the next block after a very long one may be skipped. Block
    after block takes the slots of the source's entry, at the rate that gives the source its
    exact share; so a slot may hold several blocks, or none. All documents are placed: when
    one source has run out, the others go on in their weights.

    A null source is one of its own, and a null text has no characters. Repeated rows follow
    each other.
    """
    rows = docs.select(
        F.to_json(F.struct(F.col(source_col).alias("source"))).alias("key"),
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("n_chars"),
        F.xxhash64(id_col, F.lit("mix")).alias("shuffled"),
    ).withColumn("part", F.shiftrightunsigned("shuffled", 64 - PART_BITS))
    parts = rows.groupBy("key", "part").agg(F.first("source").alias("source"), F.sum("n_chars").alias("size"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("key", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    sizes = parts.groupBy("key").agg(F.first("source").alias("source"), F.sum(F.col("size") + 1).alias("size"))
    within = Window.partitionBy("key", "part").orderBy("shuffled", "doc_id", "n_chars").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_chars").over(within), F.lit(0))
    placed = rows.join(before, ["key", "part"]).withColumn("start", start).withColumn("block", F.expr(f"start div {block_chars}"))
    shares = target_shares(sizes, weights, slots)
    units = F.greatest(F.lit(1), F.round(F.sum(F.col("share").cast("decimal(20,9)")))).cast("int")
    fair = period(shares.groupBy("entry").agg(units.alias("units")).withColumnRenamed("entry", "key"))
    turn = F.floor((F.col("block") + F.col("phase")) * F.col("units") * slots / (F.col("share") * F.col("length")))
    slot = F.expr("turn div units") * F.col("length") + F.get("places", (F.col("turn") % F.col("units")).cast("int"))
    placed = placed.join(shares, "key").join(F.broadcast(fair.withColumnRenamed("key", "entry")), "entry").withColumn("turn", turn)
    return placed.select("doc_id", "source", "n_chars", "block", slot.alias("slot"), "start")


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = 100_000) -> DataFrame:
    """All rows and columns of ``docs`` in mixed order: sorted, and dealt to partitions by ranges of the order.

    Rows with one id are placed together, those with a null id first.
    """
    order = mixing_order(docs, weights, block_chars).groupBy("doc_id").agg(F.min(F.struct("slot", "start")).alias("place"))
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), F.col("doc_id").alias("id"))
    return rows.join(order, F.col("id") == F.col("doc_id"), "left").repartitionByRange("place").sortWithinPartitions("place").select("row.*")
