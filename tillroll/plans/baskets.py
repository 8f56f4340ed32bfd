"""What customers buy together, and how much in one transaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import passes, shop_text
from tillroll.schemas import MART_GATES

PERIODS = "period_start date, period_end date"


def skus_bought_together(transactions: DataFrame, min_baskets: int = 2, block: int = 500) -> DataFrame:
    """Pairs of SKUs that at least `min_baskets` transactions hold together, with their lift over chance.

    SKUs in fewer baskets can't be in such a pair and are left out before pairs are made.  The SKUs of
    a large basket are dealt to blocks of about `block`, and each pair of blocks is a join key of
    its own, so that one huge basket is spread over many tasks.
    """
    sold = transactions.where("transaction_id is not null and sku_id is not null and quantity_sold > 0")
    items = sold.select(F.col("transaction_id").alias("basket"), F.col("sku_id").alias("sku")).distinct()
    total = items.select("basket").distinct().count()
    counts = items.groupBy("sku").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= min_baskets)
    items = items.join(counts.select("sku"), "sku")
    large = items.groupBy("basket").count().where(F.col("count") > block)
    blocks = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    dealt = items.join(large, "basket", "left").select("basket", "sku", F.pmod(F.xxhash64("sku"), blocks).cast("int").alias("own"), blocks.alias("blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "basket", "sku", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    a, b = dealt.withColumnRenamed("sku", "sku_a"), dealt.select("basket", F.col("sku").alias("sku_b"), F.col("own").alias("own_b"), "low", "high")
    # Two SKUs of one block meet only where that block is paired with itself.
    once = (F.col("sku_a") < F.col("sku_b")) & ((F.col("low") == F.col("high")) | (F.col("own") != F.col("own_b")))
    pairs = a.join(b, ["basket", "low", "high"]).where(once).groupBy("sku_a", "sku_b").agg(F.count("*").alias("baskets"))
    pairs = pairs.where(F.col("baskets") >= min_baskets)
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("sku").alias(f"sku_{side}"), F.col("baskets").alias(f"baskets_{side}")), f"sku_{side}")
    lift = F.col("baskets") * F.lit(float(total)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("sku_a", "sku_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def write_basket_parts(lake, transactions: DataFrame) -> None:
    """Write daily parts of sales from which the transactions of any period are counted exactly.

    Transactions get numbers, close ones for those of one date and shop.  Per date, shop and range
    of numbers a bitmap marks the transactions; bitmaps of several days merge without counting any twice.
    """
    kept = transactions.where(passes(MART_GATES["daily_sales_summary"])).dropna(subset=["transaction_date"]).select(
        F.col("transaction_date").alias("day"), shop_text("store_id_origin").alias("store_id"),
        "transaction_id", "quantity_sold", "total_extended_line_amount",
    )
    sums = kept.groupBy("day", "store_id").agg(F.sum("quantity_sold").alias("units"), F.sum("total_extended_line_amount").alias("revenue"))
    lake.replace_table("gold", "basket_sums", sums)
    first = kept.groupBy("transaction_id").agg(F.min(F.struct("day", "store_id")).alias("first"))
    ordered = first.repartitionByRange("first", "transaction_id").sortWithinPartitions("first", "transaction_id")
    numbers = lake.replace_table(
        "gold", "basket_numbers", ordered.select("transaction_id", F.monotonically_increasing_id().alias("number"))
    )
    marks = kept.select("day", "store_id", "transaction_id").distinct().join(numbers, "transaction_id").groupBy(
        "day", "store_id", F.bitmap_bucket_number("number").alias("bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    lake.replace_table("gold", "basket_marks", marks)


def average_basket(lake, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Transactions, units, revenue and revenue per transaction of each period, per shop and for the chain.

    Reads only the daily parts.  `periods` may overlap; by default they are the calendar months with sales.
    """
    sums, marks = lake.read_table("gold", "basket_sums"), lake.read_table("gold", "basket_marks")
    if periods is None:
        month = F.trunc("day", "month")
        chosen = sums.select(month.alias("period_start"), F.last_day("day").alias("period_end")).distinct()
    else:
        chosen = lake.spark.createDataFrame(periods, PERIODS).distinct()
    days = F.broadcast(chosen.withColumn("day", F.explode(F.sequence("period_start", "period_end"))))
    levels = F.explode(F.array(F.struct(F.lit("shop").alias("level"), "store_id"), F.struct(F.lit("chain").alias("level"), F.lit(None).cast("string").alias("store_id"))))
    key = ["period_start", "period_end", "level", "store_id"]
    spread = lambda part: part.join(days, "day").withColumn("at", levels).drop("store_id").select("*", "at.*")
    totals = spread(sums).groupBy(*key).agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    merged = spread(marks).groupBy(*key, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("transactions"))
    counted = merged.groupBy(*key).agg(F.sum("transactions").alias("transactions"))
    same = None
    for name in key:
        equal = totals[name].eqNullSafe(counted[name])
        same = equal if same is None else same & equal
    return totals.join(counted, same).select(
        *(totals[name] for name in key), "transactions", "units", "revenue", (F.col("revenue") / F.col("transactions")).alias("average_basket")
    )
