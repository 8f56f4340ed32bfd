"""Merchandising reports built from Silver sales and the inventory mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import date_literal, pad_id, passes, ratio
from tillroll.operators.layout import deal
from tillroll.schemas import MART_GATES


def stock_cover_days(transactions: DataFrame, health: DataFrame, day: dt.date | None = None,
                     window_days: int = 28, width: int = 3) -> DataFrame:
    """Days of stock left per shop and SKU on one stock date at the recent selling rate.

    On-hand is summed over channels on `day` (default the latest stock date); the selling
    rate is gated units sold by the same shop (padded id) over the `window_days` ending on
    `day`, divided by `window_days`.  Cover is NULL without sales or without on-hand.
    """
    if day is None:
        day = health.agg(F.max("inventory_date").alias("d")).first()["d"]
    schema = ("store_id bigint, sku_id string, onhand_qty bigint, units_sold bigint, "
              "avg_daily_units double, cover_days double")
    if day is None:
        return health.sparkSession.createDataFrame([], schema)
    hi = date_literal(day)
    lo = F.date_sub(hi, window_days - 1)
    stock = health.where(F.col("inventory_date") == hi).groupBy("store_id", "sku_id").agg(
        F.sum("onhand_qty").alias("onhand_qty")
    )
    d = F.col("transaction_date")
    sales = (
        transactions.where(passes(MART_GATES["daily_sales_summary"]) & (d >= lo) & (d <= hi) & F.col("sku_id").isNotNull())
        .groupBy(pad_id("store_id_origin", width).alias("__pad"), "sku_id")
        .agg(F.sum("quantity_sold").alias("units_sold"))
    )
    joined = stock.withColumn("__pad", pad_id("store_id", width)).join(sales, ["__pad", "sku_id"], "left")
    rate = F.col("units_sold") / F.lit(float(window_days))
    return joined.select(
        "store_id", "sku_id", F.col("onhand_qty").cast("bigint"), F.col("units_sold").cast("bigint"),
        rate.alias("avg_daily_units"), F.try_divide(F.col("onhand_qty").cast("double"), rate).alias("cover_days"),
    )


def return_rate_by_department(transactions: DataFrame, product: DataFrame) -> DataFrame:
    """Monthly units sold and returned and the return rate per division and department.

    Lines with a transaction id count whatever their quantity flag: positive quantities
    are sales, negative ones returns.  The rate is returned / sold, NULL without sales.
    """
    attrs = product.where(F.col("sku_id").isNotNull()).select("sku_id", "division_desc", "department_desc")
    lines = transactions.where(F.col("dq_transaction_id") == "PASS").select("transaction_date", "sku_id", "quantity_sold")
    q = F.col("quantity_sold")
    agg = lines.join(attrs, "sku_id", "left").groupBy(
        F.trunc("transaction_date", "month").alias("month"), "division_desc", "department_desc"
    ).agg(
        F.sum(F.when(q > 0, q).otherwise(F.lit(0))).alias("sold_units"),
        F.sum(F.when(q < 0, -q).otherwise(F.lit(0))).alias("returned_units"),
    )
    return agg.select(
        "month", "division_desc", "department_desc", F.col("sold_units").cast("bigint"),
        F.col("returned_units").cast("bigint"), ratio(F.col("returned_units"), F.col("sold_units")).alias("return_rate"),
    )


def _shipping_shop() -> F.Column:
    """The id of the shop that shipped a sales line, where it is a number."""
    shop = F.col("store_id_fullfilled")
    return F.when(shop.rlike(r"\A[0-9]+\z"), shop.try_cast("bigint"))


def stock_movement_check(inventory: DataFrame, transactions: DataFrame, rows: int = 0) -> DataFrame:
    """Changes in a shop's stock of a SKU that receipts and sales since the previous count don't explain.

    Stock is summed over channels; rows without SKU, shop, date or on-hand are left out.  Sales are
    those shipped by the shop (ids read as numbers).  Both are reduced to one row per SKU, shop and
    date before they meet, so a window holds at most one row a day.  Large tables need about their number
    of stock `rows`, so that each task sorts a bounded part.
    """
    key = ["sku_id", "store_id", "day"]
    counts = (
        inventory.where(F.col("onhand_qty").isNotNull())
        .groupBy("sku_id", "store_id", F.col("inventory_date").alias("day"))
        .agg(F.sum("onhand_qty").alias("onhand_qty"), F.sum(F.coalesce("receipts_qty", F.lit(0))).alias("received"))
    )
    sales = transactions.groupBy("sku_id", _shipping_shop().alias("store_id"), F.col("transaction_date").alias("day")).agg(
        F.sum(F.coalesce("quantity_sold", F.lit(0))).alias("sold")
    )
    both = counts.unionByName(sales, allowMissingColumns=True).dropna(subset=key)
    days = (
        # Dealt out by SKU and shop, rows need no other shuffle for their history.
        deal(both, rows, ("sku_id", "store_id")).groupBy(*key)
        .agg(*[F.max(name).alias(name) for name in ("onhand_qty", "received", "sold")])
    )
    in_order = Window.partitionBy("sku_id", "store_id").orderBy("day")
    sold_so_far = F.coalesce(F.sum("sold").over(in_order), F.lit(0))
    counted = days.withColumn("sold_so_far", sold_so_far).where(F.col("onhand_qty").isNotNull())
    compared = counted.select(
        "sku_id", "store_id", F.col("day").alias("inventory_date"),
        F.lag("day").over(in_order).alias("previous_date"), F.lag("onhand_qty").over(in_order).alias("previous_onhand"),
        "received", (F.col("sold_so_far") - F.lag("sold_so_far").over(in_order)).alias("sold"), "onhand_qty",
    )
    expected = F.col("previous_onhand") + F.col("received") - F.col("sold")
    return compared.where(F.col("previous_date").isNotNull()).withColumn("unexplained_qty", F.col("onhand_qty") - expected)


def shop_revenue_forecast(transactions: DataFrame, ahead: int = 28, weeks: int = 8, width: int = 3) -> DataFrame:
    """Daily revenue per shop for the next `ahead` days, and for the last `ahead` days as a held-out check.

    A day's forecast is the shop's mean revenue on that weekday over the `weeks` weeks before the
    forecast begins; days without sales count as zero.
    """
    lines = transactions.where(passes(MART_GATES["daily_sales_summary"])).dropna(subset=["transaction_date", "store_id_origin"])
    origin = F.col("store_id_origin")
    daily = lines.groupBy(
        F.when(F.length(origin) > width, origin).otherwise(pad_id(origin, width)).alias("store_id"),
        F.col("transaction_date").alias("forecast_date"),
    ).agg(F.sum("total_extended_line_amount").alias("revenue"))
    latest = F.lit(lines.agg(F.max("transaction_date")).first()[0]).cast("date")
    known, date = F.date_sub(latest, ahead), F.col("forecast_date")
    cutoffs = F.filter(F.array(known, latest), lambda cutoff: (date <= cutoff) & (date > F.date_sub(cutoff, 7 * weeks)))
    usual = (
        daily.select("store_id", F.weekday(date).alias("weekday"), "revenue", F.explode(cutoffs).alias("cutoff"))
        .groupBy("store_id", "weekday", "cutoff").agg((F.sum("revenue") / weeks).alias("usual"))
    )
    span = F.sequence(F.date_add(known, 1), F.date_add(latest, ahead))
    wanted = daily.select("store_id").distinct().select("store_id", F.explode(span).alias("forecast_date"))
    wanted = wanted.withColumn("weekday", F.weekday(date)).withColumn("cutoff", F.when(date <= latest, known).otherwise(latest))
    return (
        wanted.join(usual, ["store_id", "weekday", "cutoff"], "left").join(daily, ["store_id", "forecast_date"], "left")
        .select(
            "store_id", "forecast_date", F.coalesce("usual", F.lit(0.0)).alias("forecast_revenue"),
            F.when(date <= latest, F.coalesce("revenue", F.lit(0.0))).alias("actual_revenue"),
        )
    )


def latest_counted_day(inventory: DataFrame, bronze: DataFrame) -> dt.date | None:
    """The newest date with a counted stock row in cleaned `inventory`, without cleaning other dates than needed.

    Dates are tried from the newest in `bronze`, the rows that it is made of.  Few are: a date fails only if none
    of its rows has an on-hand quantity once cleaned.
    """
    days = bronze.where("sku_id is not null and store_id is not null and inventory_date is not null")
    for day in sorted((r[0] for r in days.select("inventory_date").distinct().collect()), reverse=True):
        counted = inventory.where(F.col("inventory_date") == date_literal(day)).dropna(subset=["sku_id", "store_id", "onhand_qty"])
        if not counted.isEmpty():
            return day
    return None


def stock_transfer_plan(
    inventory: DataFrame, transactions: DataFrame, window_days: int = 28, low_stock: int = 5, day: dt.date | None = None
) -> DataFrame:
    """Units of each SKU to send from shops with stock to spare to shops about to run out.

    A shop needs what it sold in the `window_days` up to the latest count beyond its stock, and spares
    what it holds beyond both its sales and `low_stock`. The latest count is on `day`, by default found in `inventory`. Spare and needed units each form a
    queue per SKU, largest shop first, and the n-th spare unit goes to the n-th needed one.

    Both queues are cut at each other's borders in one sorted pass over a SKU's shops, so no
    pairs of shops are compared.
    """
    pair = ["sku_id", "store_id"]
    counted = inventory.select(*pair, "inventory_date", "onhand_qty").dropna()
    daily = counted.groupBy(*pair, "inventory_date").agg(F.sum("onhand_qty").alias("onhand_qty"))
    stock = daily.groupBy(*pair).agg(F.max(F.struct("inventory_date", "onhand_qty"))["onhand_qty"].alias("stock"))
    latest = F.lit(day or counted.agg(F.max("inventory_date")).first()[0]).cast("date")
    recent = F.col("transaction_date").between(F.date_sub(latest, window_days - 1), latest)
    sales = transactions.where(recent).groupBy("sku_id", _shipping_shop().alias("store_id")).agg(F.sum("quantity_sold").alias("sold"))
    shops = stock.join(sales, pair, "left").withColumn("sold", F.coalesce("sold", F.lit(0)))
    spare = F.col("stock") - F.greatest("sold", F.lit(low_stock))
    needed = F.when(F.col("sold") > 0, F.col("sold") - F.col("stock"))
    # No shop has both: one needs more than its stock, the other has stock beyond its sales.
    amounts = shops.select(*pair, (spare > 0).alias("gives"), F.when(spare > 0, spare).otherwise(needed).alias("units")).where("units > 0")
    amounts = amounts.repartition("sku_id")  # Both queues of a SKU and their borders are then found without another shuffle.
    queue = Window.partitionBy("sku_id", "gives").orderBy(F.desc("units"), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = amounts.withColumn("end", F.sum("units").over(queue)).withColumn("start", F.col("end") - F.col("units"))
    place = F.struct("store_id", "end")
    borders = queued.groupBy("sku_id", "start").agg(
        F.max(F.when(F.col("gives"), place)).alias("giver"), F.max(F.when(~F.col("gives"), place)).alias("taker")
    )
    so_far = Window.partitionBy("sku_id").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    matched = borders.select("sku_id", "start", *[F.last(side, True).over(so_far).alias(side) for side in ("giver", "taker")])
    return matched.dropna().select(
        "sku_id", F.col("giver.store_id").alias("from_store"), F.col("taker.store_id").alias("to_store"),
        (F.least("giver.end", "taker.end") - F.col("start")).cast("bigint").alias("units"),
    ).where("units > 0")
