"""Gold marts: daily sales per shop, sales per SKU and inventory health.

All three read Silver tables.  Spark joins dimensions by broadcast while their size
is below its threshold, so the fact tables are scanned once and the inventory mart
(one row per stock row) shuffles its fact table only to be written by date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import money_avg, money_sum, pad_id, passes, stock_status, total_available
from tillroll.operators.layout import SHARE, side_by_side
from tillroll.operators.upsert import _partition_filter
from tillroll.schemas import FEEDS, INVENTORY, MART_GATES

DAILY_SALES_KEYS = ("transaction_date", "store_id", "store_name", "city", "region", "country", "store_type")
PRODUCT_SALES_KEYS = (
    "transaction_date", "sku_id", "style_desc", "division_desc", "department_desc",
    "class_desc", "brand", "product_status", "color_desc", "size",
)
#: What the inventory mart takes from shops and products.
HEALTH_SHOP_COLUMNS = ("store_id", "store_name", "city", "region", "country")
HEALTH_PRODUCT_COLUMNS = ("sku_id", "style_desc", "division_desc", "department_desc", "brand")
INVENTORY_HEALTH_COLUMNS = (
    "inventory_date", "store_id", "store_name", "city", "region", "country", "sku_id",
    "style_desc", "division_desc", "department_desc", "brand", "channel_id", "channel_desc",
    "onhand_qty", "intransit_qty", "onorder_qty", "receipts_qty", "drop_ship_qty",
    "total_available_qty", "stock_status",
)
STORE_ID_WIDTH = 3
#: A catalogue of up to so many SKUs is sent to every task.
SENT_SKUS = 1_000_000


def _sales_measures(mean_column: str, mean_name: str):
    revenue = money_sum("total_extended_line_amount")
    cost = money_sum("total_cost")
    return [
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.sum("quantity_sold").alias("total_units_sold"),
        revenue.alias("total_revenue"),
        cost.alias("total_cost"),
        (revenue - cost).alias("gross_profit"),
        money_sum("discount_amount").alias("total_discount"),
        money_avg(mean_column).alias(mean_name),
    ]


def daily_sales_summary(transactions: DataFrame, store: DataFrame, width: int = STORE_ID_WIDTH) -> DataFrame:
    """Revenue, cost, profit, units and transactions per business date and selling shop.

    A line joins every shop whose id, padded (or cut) to `width` characters, equals the
    line's padded origin id; a line matching two shops counts under both.
    """
    lines = transactions.where(passes(MART_GATES["daily_sales_summary"])).select(
        "transaction_date", "store_id_origin", "transaction_id", "quantity_sold",
        "total_extended_line_amount", "total_cost", "discount_amount", "unit_net_selling_price",
        pad_id("store_id_origin", width).alias("__pad"),
    )
    shops = store.where(F.col("store_id").isNotNull()).select(
        pad_id("store_id", width).alias("__pad"), "store_name", "city", "region", "country", "store_type"
    )
    joined = lines.join(shops, "__pad", "left")
    return (
        joined.groupBy(
            "transaction_date", F.col("store_id_origin").alias("store_id"),
            "store_name", "city", "region", "country", "store_type",
        )
        .agg(*_sales_measures("unit_net_selling_price", "avg_selling_price"))
    )


def product_sales_performance(transactions: DataFrame, product: DataFrame) -> DataFrame:
    """Units, revenue, cost, profit and discount per business date and SKU with product attributes.

    Gates on transaction id and quantity only, so lines with negative amounts count here.
    """
    lines = transactions.where(passes(MART_GATES["product_sales_performance"])).select(
        "transaction_date", "sku_id", "transaction_id", "quantity_sold",
        "total_extended_line_amount", "total_cost", "discount_amount",
    )
    attrs = product.where(F.col("sku_id").isNotNull()).select(
        "sku_id", "style_desc", "division_desc", "department_desc", "class_desc",
        "brand", "product_status", "color_desc", "size",
    )
    # The catalogue has one row per SKU, so lines are summed before they meet it.
    sold = lines.groupBy("transaction_date", "sku_id").agg(*_sales_measures("discount_amount", "avg_discount"))
    measures = [name for name in sold.columns if name not in PRODUCT_SALES_KEYS]
    return sold.join(attrs, "sku_id", "left").select(*PRODUCT_SALES_KEYS, *measures)


def inventory_health(inventory: DataFrame, store: DataFrame, product: DataFrame) -> DataFrame:
    """Every gated stock row with shop and product attributes, available quantity and status."""
    rows = inventory.where(passes(MART_GATES["inventory_health"]))
    shops = store.where(F.col("store_id").isNotNull()).select(*HEALTH_SHOP_COLUMNS)
    attrs = product.where(F.col("sku_id").isNotNull()).select(*HEALTH_PRODUCT_COLUMNS)
    joined = rows.join(shops, "store_id", "left").join(attrs, "sku_id", "left")
    return joined.select(
        *[c for c in INVENTORY_HEALTH_COLUMNS if c not in ("total_available_qty", "stock_status")],
        total_available().alias("total_available_qty"),
        stock_status().alias("stock_status"),
    ).select(*INVENTORY_HEALTH_COLUMNS)


def latest_stock_day(stock: DataFrame) -> dt.date | None:
    """The newest date in the inventory mart, read from the stock rows that it is made of, cleaned or not.

    The mart leaves out rows without SKU or shop.  Date, SKU and shop are part of the key, so cleaning loses none.
    """
    return stock.where("sku_id is not null and store_id is not null").agg(F.max("inventory_date")).first()[0]


def health_to_write(inventory: DataFrame, store: DataFrame, product: DataFrame) -> DataFrame:
    """The inventory mart with the rows of each stock date side by side, as writing it by date needs them.

    Stock rows are dealt out before they get their many attributes.  A catalogue too large to send to every task
    takes a shuffle by SKU, so the rows are dealt out behind it.
    """
    keys = INVENTORY.key
    if product.count() > SENT_SKUS:
        return side_by_side(inventory_health(inventory, store, product), "inventory_date", keys).drop(SHARE)
    needed = inventory.where(passes(MART_GATES["inventory_health"])).select(
        *[c for c in INVENTORY_HEALTH_COLUMNS if c in inventory.columns], *MART_GATES["inventory_health"]
    )
    return inventory_health(side_by_side(needed, "inventory_date", keys), F.broadcast(store), F.broadcast(product))


def write_health(lake, inventory: DataFrame, store: DataFrame, product: DataFrame, dates: list | None = None) -> DataFrame:
    """Write the inventory mart anew, or only its partitions of the stock `dates`; returns it read back."""
    if dates is None:
        return lake.replace_table("gold", "inventory_health", health_to_write(inventory, store, product), "inventory_date")
    if dates:
        fresh = health_to_write(inventory.where(_partition_filter("inventory_date", dates)), store, product)
        (
            fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("inventory_date").parquet(lake.current_version("gold", "inventory_health"))
        )
    return mart(lake, "inventory_health")


def fingerprint(df: DataFrame, columns=None) -> str:
    """Order-independent content fingerprint of a table's `columns` (row count and hash sum)."""
    cols = list(columns or [c for c in df.columns if c != "_staged_at"])
    row = df.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}:{row['h']}"


def write_marts(
    lake, transactions: DataFrame, inventory: DataFrame, store: DataFrame, product: DataFrame, stock_dates: list | None = None
) -> dict:
    """Rebuild all three marts from the given Silver tables; returns them read back.

    With `stock_dates`, the inventory mart is current but for these dates, and only they are written.
    """
    out = {
        "daily_sales_summary": lake.replace_table("gold", "daily_sales_summary", daily_sales_summary(transactions, store)),
        "product_sales_performance": lake.replace_table(
            "gold", "product_sales_performance", product_sales_performance(transactions, product)
        ),
    }
    out["inventory_health"] = write_health(lake, inventory, store, product, stock_dates)
    return out


def mart(lake, name: str) -> DataFrame:
    """The current version of a mart, empty ones included."""
    silver = {feed.name: lake.spark.createDataFrame([], feed.silver_schema()) for feed in FEEDS.values()}
    made = {
        "daily_sales_summary": lambda: daily_sales_summary(silver["transactions"], silver["store"]),
        "product_sales_performance": lambda: product_sales_performance(silver["transactions"], silver["product"]),
        "inventory_health": lambda: inventory_health(silver["inventory"], silver["store"], silver["product"]),
    }
    return lake.read_table("gold", name, made[name]().schema)
