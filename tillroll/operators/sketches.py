"""Approximate aggregates for very large fact tables: distinct counts and quantiles.

Both are mergeable sketches computed as ordinary partial aggregates, so a hot
shop or date is summarised per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import passes
from tillroll.schemas import MART_GATES


def distinct_skus_per_store_day(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per business date and selling shop: exact lines and an estimate of distinct SKUs."""
    lines = transactions.where(passes(MART_GATES["daily_sales_summary"]))
    return lines.groupBy("transaction_date", "store_id_origin").agg(
        F.count("*").cast("bigint").alias("lines"),
        F.approx_count_distinct("sku_id", rsd).cast("bigint").alias("distinct_skus"),
    )


def line_amount_quantiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per selling shop: approximate median, 90th and 99th percentile of line revenue."""
    lines = transactions.where(
        passes(MART_GATES["daily_sales_summary"]) & F.col("total_extended_line_amount").isNotNull()
    )
    agg = lines.groupBy("store_id_origin").agg(
        F.count("*").cast("bigint").alias("lines"),
        F.percentile_approx("total_extended_line_amount", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return agg.select(
        "store_id_origin", "lines", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )
