"""Sales against the product catalogue: as it was on the day of sale, and for SKUs that it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.dedup import latest_per_key
from tillroll.plans.checks import orphan_skus

ATTRIBUTES = (
    "style_desc", "division_desc", "department_desc", "class_desc", "brand", "product_status",
    "color_desc", "size", "unit_retail_price", "unit_cost",
)


def catalogue_versions(snapshots: DataFrame) -> DataFrame:
    """One row per SKU and snapshot, from Bronze rows of all snapshots.

    A snapshot describes the day before the date of its folder.
    """
    folder = F.regexp_extract("_source_file", r"\A(?:historic_data/)?(\d{4}-\d{2}-\d{2})/", 1)
    dated = snapshots.withColumn("snapshot_date", F.date_sub(F.try_to_date(folder, "yyyy-MM-dd"), 1))
    return latest_per_key(dated.where("snapshot_date is not null and sku_id is not null"), ["sku_id", "snapshot_date"])


def sales_as_of_catalogue(transactions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every sales line with the catalogue attributes in force on its date.

    Lines older than a SKU's first snapshot take that one, with ``known_then`` false.  The version is
    looked up once per SKU and date sold, so neither a best-seller nor a long history of snapshots
    multiplies the lines.
    """
    versions = catalogue_versions(snapshots)
    asked = transactions.select("sku_id", F.col("transaction_date").alias("day")).dropna().distinct()
    events = asked.withColumn("asked", F.lit(True)).unionByName(
        versions.select("sku_id", F.col("snapshot_date").alias("day"), F.lit(False).alias("asked"))
    )
    # On the day of a snapshot the snapshot comes first.
    so_far = Window.partitionBy("sku_id").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    snapshot = F.when(~F.col("asked"), F.col("day"))
    found = events.select(
        "sku_id", "day", "asked", F.max(snapshot).over(so_far).alias("in_force"),
        F.min(snapshot).over(Window.partitionBy("sku_id")).alias("first"),
    ).where("asked and first is not null")
    found = found.select(
        "sku_id", F.col("day").alias("transaction_date"), F.col("in_force").isNotNull().alias("known_then"),
        F.coalesce("in_force", "first").alias("snapshot_date"),
    )
    in_force = found.join(versions.select("sku_id", "snapshot_date", *ATTRIBUTES), ["sku_id", "snapshot_date"])
    lines = transactions.select("transaction_id", "line_id", "transaction_date", "sku_id")
    return lines.join(in_force, ["sku_id", "transaction_date"], "left").select(*lines.columns, "known_then", "snapshot_date", *ATTRIBUTES)


def orphan_sku_matches(transactions: DataFrame, product: DataFrame) -> DataFrame:
    """Catalogue SKUs that one typing error turns into a SKU sold but missing from the catalogue.

    Two texts one insertion, deletion or replacement apart share a text with at most one
    character less, so only SKUs that have such a text in common are compared.
    """
    orphans = orphan_skus(transactions, product).select(F.col("sku_id").alias("orphan_sku"))
    sold = transactions.groupBy(F.col("sku_id").alias("orphan_sku")).agg(
        F.count("*").alias("lines"), F.avg("unit_retail_price").alias("sold_price")
    )
    known = product.where("sku_id is not null").select(
        F.col("sku_id").alias("catalogue_sku"), F.col("unit_retail_price").alias("catalogue_price"), "style_desc"
    )
    near = _shortened(orphans, "orphan_sku").join(_shortened(known.select("catalogue_sku"), "catalogue_sku"), "shorter")
    pairs = near.select("orphan_sku", "catalogue_sku").distinct().where(F.levenshtein("orphan_sku", "catalogue_sku") == 1)
    return pairs.join(sold, "orphan_sku").join(known, "catalogue_sku").select(
        "orphan_sku", "catalogue_sku", "lines", "sold_price", "catalogue_price", "style_desc"
    )


def _shortened(skus: DataFrame, name: str) -> DataFrame:
    """Each SKU with itself and all texts that miss one of its characters."""
    text = F.col(name)
    without = lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text)))
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return skus.select(name, F.explode(F.array_distinct(F.concat(F.array(text), F.transform(places, without)))).alias("shorter"))
