"""Validation and data-quality reports over Bronze and Silver tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.columns import TIMESTAMP_TEXT_SHAPE, key_text, pad_id, ratio, shop_text
from tillroll.schemas import FEEDS, GOLD_TABLES, INVENTORY, MART_GATES, MART_SOURCE, TRANSACTIONS

FEED_ORDER = ("transactions", "inventory", "product", "store")


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(bronze: dict, silver: dict, gold: dict) -> DataFrame:
    """Rows (and distinct keys for Bronze and Silver) of every table by layer."""
    frames = []
    for layer, tables in (("bronze", bronze), ("silver", silver)):
        for name in FEED_ORDER:
            df = tables[name]
            keys = list(FEEDS[name].key)
            # Where only rows are asked for, Spark leaves the keys out.
            counted = df.agg(F.count("*").alias("rows"), F.count_distinct(F.struct(*keys)).alias("distinct_keys"))
            frames.append(
                counted.select(
                    F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    F.col("distinct_keys").cast("bigint"),
                )
            )
    for name in GOLD_TABLES:
        frames.append(
            gold[name].agg(F.count("*").alias("rows")).select(
                F.lit("gold").alias("layer"), F.lit(name).alias("table_name"),
                F.col("rows").cast("bigint"), F.lit(None).cast("bigint").alias("distinct_keys"),
            )
        )
    return _union(frames)


def duplicate_keys(tables: dict, sample: int | None = None) -> DataFrame:
    """Key groups with more than one row per table, their loads and whether rows are identical.

    With `sample`, only the first `sample` groups per table by key text are kept (a quick
    look after a merge); the default lists every group.
    """
    frames = []
    for name in FEED_ORDER:
        df = tables[name]
        feed = FEEDS[name]
        cols = df.columns
        # Whole rows are compared only where a key is repeated.
        keys = [f"__key_{k}" for k in range(len(feed.key))]
        repeated = df.groupBy(*[F.col(k).alias(alias) for k, alias in zip(feed.key, keys)]).count().where("count > 1").drop("count")
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(alias)) for k, alias in zip(feed.key, keys)])
        grouped = df.join(repeated, same, "left_semi").groupBy(*feed.key).agg(
            F.count("*").alias("rows"),
            F.count_distinct("_loaded_at").alias("loads"),
            # All rows of a group are equal exactly when its smallest and largest row are.
            F.min(F.struct(*cols)).alias("__lo"),
            F.max(F.struct(*cols)).alias("__hi"),
        )
        out = grouped.select(
            F.lit(name).alias("table_name"), key_text(feed.key).alias("key_text"),
            F.col("rows").cast("bigint"), F.col("loads").cast("bigint"),
            F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical"),
        )
        frames.append(out.orderBy("key_text").limit(sample) if sample else out)
    return _union(frames)


def value_distribution(store: DataFrame) -> DataFrame:
    """Rows per distinct store status and perimeter value, largest first."""
    frames = [
        store.groupBy(F.col(c).alias("value")).agg(F.count("*").alias("rows")).select(
            F.lit(c).alias("column_name"), "value", F.col("rows").cast("bigint")
        )
        for c in ("store_status", "perimeter")
    ]
    return _union(frames).orderBy("column_name", F.desc("rows"), F.asc_nulls_last("value"))


def high_water_mark(transactions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Latest and earliest business date, rows and NULL-date rows of each Silver fact table."""
    frames = []
    for name, df, col in (("transactions", transactions, "transaction_date"), ("inventory", inventory, "inventory_date")):
        frames.append(
            df.agg(
                F.min(col).alias("min_date"), F.max(col).alias("max_date"),
                F.count("*").alias("rows"), F.count_if(F.col(col).isNull()).alias("null_dates"),
            ).select(
                F.lit(name).alias("table_name"), "min_date", "max_date",
                F.col("rows").cast("bigint"), F.col("null_dates").cast("bigint"),
            )
        )
    return _union(frames)


def shifted_store_rows(bronze_store: DataFrame, examples: int = 3) -> DataFrame:
    """Per store source file, rows loaded shifted from the old layout (timestamp text in perimeter)."""
    shifted = F.coalesce(F.col("perimeter").rlike(TIMESTAMP_TEXT_SHAPE), F.lit(False))
    counts = bronze_store.groupBy("_source_file").agg(
        F.count("*").alias("rows"), F.count_if(shifted).alias("shifted_rows")
    )
    values = bronze_store.where(shifted).select("_source_file", "perimeter").distinct()
    ranked = values.withColumn(
        "__rank", F.row_number().over(Window.partitionBy("_source_file").orderBy("perimeter"))
    ).where(F.col("__rank") <= examples)
    picked = ranked.groupBy("_source_file").agg(
        F.array_sort(F.collect_list("perimeter")).alias("examples")
    )
    return counts.join(picked, "_source_file", "left").select(
        "_source_file", F.col("rows").cast("bigint"), F.col("shifted_rows").cast("bigint"),
        F.coalesce(F.col("examples"), F.array().cast("array<string>")).alias("examples"),
    )


def quality_summary(silver: dict) -> DataFrame:
    """Failure counts and rates of every quality flag of the four Silver tables."""
    frames = []
    for name in FEED_ORDER:
        feed = FEEDS[name]
        agg = silver[name].agg(
            F.count("*").alias("rows"),
            *[F.count_if(F.col(f) == "FAIL").alias(f) for f in feed.flag_names],
        )
        stacked = agg.select(
            "rows",
            F.explode(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("failed")) for f in feed.flag_names])).alias("__f"),
        )
        frames.append(
            stacked.select(
                F.lit(name).alias("table_name"), F.col("__f.flag").alias("flag"), F.col("rows").cast("bigint"),
                F.col("__f.failed").cast("bigint").alias("failed"), ratio(F.col("__f.failed"), F.col("rows")).alias("fail_rate"),
            )
        )
    return _union(frames)


def _names_where(pairs) -> F.Column:
    """Array of the names whose condition holds, in the given order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]), lambda x: x.isNotNull())


def quarantined_rows(transactions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Silver fact rows with at least one failing flag, which flags fail and which marts drop them."""
    frames = []
    for name, df, feed in (("transactions", transactions, TRANSACTIONS), ("inventory", inventory, INVENTORY)):
        any_fail = reduce(lambda a, b: a | b, [F.col(f) == "FAIL" for f in feed.flag_names])
        marts = [m for m in GOLD_TABLES if MART_SOURCE[m] == name]
        gated = [
            (m, reduce(lambda a, b: a | b, [F.col(f) == "FAIL" for f in MART_GATES[m]])) for m in marts
        ]
        frames.append(
            df.where(any_fail).select(
                F.lit(name).alias("table_name"), key_text(feed.key).alias("key_text"), "_loaded_at",
                _names_where([(f, F.col(f) == "FAIL") for f in feed.flag_names]).alias("failed_flags"),
                (_names_where(gated) if gated else F.array().cast("array<string>")).alias("gated_out_of"),
            )
        )
    return _union(frames)


def missing_business_dates(transactions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Calendar dates with no row between each Silver fact table's first and last date."""
    frames = []
    for name, df, col in (("transactions", transactions, "transaction_date"), ("inventory", inventory, "inventory_date")):
        present = df.where(F.col(col).isNotNull()).select(F.col(col).alias("missing_date")).distinct()
        span = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).where(F.col("lo").isNotNull())
        calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
        frames.append(
            calendar.join(present, "missing_date", "left_anti").select(F.lit(name).alias("table_name"), "missing_date")
        )
    return _union(frames)


def orphan_skus(transactions: DataFrame, product: DataFrame) -> DataFrame:
    """SKUs sold but absent from the catalogue, with lines, units and first and last sale date."""
    sold = transactions.where(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(
        F.count("*").alias("lines"), F.sum("quantity_sold").alias("units"),
        F.min("transaction_date").alias("first_sale_date"), F.max("transaction_date").alias("last_sale_date"),
    )
    known = product.where(F.col("sku_id").isNotNull()).select("sku_id").distinct()
    return sold.join(known, "sku_id", "left_anti").select(
        "sku_id", F.col("lines").cast("bigint"), F.col("units").cast("bigint"), "first_sale_date", "last_sale_date"
    )


def negative_stock_by_store(inventory: DataFrame) -> DataFrame:
    """Per shop, rows with negative or missing on-hand quantity, largest problem first."""
    return (
        inventory.groupBy("store_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("onhand_qty") < 0).alias("negative_rows"),
            F.count_if(F.col("onhand_qty").isNull()).alias("null_onhand"),
            F.min("onhand_qty").alias("worst_onhand"),
        )
        .select(
            "store_id", F.col("rows").cast("bigint"), F.col("negative_rows").cast("bigint"),
            F.col("null_onhand").cast("bigint"), ratio(F.col("negative_rows"), F.col("rows")).alias("negative_share"),
            "worst_onhand",
        )
        .orderBy(F.desc("negative_rows"), F.desc("null_onhand"), F.asc_nulls_last("store_id"))
    )


def padded_store_collisions(store: DataFrame, transactions: DataFrame, width: int = 3) -> DataFrame:
    """Padded ids shared by two or more shops, and how many sales lines reach them."""
    shops = store.where(F.col("store_id").isNotNull()).select(pad_id("store_id", width).alias("padded_id"), "store_id")
    shared = (
        shops.groupBy("padded_id")
        .agg(F.array_sort(F.collect_set("store_id")).alias("store_ids"))
        .where(F.size("store_ids") >= 2)
    )
    lines = (
        transactions.where(F.col("store_id_origin").isNotNull())
        .groupBy(pad_id("store_id_origin", width).alias("padded_id"))
        .agg(F.count("*").alias("lines"))
    )
    return shared.join(lines, "padded_id", "left").select(
        "padded_id", "store_ids", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")
    )


def store_id_width_collisions(store: DataFrame, transactions: DataFrame, widths: tuple[int, ...] = (3, 4)) -> DataFrame:
    """For each width that shop ids may be padded to: the shops that share a padded id and the lines that reach it.

    Sales lines are counted per unpadded id first, so only one small row per id is padded.
    """
    shops = store.where(F.col("store_id").isNotNull()).select("store_id")
    sold = transactions.where(F.col("store_id_origin").isNotNull()).groupBy("store_id_origin").count()
    frames = []
    for width in widths:
        ids = shops.groupBy(pad_id("store_id", width).alias("padded_id")).agg(F.array_sort(F.collect_set("store_id")).alias("store_ids"))
        lines = sold.groupBy(pad_id("store_id_origin", width).alias("padded_id")).agg(F.sum("count").alias("lines"))
        frames.append(
            ids.join(lines, "padded_id", "full_outer").select(
                F.lit(width).alias("id_width"), "padded_id",
                F.coalesce("store_ids", F.array().cast("array<bigint>")).alias("store_ids"),
                (F.coalesce(F.size("store_ids"), F.lit(0)) >= 2).alias("collides"),
                F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            )
        )
    return _union(frames)


FILE_DATE_PATTERN = r"^(?:historic_data/)?(\d{4}-\d{2}-\d{2})/"


def file_date_of(path_col: str = "_source_file") -> F.Column:
    """Date of a landing path's first folder, or of the folder after historic_data/."""
    text = F.regexp_extract(F.col(path_col), FILE_DATE_PATTERN, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def late_fact_rows(bronze_transactions: DataFrame, bronze_inventory: DataFrame) -> DataFrame:
    """Per Bronze fact file, rows dated before the file's own business day and the oldest date."""
    frames = []
    for name, df, col in (
        ("transactions", bronze_transactions, "transaction_date"),
        ("inventory", bronze_inventory, "inventory_date"),
    ):
        per_file = df.groupBy("_source_file").agg(
            F.count("*").alias("rows"),
            F.min(col).alias("oldest_date"),
            F.count_if(F.col(col).isNull()).alias("null_dates"),
        )
        # Late rows are counted per (file, date) first, so the path is parsed once per pair.
        per_date = df.groupBy("_source_file", F.col(col).alias("__d")).agg(F.count("*").alias("__n"))
        late = (
            per_date.withColumn("__fd", file_date_of())
            .where(F.col("__d") < F.date_sub(F.col("__fd"), 1))
            .groupBy("_source_file")
            .agg(F.sum("__n").alias("late_rows"))
        )
        frames.append(
            per_file.join(late, "_source_file", "left").select(
                F.lit(name).alias("table_name"), "_source_file", file_date_of().alias("file_date"),
                F.col("rows").cast("bigint"), F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
                "oldest_date", F.col("null_dates").cast("bigint"),
            )
        )
    return _union(frames)


def transaction_corrections(bronze_transactions: DataFrame, clean_transactions: DataFrame) -> DataFrame:
    """Transaction lines re-sent with changed values: versions, loads and what moved."""
    feed_cols = TRANSACTIONS.column_names
    keyed = bronze_transactions.where(F.col("transaction_id").isNotNull() & F.col("line_id").isNotNull())
    grouped = (
        keyed.groupBy("transaction_id", "line_id")
        .agg(
            F.count_distinct(F.struct(*feed_cols)).alias("versions"),
            F.count_distinct("_loaded_at").alias("loads"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"),
            # More than one distinct value, from min and max (a NULL quantity is a value).
            (F.min("transaction_date") < F.max("transaction_date")).alias("__date_moved"),
            (
                (F.min("quantity_sold") < F.max("quantity_sold"))
                | ((F.count_if(F.col("quantity_sold").isNull()) > 0) & (F.count("quantity_sold") > 0))
            ).alias("__qty_moved"),
        )
        .where(F.col("versions") > 1)
    )
    final = clean_transactions.select(
        "transaction_id", "line_id", F.col("transaction_date").alias("final_date"),
        F.col("quantity_sold").alias("final_quantity"),
    )
    return grouped.join(final, ["transaction_id", "line_id"], "left").select(
        "transaction_id", "line_id", F.col("versions").cast("bigint"), F.col("loads").cast("bigint"),
        "first_loaded_at", "last_loaded_at", F.coalesce(F.col("__date_moved"), F.lit(False)).alias("date_changed"),
        F.coalesce(F.col("__qty_moved"), F.lit(False)).alias("quantity_changed"), "final_date", "final_quantity",
    )


def daily_quality_scorecard(transactions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per business date and flag of each Silver fact table: rows, failures and failure rate."""
    frames = []
    for name, df, feed in (("transactions", transactions, TRANSACTIONS), ("inventory", inventory, INVENTORY)):
        per_day = df.groupBy(F.col(feed.date_column).alias("business_date")).agg(
            F.count("*").alias("rows"), *[F.count_if(F.col(f) == "FAIL").alias(f) for f in feed.flag_names]
        )
        stacked = per_day.select(
            "business_date", "rows",
            F.explode(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("failed")) for f in feed.flag_names])).alias("__f"),
        )
        frames.append(
            stacked.select(
                F.lit(name).alias("table_name"), "business_date", F.col("__f.flag").alias("flag"),
                F.col("rows").cast("bigint"), F.col("__f.failed").cast("bigint").alias("failed"),
                ratio(F.col("__f.failed"), F.col("rows")).alias("fail_rate"),
            )
        )
    return _union(frames)


def file_load_audit(bronze: dict, landing_files: DataFrame) -> DataFrame:
    """Per Bronze table and source file: rows, load times and whether the landing area lists it."""
    arrivals = landing_files.groupBy(F.col("file_path").alias("_source_file")).agg(F.count("*").alias("arrivals"))
    frames = []
    for name in FEED_ORDER:
        per_file = bronze[name].groupBy("_source_file").agg(
            F.count("*").alias("rows"), F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"), F.count_distinct("_loaded_at").alias("loads"),
        )
        frames.append(
            per_file.join(arrivals, "_source_file", "left").select(
                F.lit(name).alias("table_name"), "_source_file", F.col("rows").cast("bigint"),
                "first_loaded_at", "last_loaded_at", F.col("loads").cast("bigint"),
                F.col("arrivals").isNotNull().alias("listed"),
                F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint").alias("arrivals"),
            )
        )
    return _union(frames)


def load_latency(landing_files: DataFrame, bronze: dict, goal_minutes: float = 30.0) -> DataFrame:
    """Minutes from a file's first arrival to its load, for files present in Bronze."""
    first = landing_files.groupBy("file_path", "feed").agg(F.min("arrived_at").alias("arrived_at"))
    loaded = _union(
        [
            bronze[name].groupBy(F.col("_source_file").alias("file_path")).agg(F.min("_loaded_at").alias("loaded_at"))
            .select("file_path", F.lit(FEEDS[name].file_label).alias("feed"), "loaded_at")
            for name in FEED_ORDER
        ]
    )
    joined = first.join(loaded, ["file_path", "feed"], "inner")
    minutes = F.timestamp_diff("MICROSECOND", F.col("arrived_at"), F.col("loaded_at")) / F.lit(60_000_000.0)
    return joined.select(
        "file_path", "feed", "arrived_at", "loaded_at", minutes.alias("latency_min"),
        (minutes <= goal_minutes).alias("within_goal"),
    )


def unusual_daily_volumes(transactions: DataFrame, weeks: int = 8, least: int = 4, tolerance: float = 5.0) -> DataFrame:
    """Each shop's number of sales lines per open date against what is usual for that weekday.

    Usual is the median over the `weeks` latest earlier open dates of the weekday, from the shop's
    first line on; a row needs at least `least` of them.  Lines are unusual when they are more than
    `tolerance` times the median distance from it away.  Dates on which no shop sold are left out.
    """
    lines = transactions.dropna(subset=["transaction_date", "store_id_origin"])
    daily = lines.groupBy(shop_text("store_id_origin").alias("store_id"), "transaction_date").agg(F.count("*").alias("lines"))
    open_dates = daily.select("transaction_date").distinct()
    last = open_dates.agg(F.max("transaction_date")).first()[0]
    span = F.sequence(F.min("transaction_date"), F.lit(last).cast("date"))
    wanted = daily.groupBy("store_id").agg(span.alias("days")).select("store_id", F.explode("days").alias("transaction_date"))
    judged = wanted.join(open_dates, "transaction_date").join(daily, ["store_id", "transaction_date"], "left").select(
        "store_id", "transaction_date", F.coalesce("lines", F.lit(0)).alias("lines")
    )
    before = Window.partitionBy("store_id", F.weekday("transaction_date")).orderBy("transaction_date").rowsBetween(-weeks, -1)
    usual = judged.withColumn("history", F.collect_list("lines").over(before)).where(F.size("history") >= least)
    usual = usual.withColumn("usual_lines", _median("history"))
    apart = F.transform("history", lambda count: F.abs(count - F.col("usual_lines")))
    usual = usual.withColumn("apart", apart).withColumn("spread", _median("apart"))
    unusual = F.abs(F.col("lines") - F.col("usual_lines")) > tolerance * F.greatest("spread", F.lit(1.0))
    return usual.select("store_id", "transaction_date", "lines", "usual_lines", "spread", unusual.alias("unusual"))


def _median(array: str):
    """The median of an array of numbers; an even count's is the mean of the middle two."""
    ordered, size = F.sort_array(array), F.size(array)
    return (F.get(ordered, ((size - 1) / 2).cast("int")) + F.get(ordered, (size / 2).cast("int"))) / F.lit(2.0)
