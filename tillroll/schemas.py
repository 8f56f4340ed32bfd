"""Feed descriptions: columns, keys, quality rules and layout of every table.

Each of the four feeds is described once here and the same description drives
parsing, typing, deduplication, flagging and upserts, both in the incremental
path and in full rebuilds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = "string"
BIGINT = "bigint"
DOUBLE = "double"
DATE = "date"

_SPARK_TYPES = {
    STRING: T.StringType(),
    BIGINT: T.LongType(),
    DOUBLE: T.DoubleType(),
    DATE: T.DateType(),
}


@dataclass(frozen=True)
class Flag:
    """A PASS/FAIL quality flag: the column it inspects and the failing rule."""

    name: str
    column: str
    rule: str  # 'null' (fails when NULL), 'null_or_negative', 'negative'


@dataclass(frozen=True)
class Feed:
    """One delimited feed: file columns in order plus how Silver treats it."""

    name: str  # lower-case table name: transactions, inventory, product, store
    file_label: str  # folder and file prefix in the landing area
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    flags: tuple[Flag, ...]
    timestamp_columns: tuple[str, ...] = ()
    date_column: str | None = None  # business date of fact feeds
    fact: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def flag_names(self) -> list[str]:
        return [f.name for f in self.flags]

    def bronze_schema(self) -> T.StructType:
        fields = [T.StructField(c, _SPARK_TYPES[t], True) for c, t in self.columns]
        fields += [
            T.StructField("_source_file", T.StringType(), True),
            T.StructField("_loaded_at", T.TimestampNTZType(), True),
        ]
        return T.StructType(fields)

    def silver_schema(self) -> T.StructType:
        fields = []
        for c, t in self.columns:
            typ = T.TimestampNTZType() if c in self.timestamp_columns else _SPARK_TYPES[t]
            fields.append(T.StructField(c, typ, True))
        fields += [
            T.StructField("_source_file", T.StringType(), True),
            T.StructField("_loaded_at", T.TimestampNTZType(), True),
            T.StructField("_staged_at", T.TimestampNTZType(), True),
        ]
        fields += [T.StructField(f.name, T.StringType(), True) for f in self.flags]
        return T.StructType(fields)


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    out = []
    for part in spec.split(","):
        name, typ = part.split()
        out.append((name, typ))
    return tuple(out)


TRANSACTIONS = Feed(
    name="transactions",
    file_label="Transactions",
    columns=_cols(
        "channel_id string, channel_desc string, transaction_id string, transaction_date date,"
        "transaction_type string, line_id bigint, sku_id string, store_id_origin string,"
        "store_id_fullfilled string, order_fulfillment_method string, quantity_sold bigint,"
        "current_msrp double, unit_retail_price double, discount_amount double,"
        "unit_net_selling_price double, total_extended_line_amount double, unit_cost double,"
        "total_cost double, price_status string, clearance_indicator string, launch_date date,"
        "launch_price double, created_timestamp string, updated_timestamp string"
    ),
    key=("transaction_id", "line_id"),
    flags=(
        Flag("dq_transaction_id", "transaction_id", "null"),
        Flag("dq_sku_id", "sku_id", "null"),
        Flag("dq_store_id", "store_id_origin", "null"),
        Flag("dq_quantity", "quantity_sold", "null_or_negative"),
        Flag("dq_amount", "total_extended_line_amount", "null_or_negative"),
    ),
    timestamp_columns=("created_timestamp", "updated_timestamp"),
    date_column="transaction_date",
    fact=True,
)

INVENTORY = Feed(
    name="inventory",
    file_label="Inventory",
    columns=_cols(
        "channel_id string, channel_desc string, sku_id string, store_id bigint,"
        "inventory_date date, onhand_qty bigint, intransit_qty bigint, onorder_qty bigint,"
        "receipts_qty bigint, drop_ship_qty bigint"
    ),
    key=("channel_id", "sku_id", "store_id", "inventory_date"),
    flags=(
        Flag("dq_sku_id", "sku_id", "null"),
        Flag("dq_store_id", "store_id", "null"),
        Flag("dq_inventory_date", "inventory_date", "null"),
        Flag("dq_onhand_qty", "onhand_qty", "negative"),
    ),
    date_column="inventory_date",
    fact=True,
)

PRODUCT = Feed(
    name="product",
    file_label="Product",
    columns=_cols(
        "division_code string, division_desc string, department_code string,"
        "department_desc string, class_code string, class_desc string, subclass_code string,"
        "subclass_desc string, vendor_id string, vendor_name string, style_id string,"
        "style_desc string, color_id string, color_desc string, color_family_desc string,"
        "size string, sku_id string, product_status string, unit_retail_price double,"
        "unit_launch_price double, current_msrp double, unit_cost double, launch_date date,"
        "season_code string, season_code_desc string, fashion_grade string, ean string,"
        "carryover string, collection string, price_status string, exit_date date,"
        "brand string, material string, product_life_cycle string,"
        "created_timestamp string, updated_timestamp string"
    ),
    key=("sku_id",),
    flags=(
        Flag("dq_sku_id", "sku_id", "null"),
        Flag("dq_product_status", "product_status", "null"),
        Flag("dq_price", "unit_retail_price", "null_or_negative"),
    ),
    timestamp_columns=("created_timestamp", "updated_timestamp"),
)

STORE = Feed(
    name="store",
    file_label="Store",
    columns=_cols(
        "channel_desc string, channel_id string, store_id bigint, store_name string,"
        "store_status string, store_open_date date, store_close_date date, store_type string,"
        "longitude double, latitude double, country string, district string, region string,"
        "city string, state string, zipcode string, location_type string, climate string,"
        "total_store_area bigint, store_selling_area bigint, traffic bigint,"
        "like_store_id string, store_tier_grade string, comp_date date, comp_status string,"
        "perimeter string, created_timestamp string, updated_timestamp string"
    ),
    key=("store_id",),
    flags=(
        Flag("dq_store_id", "store_id", "null"),
        Flag("dq_store_name", "store_name", "null"),
        Flag("dq_store_status", "store_status", "null"),
        Flag("dq_open_date", "store_open_date", "null"),
    ),
    timestamp_columns=("created_timestamp", "updated_timestamp"),
)

FEEDS: dict[str, Feed] = {f.name: f for f in (TRANSACTIONS, INVENTORY, PRODUCT, STORE)}
FEEDS_BY_LABEL: dict[str, Feed] = {f.file_label: f for f in FEEDS.values()}

# Quality gates of each mart: the flags a row must pass to be counted there.
MART_GATES: dict[str, tuple[str, ...]] = {
    "daily_sales_summary": ("dq_transaction_id", "dq_quantity", "dq_amount"),
    "product_sales_performance": ("dq_transaction_id", "dq_quantity"),
    "inventory_health": ("dq_sku_id", "dq_store_id"),
}
# Which Silver table feeds each mart's gate.
MART_SOURCE: dict[str, str] = {
    "daily_sales_summary": "transactions",
    "product_sales_performance": "transactions",
    "inventory_health": "inventory",
}
GOLD_TABLES = ("daily_sales_summary", "product_sales_performance", "inventory_health")

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("run_timestamp", T.TimestampNTZType(), True),
        T.StructField("run_type", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("transactions_rows", T.LongType(), True),
        T.StructField("inventory_rows", T.LongType(), True),
        T.StructField("product_rows", T.LongType(), True),
        T.StructField("store_rows", T.LongType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)

LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("file_date", T.DateType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Time zone of business dates and run times.
BUSINESS_ZONE = "Asia/Kolkata"
