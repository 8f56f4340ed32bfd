"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import Flag

# Shape of the feeds' timestamp text: YYYY-MM-DD-HH.MI.SS.ffffff (six fraction digits).
DB2_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}-\d{2}\.\d{2}\.\d{2}\.\d{6}\z"
# Shifted store rows are recognised by this same shape, whether or not the time is valid.
TIMESTAMP_TEXT_SHAPE = DB2_TIMESTAMP_SHAPE


def db2_timestamp(col: Column | str) -> Column:
    """Parse feed timestamp text into TIMESTAMP_NTZ, NULL when the text is not a real time.

    Text must have exactly the DB2 shape; it is rewritten to ISO form and cast, so
    no session time zone is applied and impossible dates or times become NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    iso = F.regexp_replace(c, r"^(\d{4}-\d{2}-\d{2})-(\d{2})\.(\d{2})\.(\d{2})\.(\d{6})\z", "$1 $2:$3:$4.$5")
    return F.when(c.rlike(DB2_TIMESTAMP_SHAPE), iso.try_cast("timestamp_ntz"))


def pad_id(col: Column | str, width: int = 3) -> Column:
    """Store id text left-padded with '0' to `width`; longer text is cut to `width`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lpad(c.cast("string"), width, "0")


def shop_text(col: Column | str, width: int = 3) -> Column:
    """Store id text left-padded with '0' to `width`; longer text is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) > width, c).otherwise(pad_id(c, width))


def flag_column(flag: Flag) -> Column:
    """'FAIL' when the flag's rule fails, else 'PASS'; never NULL."""
    c = F.col(flag.column)
    if flag.rule == "null":
        fails = c.isNull()
    elif flag.rule == "null_or_negative":
        fails = c.isNull() | (c < 0)
    elif flag.rule == "negative":
        fails = c.isNotNull() & (c < 0)
    else:
        raise ValueError(f"unknown rule {flag.rule}")
    return F.when(fails, F.lit("FAIL")).otherwise(F.lit("PASS"))


def passes(flags) -> Column:
    """True when every named flag column is 'PASS'."""
    cond = F.lit(True)
    for name in flags:
        cond = cond & (F.col(name) == F.lit("PASS"))
    return cond


def stock_status(onhand: Column | str = "onhand_qty", low: int = 5) -> Column:
    """'OUT OF STOCK' at zero, 'LOW STOCK' below `low` (negatives included), else 'IN STOCK'."""
    c = F.col(onhand) if isinstance(onhand, str) else onhand
    return (
        F.when(c == 0, F.lit("OUT OF STOCK"))
        .when(c < low, F.lit("LOW STOCK"))
        .otherwise(F.lit("IN STOCK"))
    )


def total_available(onhand="onhand_qty", intransit="intransit_qty", onorder="onorder_qty") -> Column:
    """On hand + in transit + on order; NULL when any term is NULL."""
    return F.col(onhand) + F.col(intransit) + F.col(onorder)


def key_text(cols) -> Column:
    """Key parts as text joined by '|': dates yyyy-MM-dd, numbers in digits, NULL as 'NULL'."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols]
    return F.concat_ws("|", *parts)


def safe_pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator * F.lit(100.0), denominator.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def business_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp already expressed in the business zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def utc_to_business(ts: Column | str, zone: str) -> Column:
    """A UTC wall-clock timestamp as wall-clock time in the business zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), c.cast("timestamp_ntz"))


def timestamp_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime, with no zone conversion."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value) -> Column:
    """A DATE literal from a date."""
    return F.lit(value.isoformat()).cast("date")


def money_sum(col: Column | str) -> Column:
    """Sum of a money column, as DOUBLE; NULLs skipped, NULL over no values."""
    return F.sum(F.col(col) if isinstance(col, str) else col)


def money_avg(col: Column | str) -> Column:
    """Mean of a money column, as DOUBLE; every non-NULL value weighs the same."""
    return F.avg(F.col(col) if isinstance(col, str) else col)
