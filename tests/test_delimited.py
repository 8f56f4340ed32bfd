"""Delimited-text rules: splitting, quoting, NULL tokens and conversion."""

from pyspark.sql import functions as F

from tillroll.functions.delimited import convert, split_fields
from tillroll.schemas import BIGINT, DATE, DOUBLE, INVENTORY
from tillroll.sources import landing


def _split(spark, line):
    return spark.createDataFrame([(line,)], "line string").select(split_fields("line").alias("f")).first()["f"]


def test_null_tokens(spark):
    assert _split(spark, "|NULL|null|Null| x ") == [None, None, None, "Null", " x "]


def test_quotes(spark):
    assert _split(spark, '"a|b"|"say ""hi"""|""') == ["a|b", 'say "hi"', None]


def test_field_count_and_trailing_separator(spark):
    assert _split(spark, "a||b|") == ["a", None, "b", None]


def test_same_text_same_fields(spark):
    lines = spark.createDataFrame(
        [("f1", 2, "x|1"), ("f2", 5, "x|1"), ("f1", 1, "HEADER"), ("f1", 3, "")], "file_path string, line_no bigint, line string"
    )
    rows = landing.scan_lines(lines).orderBy("file_path").collect()
    assert [(r.file_path, r.line_no, r.n_fields, r.fields) for r in rows] == [("f1", 2, 2, ["x", "1"]), ("f2", 5, 2, ["x", "1"])]


def _conv(spark, text, typ):
    return spark.createDataFrame([(text,)], "s string").select(convert(F.col("s"), typ).alias("v")).first()["v"]


def test_conversions(spark):
    assert _conv(spark, " 12 ", BIGINT) == 12
    assert _conv(spark, "1.5", BIGINT) == 2
    assert _conv(spark, "-2.5", BIGINT) == -3
    assert _conv(spark, "abc", BIGINT) is None
    assert _conv(spark, "1.5d", DOUBLE) is None
    assert _conv(spark, "-0.25", DOUBLE) == -0.25
    assert str(_conv(spark, " 2026-06-01 ", DATE)) == "2026-06-01"
    assert _conv(spark, "2026-02-30", DATE) is None
    assert _conv(spark, "2026-13-45", DATE) is None


def test_reject_names_first_failing_column(spark):
    lines = spark.createDataFrame(
        [
            ("2026-06-13/Inventory/Inventory_20260613.csv", 1, "HEADER"),
            ("2026-06-13/Inventory/Inventory_20260613.csv", 2, "R|Retail|S1|x|2026-06-12|abc|0|0|0|0"),
            ("2026-06-13/Inventory/Inventory_20260613.csv", 3, "R|Retail|S1|7|2026-06-12|5|0|0|0|0"),
            ("2026-06-13/Inventory/Inventory_20260613.csv", 4, "R|Retail|S1|7"),
        ],
        "file_path string, line_no bigint, line string",
    )
    parsed = landing.parse_lines(lines, INVENTORY).orderBy("line_no").collect()
    assert [(r.line_no, r.bad_column, r.bad_value) for r in parsed] == [(2, "store_id", "x"), (3, None, None), (4, None, None)]
    short = parsed[2]
    assert short.store_id == 7 and short.inventory_date is None and short.drop_ship_qty is None
