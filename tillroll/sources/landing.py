"""The landing area: listing of arrived files and their raw text lines.

The listing (``file_path, feed, file_date, arrived_at``) and the lines
(``file_path, line_no, line``) are read as tables, or from a folder of real delimited files
with :func:`list_folder` and :func:`read_files`.
Parsing is per line, so a file's lines are spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import timestamp_literal
from tillroll.functions.delimited import split_fields, typed_columns
from tillroll.schemas import FEEDS, FEEDS_BY_LABEL, LANDING_LINES_SCHEMA, Feed


def daily_path_pattern(feed: Feed) -> str:
    """Daily file path: YYYY-MM-DD/<Feed>/<Feed>_YYYYMMDD.csv."""
    label = re.escape(feed.file_label)
    return rf"^\d{{4}}-\d{{2}}-\d{{2}}/{label}/{label}_\d{{8}}\.csv$"


def historic_path_pattern(feed: Feed) -> str:
    """Backfill file path: historic_data/YYYY-MM-DD/<Feed>_NNNN.csv."""
    label = re.escape(feed.file_label)
    return rf"^historic_data/\d{{4}}-\d{{2}}-\d{{2}}/{label}_\d+\.csv$"


def dated_file_path(feed: Feed, day: dt.date) -> str:
    """The snapshot file a feed delivers for one date."""
    return f"{day.isoformat()}/{feed.file_label}/{feed.file_label}_{day.strftime('%Y%m%d')}.csv"


def feed_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Distinct listed paths of one feed in the daily or historic layout."""
    path = F.col("file_path")
    shaped = path.rlike(daily_path_pattern(feed)) | path.rlike(historic_path_pattern(feed))
    return files.where((F.col("feed") == feed.file_label) & shaped).select("file_path").distinct()


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than headers (line 1) and empty lines."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != ""))


def scan_lines(lines: DataFrame) -> DataFrame:
    """Every data line split into its field values."""
    fields = split_fields("line")
    return data_lines(lines).select(
        "file_path", "line_no", F.size(fields).cast("int").alias("n_fields"), fields.alias("fields")
    )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Data lines typed by position into the feed's columns, with reject details.

    Output: the feed columns, ``file_path``, ``line_no``, ``line``, ``bad_column`` and
    ``bad_value`` (NULL on accepted lines; otherwise the first column that failed).
    """
    parsed = data_lines(lines).select("file_path", "line_no", "line", split_fields("line").alias("__f"))
    cols = typed_columns(F.col("__f"), feed)
    bad_column = F.coalesce(*[F.when(failed, F.lit(name)) for name, _, _, failed in cols])
    bad_value = F.coalesce(*[F.when(failed, raw) for _, _, raw, failed in cols])
    return parsed.select(
        *[value.alias(name) for name, value, _, _ in cols],
        "file_path", "line_no", "line", bad_column.alias("bad_column"), bad_value.alias("bad_value"),
    )


def accepted_rows(parsed: DataFrame, feed: Feed, loaded_at: dt.datetime | Column) -> DataFrame:
    """Accepted lines as Bronze rows with lineage."""
    time = loaded_at if isinstance(loaded_at, Column) else timestamp_literal(loaded_at)
    return parsed.where(F.col("bad_column").isNull()).select(
        *feed.column_names, F.col("file_path").alias("_source_file"), time.alias("_loaded_at")
    )


def rejected_rows(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Lines that cannot load, with the first failing column and its text."""
    return parsed.where(F.col("bad_column").isNotNull()).select(
        "file_path", "line_no", F.lit(feed.file_label).alias("feed"), "bad_column", "bad_value", "line"
    )


def lines_of(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """Lines of the listed paths; each line counts once however often its path is listed."""
    return lines.join(paths.select("file_path"), "file_path", "left_semi")


def reject_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed data lines that cannot load, with the first failing column and its text."""
    listed = files.select("file_path", "feed").distinct()
    frames = []
    for feed in FEEDS.values():
        paths = listed.where(F.col("feed") == feed.file_label)
        frames.append(rejected_rows(parse_lines(lines_of(lines, paths), feed), feed))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_archive(landed: DataFrame, archive: DataFrame) -> DataFrame:
    """Landed lines, and archived lines of the files of which none is landed."""
    return landed.unionByName(archive.join(landed.select("file_path"), "file_path", "left_anti"))


def reject_trend(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Rejected lines and their share per feed, file date and failing column.

    A file's feed and date are those of its earliest arrival.  Lines are counted per file before
    they meet the listing, so one very large file is reduced where it is read.
    """
    first = F.min(F.struct(F.col("arrived_at").isNull().alias("undated"), "arrived_at", "feed", "file_date"))
    listed = files.groupBy("file_path").agg(first.alias("first")).select("file_path", "first.feed", "first.file_date")
    counts = None
    for feed in FEEDS.values():
        paths = listed.where(F.col("feed") == feed.file_label)
        per_file = parse_lines(lines_of(lines, paths), feed).groupBy("file_path", "bad_column").count().join(paths, "file_path")
        counts = per_file if counts is None else counts.unionByName(per_file)
    per_column = counts.groupBy("feed", "file_date", "bad_column").agg(F.sum("count").alias("rejected_lines"))
    whole = per_column.withColumn("data_lines", F.sum("rejected_lines").over(Window.partitionBy("feed", "file_date")))
    return whole.where(F.col("bad_column").isNotNull()).withColumn(
        "reject_pct", F.lit(100.0) * F.col("rejected_lines") / F.col("data_lines")
    )


def _relative(path_col, root: str):
    """Path relative to the landing root, percent-decoding Spark's file URIs."""
    bare = root.split(":", 1)[-1] if "://" in root or root.startswith("file:") else root
    return F.url_decode(F.regexp_replace(path_col, r"^.*?" + re.escape(bare.rstrip("/")) + "/", ""))


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Listing of a folder of landed files, from their metadata alone (modification time as arrival time)."""
    labels = "|".join(FEEDS_BY_LABEL)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(
        _relative(F.col("path"), root).alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
    )
    return found.select(
        "file_path",
        F.regexp_extract("file_path", rf"(?:^|/)({labels})(?:/|_)", 1).alias("feed"),
        F.try_to_date(F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd").alias("file_date"),
        "arrived_at",
    )


def read_files(spark: SparkSession, root: str, paths: list[str], staging: str) -> DataFrame:
    """Lines of the given files below `root`, in the form of the table of landed lines.

    Only line feeds end a line.  Large files are read in several splits: a line's number is the
    byte offset of its split plus its place in the split, so numbers order the lines and give
    the first line of every file, its header, number 1.  The text is written to `staging`
    first, so that every later step sees the same numbers.
    """
    if not paths:
        return spark.createDataFrame([], LANDING_LINES_SCHEMA)
    text = spark.read.option("lineSep", "\n").text([f"{root.rstrip('/')}/{path}" for path in paths]).select(
        _relative(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    text.write.parquet(staging)
    text = spark.read.schema(text.schema).parquet(staging)
    firsts = text.groupBy("file_path", "start").agg(F.min("place").alias("first"))
    number = (F.col("start") + F.col("place") - F.col("first") + F.lit(1)).cast("bigint")
    return text.join(F.broadcast(firsts), ["file_path", "start"]).select("file_path", number.alias("line_no"), "line")
