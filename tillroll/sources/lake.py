"""The lake: Bronze, Silver, Gold and log tables as Parquet folders under one root.

Layout under ``root``::

    bronze/<feed>/version-<v>/load_id=<n>/...   append-only loads of one Bronze generation
    history/<feed>/version-<v>/load_id=<n>/...  the landed files that each fact load took
    silver/<table>/version-<v>/...              Silver tables; facts partitioned by date
    gold/<table>/version-<v>/...                marts; inventory_health partitioned by date
    log/run_log/...                             append-only run log
    state/...                                   stream checkpoints and staging data

Replacing a table writes a complete new ``version-*`` folder; readers always take
the newest version that carries Spark's ``_SUCCESS`` marker, so a half-written
replacement is never visible and no old file has to be removed first.  The same marker
completes a Bronze load: a load stopped halfway is never read, nor does its history count.  Old versions
stay on storage until an operator prunes them.

A lake may be opened over an ``inputs`` folder of existing tables (``bronze_<feed>.parquet``,
``landing_files.parquet``, ``landing_lines.parquet``, ``run_log.parquet``,
``task_history.parquet``).  Those are read in place and never written: the first
write to a Bronze table adds loads beside it, the first write to another starts the lake's own copy.

With a ``landing`` folder, landed files are listed and read there instead of from tables.
"""

from __future__ import annotations

import copy
import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import timestamp_literal
from tillroll.schemas import (
    FEEDS,
    LANDING_FILES_SCHEMA,
    LANDING_LINES_SCHEMA,
    RUN_LOG_SCHEMA,
    Feed,
)
from tillroll.sources import landing


REJECTS_SCHEMA = "file_path string, line_no bigint, feed string, bad_column string, bad_value string, line string"


class Storage:
    """Thin access to the Hadoop file system of a path (existence, listing, markers)."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def delete_own(self, path: str) -> None:
        """Remove a staging folder this run created (never a table or input path)."""
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def rename(self, path: str, target: str) -> None:
        """Move a folder to a path that does not exist yet."""
        fs, p = self._fs(path)
        to = self._jvm.org.apache.hadoop.fs.Path(target)
        fs.mkdirs(to.getParent())
        if not fs.rename(p, to):
            raise OSError(f"could not move {path} to {target}")

    def marked(self, base: str, pattern: str) -> list[str]:
        """Names of the folders under ``base`` that match ``pattern`` and carry Spark's success marker."""
        fs, p = self._fs(f"{base}/{pattern}/_SUCCESS")
        return sorted(str(s.getPath().getParent().getName()) for s in fs.globStatus(p) or [])

    def touch(self, path: str, text: str = "") -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, path: str) -> str | None:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


def new_version_name() -> str:
    """A version folder name that sorts by creation time."""
    return f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Lake:
    """Tables of one retail lake; every job reads and writes through this object."""

    def __init__(self, spark: SparkSession, root: str, inputs: str | None = None, landing: str | None = None):
        self.spark = spark
        self.landing = landing
        self.arrived_by: dt.datetime | None = None
        self.root = root.rstrip("/")
        self.inputs = inputs.rstrip("/") if inputs else None
        self.storage = Storage(spark)

    def as_of(self, moment: dt.datetime) -> Lake:
        """This lake as it looked at `moment`: files that arrived later can't be seen yet."""
        view = copy.copy(self)
        view.arrived_by = moment
        return view

    # ------------------------------------------------------------------ paths
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def state_dir(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def input_path(self, name: str) -> str | None:
        if not self.inputs:
            return None
        path = f"{self.inputs}/{name}.parquet"
        return path if self.storage.exists(path) else None

    def current_version(self, layer: str, name: str) -> str | None:
        base = self.table_dir(layer, name)
        versions = [v for v in self.storage.children(base) if v.startswith("version-")]
        for v in reversed(versions):
            if self.storage.exists(f"{base}/{v}/_SUCCESS"):
                return f"{base}/{v}"
        return None

    # -------------------------------------------------------- versioned tables
    def has_table(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    def read_table(self, layer: str, name: str, schema=None) -> DataFrame:
        path = self.current_version(layer, name)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"{layer}.{name} has not been written in {self.root}")
            return self.spark.createDataFrame([], schema)
        if schema is None:
            return self.spark.read.parquet(path)
        # Partition columns come back last; restore the declared column order.
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def replace_table(self, layer: str, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write `df` as a new complete version of the table and return it read back."""
        path = f"{self.table_dir(layer, name)}/{new_version_name()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    # ------------------------------------------------------------------ Bronze
    def over_input(self, own: str) -> bool:
        """Whether the Bronze generation `own` goes on from the input table, which stays in place as load 0."""
        return self.storage.exists(f"{own}/_over_input")

    def loads(self, feed: Feed | str) -> list[int]:
        """Ids of the complete loads of a Bronze table; an input table read in place is load 0."""
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        own = self.current_version("bronze", feed.name)
        if own is None:
            return [0] if self.input_path(f"bronze_{feed.name}") else []
        added = sorted(int(name.split("=", 1)[1]) for name in self.storage.marked(own, "load_id=*"))
        return [0, *added] if self.over_input(own) else added

    def bronze(self, feed: Feed | str, loads: list[int] | None = None) -> DataFrame:
        """The Bronze table of a feed, or only its loads with the given ids."""
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        schema = feed.bronze_schema()
        loads = self.loads(feed) if loads is None else loads
        if not loads:
            return self.spark.createDataFrame([], schema)
        own = self.current_version("bronze", feed.name)
        in_place = own is None or self.over_input(own)
        paths = [self.input_path(f"bronze_{feed.name}") if in_place and n == 0 else f"{own}/load_id={n}" for n in loads]
        return self.spark.read.schema(schema).parquet(*paths)

    def bronze_history(self, feed: Feed | str) -> DataFrame:
        """Rows of all snapshots that a Bronze dimension ever held, those that a later one replaced included."""
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        base, source = self.table_dir("bronze", feed.name), self.input_path(f"bronze_{feed.name}")
        versions = self.storage.marked(base, "version-*")
        paths = [f"{base}/{v}/{load}" for v in versions for load in self.storage.marked(f"{base}/{v}", "load_id=*")]
        paths += [source] if source else []
        return self.spark.read.schema(feed.bronze_schema()).parquet(*paths) if paths else self.spark.createDataFrame([], feed.bronze_schema())

    def own_bronze(self, feed: Feed | str) -> str:
        """The lake's own Bronze folder.  The first write starts it over the input table, which is not copied."""
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        own = self.current_version("bronze", feed.name)
        if own is not None:
            return own
        path = f"{self.table_dir('bronze', feed.name)}/{new_version_name()}"
        if self.input_path(f"bronze_{feed.name}") is not None:
            if feed.fact:
                taken = self.bronze(feed).select(F.col("_source_file").alias("file_path")).distinct()
                taken.write.parquet(f"{self._history_dir(feed, path)}/load_id=0")
            self.storage.touch(f"{path}/_over_input")
        self.storage.touch(f"{path}/_SUCCESS")
        return path

    def _history_dir(self, feed: Feed, own: str) -> str:
        return f"{self.table_dir('history', feed.name)}/{own.rsplit('/', 1)[1]}"

    def _rejects_dir(self, feed: Feed, own: str) -> str:
        return f"{self.state_dir('rejects')}/{feed.name}/{own.rsplit('/', 1)[1]}"

    def _write_load(
        self, feed: Feed, own: str, load_id: int, rows: DataFrame,
        paths: DataFrame | None = None, rejects: DataFrame | None = None,
    ) -> None:
        """Write one load of a Bronze generation, complete or not at all.

        The rows are written aside and moved into place last, so readers and streams see all of the
        load or nothing, and its history and rejected lines count only with it.
        """
        aside = f"{self.state_dir('staging')}/load-{uuid.uuid4().hex}"
        rows.select(*feed.bronze_schema().fieldNames()).write.parquet(aside)
        if feed.fact:
            if paths is None:
                written = self.spark.read.schema(feed.bronze_schema()).parquet(aside)
                paths = written.select(F.col("_source_file").alias("file_path"))
            paths.select("file_path").distinct().write.parquet(f"{self._history_dir(feed, own)}/load_id={load_id}")
        if rejects is not None:
            rejects.write.parquet(f"{self._rejects_dir(feed, own)}/load_id={load_id}")
        self.storage.rename(aside, f"{own}/load_id={load_id}")

    def next_load(self, feed: Feed | str) -> int:
        """A load id above all that were ever begun in the current generation, finished or not."""
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        own = self.own_bronze(feed)
        begun = [
            name for folder in (own, self._history_dir(feed, own), self._rejects_dir(feed, own))
            for name in self.storage.children(folder)
        ]
        return max((int(c.split("=", 1)[1]) for c in begun if c.startswith("load_id=")), default=0) + 1

    def append_bronze(
        self, feed: Feed | str, rows: DataFrame, paths: DataFrame | None = None, rejects: DataFrame | None = None
    ) -> int:
        """Append one load to a Bronze fact table; returns the load id used.

        `paths` (``file_path``) lists the files that the load took, those without an accepted
        line included; by default they are the source files of the rows.  `rejects` are the lines
        that did not load.
        """
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        load_id = self.next_load(feed)
        self._write_load(feed, self.own_bronze(feed), load_id, rows, paths, rejects)
        return load_id

    def replace_bronze(
        self, feed: Feed | str, rows: DataFrame, paths: DataFrame | None = None, rejects: DataFrame | None = None
    ) -> DataFrame:
        """Make `rows` the whole Bronze table (snapshot swap or backfill), as a new version."""
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        path = f"{self.table_dir('bronze', feed.name)}/{new_version_name()}"
        # Ids go on from the replaced table, so its merge mark never covers the new rows.
        load_id = self.next_load(feed) if self.current_version("bronze", feed.name) else 1
        self._write_load(feed, path, load_id, rows, paths, rejects)
        self.storage.touch(f"{path}/_SUCCESS")
        return self.bronze(feed)

    def loaded_paths(self, feed: Feed | str) -> DataFrame:
        """Paths of the files that complete loads of a fact feed took (its load history)."""
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        own = self.current_version("bronze", feed.name)
        if own is None:
            return self.bronze(feed).select(F.col("_source_file").alias("file_path")).distinct()
        loads = [f"load_id={n}" for n in self.loads(feed)]
        if not loads:
            return self.spark.createDataFrame([], "file_path string")
        history = self._history_dir(feed, own)
        return self.spark.read.schema("file_path string").parquet(*[f"{history}/{load}" for load in loads])

    def rejected_lines(self, feed: Feed | str) -> DataFrame:
        """Lines that complete loads of the current generation set aside."""
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        own = self.current_version("bronze", feed.name)
        folder = self._rejects_dir(feed, own) if own else ""
        loads = set(self.storage.marked(own, "load_id=*")) & set(self.storage.children(folder)) if own else set()
        if not loads:
            return self.spark.createDataFrame([], REJECTS_SCHEMA)
        return self.spark.read.schema(REJECTS_SCHEMA).parquet(*[f"{folder}/{load}" for load in sorted(loads)])

    # ------------------------------------------------------ landing and logs
    def own_landing_files(self) -> str:
        """The lake's append-only listing folder, adopting the input listing on first use."""
        own = self.table_dir("landing", "arrivals")
        if not self.storage.exists(f"{own}/_SUCCESS"):
            src = self.input_path("landing_files")
            if src is not None:
                self.spark.read.schema(LANDING_FILES_SCHEMA).parquet(src).write.mode("append").parquet(own)
            else:
                self.spark.createDataFrame([], LANDING_FILES_SCHEMA).write.mode("append").parquet(own)
        return own

    def landing_files(self) -> DataFrame:
        """The listing of landed files, one row per arrival."""
        files = landing.list_folder(self.spark, self.landing) if self.landing else self._listed_files()
        return files if self.arrived_by is None else files.where(F.col("arrived_at") <= timestamp_literal(self.arrived_by))

    def lines_of(self, paths: DataFrame, archived: bool = False) -> DataFrame:
        """Lines of the landed files named in ``file_path``; with `archived`, also of files that have left the landing area."""
        if self.landing or self.arrived_by:
            paths = paths.join(self.landing_files().select("file_path"), "file_path", "left_semi")
        if self.landing:
            names = sorted(r[0] for r in paths.select("file_path").distinct().collect())
            return landing.read_files(self.spark, self.landing, names, f"{self.state_dir('staging')}/text-{uuid.uuid4().hex}")
        lines = self.landing_lines()
        if archived:
            lines = landing.with_archive(lines, self.archive_lines())
        return landing.lines_of(lines, paths)

    def _listed_files(self) -> DataFrame:
        own = self.table_dir("landing", "arrivals")
        if self.storage.exists(f"{own}/_SUCCESS"):
            return self.spark.read.schema(LANDING_FILES_SCHEMA).parquet(own)
        return self._input_or_own("landing", "files", "landing_files", LANDING_FILES_SCHEMA)

    def landing_lines(self) -> DataFrame:
        return self._input_or_own("landing", "lines", "landing_lines", LANDING_LINES_SCHEMA)

    def archive_lines(self) -> DataFrame:
        """Lines of files that have left the landing area."""
        return self._input_or_own("landing", "archive", "archive_lines", LANDING_LINES_SCHEMA)

    def task_history(self) -> DataFrame:
        path = self.input_path("task_history")
        if path is None:
            return self.read_table("log", "task_history")
        return self.spark.read.parquet(path)

    def _input_or_own(self, layer, name, input_name, schema) -> DataFrame:
        own = self.current_version(layer, name)
        if own is not None:
            return self.spark.read.schema(schema).parquet(own)
        path = self.input_path(input_name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def run_log(self) -> DataFrame:
        own = self.table_dir("log", "run_log")
        if self.storage.exists(f"{own}/_SUCCESS"):
            return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(own)
        path = self.input_path("run_log")
        if path is None:
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(path)

    def append_run_log(self, rows: DataFrame) -> None:
        own = self.table_dir("log", "run_log")
        if not self.storage.exists(f"{own}/_SUCCESS"):
            path = self.input_path("run_log")
            if path is not None:
                self.spark.read.schema(RUN_LOG_SCHEMA).parquet(path).write.mode("append").parquet(own)
        rows.select(*RUN_LOG_SCHEMA.fieldNames()).write.mode("append").parquet(own)
