"""Fresh lakes over hand-made input tables written to a temporary folder."""

from __future__ import annotations

import tempfile

from tillroll.schemas import FEEDS, LANDING_FILES_SCHEMA, LANDING_LINES_SCHEMA, RUN_LOG_SCHEMA
from tillroll.session import new_workspace
from tillroll.sources.lake import Lake

from builders import bronze


def make_inputs(spark, bronze_rows: dict | None = None, files=None, lines=None, run_log=None) -> str:
    folder = tempfile.mkdtemp(prefix="tillroll-inputs-")
    for feed in FEEDS:
        rows = (bronze_rows or {}).get(feed, [])
        bronze(spark, feed, rows).write.parquet(f"{folder}/bronze_{feed}.parquet")
    spark.createDataFrame(files or [], LANDING_FILES_SCHEMA).write.parquet(f"{folder}/landing_files.parquet")
    spark.createDataFrame(lines or [], LANDING_LINES_SCHEMA).write.parquet(f"{folder}/landing_lines.parquet")
    spark.createDataFrame(run_log or [], RUN_LOG_SCHEMA).write.parquet(f"{folder}/run_log.parquet")
    return folder


def make_lake(spark, **kwargs) -> Lake:
    return Lake(spark, new_workspace(spark, "test-lake"), inputs=make_inputs(spark, **kwargs))
