"""Run one job from the command line or spark-submit.

    python -m tillroll JOB TABLES_DIR [--show N] [--output PATH]

The session comes from the environment (spark-submit settings or a local default); the
job's result is shown, or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import inspect

from tillroll import tasks


def available_jobs() -> dict:
    skip = {"open_lake", "second_latest_load", "newest_landed_day"}
    return {
        name: fn for name, fn in inspect.getmembers(tasks, inspect.isfunction)
        if fn.__module__ == tasks.__name__ and not name.startswith("_") and name not in skip
    }


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tillroll", description="Run one retail lake job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this path instead of printing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
