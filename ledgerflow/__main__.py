"""Command line: run one job over a folder of input tables.

    python -m ledgerflow JOB DATA_DIR [--out PATH] [--show N]

With --out the result is written as Parquet (replacing the folder);
otherwise the first N rows are printed. `python -m ledgerflow --list` names
the jobs. The Spark session comes from spark-submit or a local default, and
job tables go under its `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerflow import jobs

_INPUT_READERS = ("bronze", "stored_bronze", "landed_batches", "messages")


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _INPUT_READERS
    }


def main(argv=None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Run a ledgerflow job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in registry.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
