"""Run one job from the command line and write its result.

    spark-submit spendcast/cli.py training_table /data/retail /data/out/training_table
    python -m spendcast.cli --list

The session comes from spark-submit (or a local default); jobs that write
their own files put them under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

import os
import sys

from pyspark.sql import SparkSession

if __package__ in (None, ""):  # started as a file
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from spendcast.plans import baskets, customer_tables, end_to_end, forecasting, ingest, loyalty, modeling, sales, segments

MODULES = [customer_tables, modeling, segments, loyalty, sales, baskets, forecasting, ingest, end_to_end]


def jobs() -> dict:
    """Every public job function of (spark, tables_dir) in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters.values()
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "tables_dir"] and name != "clean_and_anchor":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a spendcast job over a folder of Parquet tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding invoice_lines.parquet and the other tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in registry or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output path")
    spark = SparkSession.builder.appName(f"spendcast-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
