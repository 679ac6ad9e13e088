"""Run one job from the command line, e.g. with spark-submit.

    spark-submit --py-files slabstat.zip slabstat/__main__.py grade_ladder /data/cards --output /data/out/grade_ladder
    python -m slabstat --list

(``slabstat.zip`` is the zipped ``slabstat`` folder, shipped to the executors.)

Without ``--output`` the first rows are printed.  Jobs are the
``(spark, data_dir)`` functions of ``slabstat.plans``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from slabstat.plans import demand, ingest, landing, market, raw, trends, watched

MODULES = (market, raw, demand, trends, watched, landing, ingest)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="slabstat", description="Run one card-price job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return
    if args.job not in available or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = SparkSession.builder.appName(f"slabstat-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
