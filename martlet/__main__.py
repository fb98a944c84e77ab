"""Run one job on a folder of source tables.

    python -m martlet <job> <source_dir> [--out <path>] [--show <n>]

With --out the result is written there as Parquet (replacing it); otherwise
the first rows are printed. ``python -m martlet --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from martlet import jobs


def available_jobs() -> dict:
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name == "workspace":
            continue
        found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martlet", description="Run a martlet job on a folder of source tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return
    if args.job not in found or not args.source_dir:
        parser.error(f"name a job and a source folder; jobs: {', '.join(sorted(found))}")
    # A batch run needs no web page; the Spark UI stays off.
    spark = (
        SparkSession.builder.appName(f"martlet-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    )
    result = found[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
