"""Run one job from the command line and save its result.

    python -m fleetplan <job> <book folder> <output folder> [--format parquet|csv]
    python -m fleetplan --list

The job reads ``<book folder>/<table>.parquet`` and its result is saved as a
new version under ``<output folder>``. The session comes from the usual Spark
configuration (``spark-submit`` options or ``SPARK_*`` settings); a local run
without ``spark.checkpoint.dir`` gets a scratch checkpoint folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetplan import jobs


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in ("book", "sector_dispatch")
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetplan", description="Run a fleetplan job and save its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.job:
        for name in sorted(names):
            print(f"{name}: {(names[name].__doc__ or name).strip().splitlines()[0]}")
        return 0
    if args.job not in names or not args.folder or not args.output:
        parser.error("give a known job, a book folder and an output folder")
    from pyspark.sql import SparkSession

    from fleetplan.session import ensure_checkpoint_dir
    from fleetplan.sources import store

    spark = SparkSession.builder.appName(f"fleetplan-{args.job}").getOrCreate()
    ensure_checkpoint_dir(spark)
    path = store.save(names[args.job](spark, args.folder), args.output, args.format)
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
