"""Run one named job over a star folder: ``python -m shelfwise <job> <star_folder> [--out PATH]``.

The job names are the functions of :mod:`shelfwise.plans.queries`.  Without
``--out`` the first rows are shown; with it the result is written as Parquet.
``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shelfwise.plans import queries
from shelfwise.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == queries.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("star", nargs="?", help="folder holding <table>.parquet for the six star tables")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.star:
        parser.error(f"unknown job {args.job!r} or missing star folder")
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(f"shelfwise-{args.job}")
    result = getattr(queries, args.job)(spark, args.star)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
