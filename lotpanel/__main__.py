"""Run one job over a folder of tables and write its result to a new folder.

    python -m lotpanel list
    python -m lotpanel run feature_mart /data/tables /data/out/feature_mart [--format parquet|csv]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lotpanel.jobs import catalogue


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lotpanel")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("out", help="output folder (must not exist yet)")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"lotpanel-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.base_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
