"""Command-line runner: ``python -m marketlens JOB DATA_DIR [--show N] [--csv PATH]``.

Runs one job of the catalog over a data folder on a local Spark session (or the one
``spark-submit`` provides) and prints the first rows, or writes the result as CSV.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marketlens.plans.catalog import JOBS
from marketlens.sources.files import csv_export


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name; omit to list the jobs")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--csv", help="write the whole result as CSV here instead of printing")
    args = parser.parse_args(argv)
    if not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = (
        SparkSession.builder.appName(f"marketlens-{args.job}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = JOBS[args.job](spark, args.data_dir)
    if args.csv:
        csv_export(result, args.csv)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
