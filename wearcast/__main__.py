"""Run one job on a data folder: ``python -m wearcast JOB DATA_DIR [--out PATH] [--show N]``.

Without ``--out`` the job's result is computed and its row count printed;
``--out`` writes it as Parquet and ``--show`` prints its first rows.
``python -m wearcast --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wearcast.jobs import catalogue


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="wearcast", description="Run a wearcast job on a data folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder with the telemetry Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.list:
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error("give a job name (see --list) and a data folder")
    spark = SparkSession.builder.appName(f"wearcast-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
