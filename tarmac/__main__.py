"""Run one job from the command line and store its result as Parquet.

    python -m tarmac --list
    python -m tarmac report_delay /data/tables /data/out/report
    spark-submit --py-files tarmac.zip tarmac/__main__.py report_delay s3a://bucket/tables s3a://bucket/out/report

The job reads the tables in the given folder; its own side outputs
(quarantine, text, topics) go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tarmac.session import JOBS

JOB_MODULES = (
    "tarmac.plans.reports",
    "tarmac.plans.flights",
    "tarmac.plans.messages",
    "tarmac.plans.text",
    "tarmac.plans.custom",
    "tarmac.plans.punctuality",
    "tarmac.streaming.jobs",
)


def load_jobs() -> dict:
    for module in JOB_MODULES:
        importlib.import_module(module)
    return JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description="Run a tarmac job and write its result as Parquet.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="new folder for the job's result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = load_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    jobs[args.job](spark, args.tables_dir).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
