"""Run one job by name and write its result as Parquet.

    spark-submit --py-files hopgrid.zip -m hopgrid JOB INPUT_FOLDER OUTPUT_PATH
    python -m hopgrid JOB INPUT_FOLDER OUTPUT_PATH

``INPUT_FOLDER`` holds the input tables as ``<name>.parquet``; ``JOB`` is a
function name of ``hopgrid.jobs`` (``python -m hopgrid --list`` prints them).
Jobs that export files or keep incremental state write them below
``spark.checkpoint.dir`` as well.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hopgrid import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hopgrid", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("input", nargs="?", help="folder with the input tables")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.input and args.output) or args.job not in job_names():
        parser.error("give a job name from --list, an input folder and an output path")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"hopgrid-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.input).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
