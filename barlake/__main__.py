"""Run one job from the command line and write its result as Parquet.

    python -m barlake JOB DATA_DIR OUTPUT [--out-dir WORK]

``DATA_DIR`` holds the landed tables; ``OUTPUT`` receives the result
(overwritten).  ``--out-dir`` names the folder for the tables, reports and
checkpoints a job maintains (default: a fresh folder under
``spark.checkpoint.dir``); passing the same folder again resumes a stream
or loads into the same tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from barlake.plans import bar_jobs, filing_jobs, market_jobs, stream_jobs


def jobs() -> dict:
    """Every job of the plans modules that runs on a data folder alone."""
    found = {}
    for module in (bar_jobs, market_jobs, filing_jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barlake", description="Run one barlake job.")
    parser.add_argument("job", help="job name; 'list' prints the available jobs")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--out-dir", default=None)
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir or not args.output:
        parser.error(f"unknown job or missing folders; jobs: {', '.join(sorted(available))}")
    fn = available[args.job]
    spark = SparkSession.builder.appName(f"barlake-{args.job}").getOrCreate()
    kwargs = {}
    if args.out_dir and "out_dir" in inspect.signature(fn).parameters:
        kwargs["out_dir"] = args.out_dir
    fn(spark, args.data_dir, **kwargs).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
