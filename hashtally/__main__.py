"""Run one job from the command line.

    python -m hashtally JOB FOLDER [--output PATH] [--show N]

FOLDER holds the input tables as Parquet.  With ``--output`` the result is written
there as Parquet (the path must not exist yet); otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from hashtally import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hashtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="one of: " + ", ".join(job_names()))
    parser.add_argument("folder", help="folder holding the input tables as Parquet")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"hashtally {args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    # A rejected load ends the command with an error.
    strict = {"strict": True} if "strict" in inspect.signature(job).parameters else {}
    result = job(spark, args.folder, **strict)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
