"""Run one job from the command line, for example under spark-submit.

    python -m ledgerline JOB TABLES [--output PATH] [--show N]

``TABLES`` is the folder holding the inputs as ``<name>.parquet``. The job's
result is written as Parquet to ``--output`` (a new folder) or shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerline.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist yet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerline {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
