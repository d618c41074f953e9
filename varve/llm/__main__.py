"""Run one corpus job over a folder of tables: ``python -m varve.llm JOB FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from varve.llm.jobs import JOBS
from varve.runtime.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="varve.llm")
    parser.add_argument("job", choices=jobs, metavar="job", help="one of: %(choices)s")
    parser.add_argument("tables", help="the folder with the input tables")
    parser.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    result_df = jobs[args.job](spark or build_session(master=args.master), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
