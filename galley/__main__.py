"""Run one job from the command line and write its result as Parquet.

    python -m galley plans.marts.harmonized_orders /data/pos /out/harmonized_orders

The first argument names a job function inside the package (``module.function``
relative to ``galley``); the job reads its tables from the source folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main() -> None:
    """Parse the command line, run the named job and write its result."""
    parser = argparse.ArgumentParser(prog="python -m galley", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job function, e.g. plans.marts.harmonized_orders")
    parser.add_argument("source", help="folder holding one Parquet dataset per table")
    parser.add_argument("output", help="where to write the result as Parquet")
    args = parser.parse_args()
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"galley.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"galley {args.job}").getOrCreate()
    job(spark, args.source).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
