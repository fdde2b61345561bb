"""Intermediate tables on the shared folder of the session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from galley.warehouse import new_run_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Drop a write's shuffle files when it ends: its result is on shared storage by then."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def written(df: DataFrame, label: str, *folders: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder, divided by the columns ``folders``, and read it back.

    This cuts the lineage: a later stage that loses an executor reads the
    table again instead of running everything before it.
    """
    spark = df.sparkSession
    path = new_run_root(spark, label)
    with _shuffle_files_freed(spark):
        df.write.option("compression", "zstd").partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
