"""Where jobs write: a shared folder taken from the session.

Stateful jobs (loads, clones, versioned tables, materialized results, stream
checkpoints) write under one warehouse folder.  On a cluster that folder must
be shared storage, so it is derived from ``spark.checkpoint.dir`` (or an
explicit ``galley.warehouse.dir`` setting) rather than from any local
temporary directory.  Each run gets its own sub-folder so that runs never
overwrite each other.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "galley.warehouse.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and written tables."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or galley.warehouse.dir)"
        )
    return root


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return os.path.join(shared_root(spark), "galley", f"{label}-{uuid.uuid4().hex[:12]}")


def delete_at_end(spark: SparkSession, folder: str) -> None:
    """Make the new ``folder``, and let its file system delete it when Spark's driver process ends."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.mkdirs(path) or files.listStatus(path):
        raise FileExistsError(folder)
    files.deleteOnExit(path)


def publish_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Let the catalog table ``name`` (``zone.table``) show the Parquet files at ``path``.

    A table of that name is pointed to the new files; its old ones stay where
    they are.  It lasts as long as the session's catalog does.
    """
    zone = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {zone} LOCATION '{new_run_root(spark, zone)}'")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, "parquet", schema)


def save_view(spark: SparkSession, name: str, query: str, comment: str | None = None) -> None:
    """Create or replace the catalog view ``name`` (``zone.view``), with a comment that the catalog shows."""
    zone = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {zone} LOCATION '{new_run_root(spark, zone)}'")
    words = "" if comment is None else "COMMENT '" + comment.replace("'", "\\'") + "'"
    spark.sql(f"CREATE OR REPLACE VIEW {name} {words} AS {query}")


def save_as_view(df: DataFrame, name: str, comment: str | None = None) -> DataFrame:
    """Store the rows of ``df`` and let the catalog view ``name`` (``zone.view``) show them."""
    path = new_run_root(df.sparkSession, name)
    df.write.parquet(path)
    save_view(df.sparkSession, name, f"SELECT * FROM parquet.`{path}`", comment)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_files(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """``file_name`` (the path below ``folder``) and ``size_bytes`` of the files at any depth that hold data.

    The glob ``names`` picks among their own names.  Spark lists the folders, many of them in parallel, and
    doesn't read the files.  As everywhere in Spark, names that start with ``_`` or ``.`` are left out.
    """
    found = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter=names).load(folder)
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    root = re.sub(scheme, "", folder).rstrip("/") + "/"
    return found.select(
        F.substr(F.regexp_replace("path", scheme, ""), F.lit(len(root) + 1)).alias("file_name"),
        F.col("length").alias("size_bytes"),
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS or object store).

    Uses the public reader: the ``binaryFile`` source has a fixed schema, so
    loading an existing folder (even an empty one) only lists it, while a
    missing path fails at load time with ``PATH_NOT_FOUND``.
    """
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error.getCondition() or "") or "Path does not exist" in str(error):
            return False
        raise
    return True
