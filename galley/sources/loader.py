"""Whole-file loads from the stage into typed raw tables, with a load log.

A load store keeps, under one shared folder, each raw table as a set of load
batches (``tables/<table>/load_id=<id>/``) and a log of file loads
(``load_log/load_id=<id>/``).  A load parses every staged line once and writes
it as a typed row, good ones apart from bad ones.  What it wrote says how many bad lines each
file has; with that the load appends one log row per file, and these decide
which files show.  So a file's rows and its log row become visible
together, a load that stops at any point leaves nothing visible, and a restarted one
skips exactly the files the log lists as loaded.

Per file, the audit is ``SKIPPED`` when an earlier load (the given log or
this store's) lists it as loaded, else ``LOAD_FAILED`` when any of its lines
is bad (a failed file adds nothing), else ``LOADED``.  Bad lines are counted
for every file, skipped ones included.  Everything is distributed: per-file
counts come from a partial aggregation.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.catalog import LOG_SCHEMAS, RAW_SCHEMAS, RAW_TABLES
from galley.sources import stage
from galley.warehouse import new_run_root, path_exists

LOG_SCHEMA = T.StructType(
    list(LOG_SCHEMAS["copy_log"].fields) + [T.StructField("load_id", T.StringType(), True)]
)
AUDIT_COLUMNS = ("file_name", "table_name", "status", "rows_loaded", "error_count")


@dataclass
class LoadStore:
    """Raw tables and load log of one warehouse folder."""

    spark: SparkSession
    root: str
    given_log: DataFrame | None = None

    @classmethod
    def create(cls, spark: SparkSession, given_log: DataFrame | None = None, root: str | None = None) -> "LoadStore":
        return cls(spark, root or new_run_root(spark, "load"), given_log)

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    @property
    def log_path(self) -> str:
        return os.path.join(self.root, "load_log")

    def table_path(self, table: str) -> str:
        return os.path.join(self.root, "tables", table)

    def own_log(self) -> DataFrame:
        """Log rows written by loads into this store."""
        if not self._exists(self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def log(self) -> DataFrame:
        """Every file load known to this store: the given log followed by its own."""
        own = self.own_log()
        if self.given_log is None:
            return own
        given = self.given_log.select(*LOG_SCHEMAS["copy_log"].names, F.lit(None).cast("string").alias("load_id"))
        return given.unionByName(own)

    def loaded_files(self) -> DataFrame:
        return self.log().where(F.col("status") == "LOADED").select("file_name").distinct()

    @property
    def tables_path(self) -> str:
        return os.path.join(self.root, "_tables")

    def declared_tables(self) -> set[str]:
        if not self._exists(self.tables_path):
            return set()
        return {r[0] for r in self.spark.read.parquet(self.tables_path).select("table_name").collect()}

    def ensure_tables(self, tables) -> None:
        """Declare the typed target tables that do not exist yet (one small catalog write)."""
        declared = self.declared_tables()
        missing = [t for t in tables if t not in declared]
        if missing:
            rows = [(t, RAW_SCHEMAS[t].json()) for t in missing]
            self.spark.createDataFrame(rows, "table_name string, schema_json string").coalesce(1).write.mode(
                "append").parquet(self.tables_path)

    def ensure_table(self, table: str) -> None:
        self.ensure_tables([table])

    def _rows(self, table: str, loads: list[str] | None, good: bool) -> DataFrame:
        """Good or bad rows of the files that the log shows (of ``loads``, if given)."""
        if table not in self.declared_tables():
            raise LookupError(f"table {table} does not exist in {self.root}")
        if not self._exists(self.table_path(table)):
            return self.spark.createDataFrame([], batch_schema(table))
        rows = self.spark.read.schema(batch_schema(table)).parquet(self.table_path(table)).where(F.col("is_valid") == good)
        if loads is not None:
            rows = rows.where(F.col("load_id").isin(loads))
        shown = self.own_log().where((F.col("table_name") == table) & (F.col("status") == "LOADED"))
        return rows.join(shown.select("load_id", "file_name"), ["load_id", "file_name"], "left_semi")

    def read_table(self, table: str, loads: list[str] | None = None) -> DataFrame:
        """The rows of a raw table with ``file_name`` and ``line_no``: those of all loaded files (of ``loads``, if given)."""
        return self._rows(table, loads, True).select(*RAW_SCHEMAS[table].names, "file_name", "line_no")

    def quarantined(self, table: str) -> DataFrame:
        """The bad lines of files that were loaded without them: ``file_name, line_no, line``."""
        return self._rows(table, None, False).select("file_name", "line_no", "line")


def batch_schema(table: str) -> T.StructType:
    """How a load batch stores the lines of a raw table; ``line`` is the text of a bad one."""
    return T.StructType([
        *RAW_SCHEMAS[table].fields, T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()), T.StructField("load_id", T.StringType()), T.StructField("is_valid", T.BooleanType()),
    ])


def load_prefixes(
    store: LoadStore, lines: DataFrame, prefixes: dict[str, str], whole_files: bool = True
) -> tuple[str, DataFrame]:
    """Load every new file under each table's prefix; return (id of the load, per-file audit).

    Without ``whole_files`` a bad line doesn't hold back the rest of its file: it
    alone is left out, and :meth:`LoadStore.quarantined` gives it with its file and
    position.  Of a file that an earlier load took, only the bad lines are written, to count them.
    """
    store.ensure_tables(list(prefixes))
    load_id = uuid.uuid4().hex
    loaded = store.loaded_files().withColumn("_done", F.lit(True))

    def write_batch(table: str) -> DataFrame:
        """Write the table's lines and count each file's."""
        parsed = stage.parse_lines(stage.under_prefix(lines, prefixes[table]).where(F.col("line").isNotNull()), table)
        rows = stage.kept_rows(parsed.join(loaded, "file_name", "left"), F.col("_done").isNull() | ~F.col("is_valid"))
        text = F.when(~F.col("is_valid"), F.col("line")).alias("line")
        path = os.path.join(store.table_path(table), f"load_id={load_id}")
        rows.select(*RAW_SCHEMAS[table].names, "file_name", "line_no", text, "is_valid").write.partitionBy("is_valid").parquet(path)
        written = store.spark.read.schema("file_name string, is_valid boolean").parquet(path)
        return written.groupBy("file_name").agg(F.count_if("is_valid").alias("good"), F.count_if(~F.col("is_valid")).alias("error_count"))

    files = lines.select("file_name", stage.table_by_prefix(F.col("file_name"), prefixes).alias("table_name")).where(
        F.col("table_name").isNotNull()
    ).distinct()
    staged = [r[0] for r in files.select("table_name").distinct().collect()]
    counts = store.spark.createDataFrame([], "file_name string, good long, error_count long")
    # Batches of different tables are independent jobs; submit them together.
    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = reduce(DataFrame.union, pool.map(write_batch, staged), counts)

    status = (
        F.when(F.col("_done"), "SKIPPED").when(F.lit(whole_files) & (F.col("error_count") > 0), "LOAD_FAILED").otherwise("LOADED")
    )
    audit = files.join(counts, "file_name", "left").join(loaded, "file_name", "left").select(
        "file_name", "table_name", F.localtimestamp().alias("loaded_at"), status.alias("status"),
        F.when(status == "LOADED", F.coalesce("good", F.lit(0))).otherwise(0).alias("rows_loaded"),
        F.coalesce("error_count", F.lit(0)).alias("error_count"),
    )
    path = os.path.join(store.log_path, f"load_id={load_id}")
    audit.coalesce(1).write.parquet(path)
    return load_id, store.spark.read.schema(LOG_SCHEMA).parquet(path).select(*AUDIT_COLUMNS)


def copy_into(store: LoadStore, lines: DataFrame, prefix: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Load every new file under ``prefix`` into ``table``; return (appended rows, per-file audit).

    Files already logged as loaded are skipped; a file with any bad line is
    rejected whole.
    """
    load_id, audit = load_prefixes(store, lines, {table: prefix})
    return store.read_table(table, [load_id]).select("file_name", "line_no", *RAW_SCHEMAS[table].names), audit


def load_raw_zone(
    store: LoadStore, lines: DataFrame, subset: bool = False, tables: tuple[str, ...] = RAW_TABLES
) -> DataFrame:
    """Load every raw table from its stage prefix in one run; return the per-file audit."""
    _, audit = load_prefixes(store, lines, {t: stage.prefix_for(t, subset) for t in tables})
    return audit


def summarize_by_table(audit: DataFrame) -> DataFrame:
    """Per table: files loaded, failed and skipped, and rows loaded."""
    return audit.groupBy("table_name").agg(
        F.count(F.when(F.col("status") == "LOADED", 1)).alias("files_loaded"),
        F.count(F.when(F.col("status") == "LOAD_FAILED", 1)).alias("files_failed"),
        F.count(F.when(F.col("status") == "SKIPPED", 1)).alias("files_skipped"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def added_by_table(store: LoadStore) -> DataFrame:
    """Per table: rows and files added by all loads into this store."""
    loaded = store.own_log().where(F.col("status") == "LOADED")
    return loaded.groupBy("table_name").agg(
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_added"),
        F.count(F.lit(1)).alias("files_added"),
    )
