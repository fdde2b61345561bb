"""Stage jobs: list, read and validate staged files; load them into the raw zone.

Each job reads the stage (``stage_lines``) and the earlier load log
(``copy_log``) from a source folder and writes into a fresh load store under
the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.catalog import RAW_TABLES, read_table
from galley.sources import loader, stage
from galley.warehouse import new_run_root


def _store(spark: SparkSession, source: str) -> loader.LoadStore:
    return loader.LoadStore.create(spark, read_table(spark, source, "copy_log"))


def _lines(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "stage_lines")


def stage_list(spark: SparkSession, source: str, prefix: str = "raw_pos/order_header/") -> DataFrame:
    """Files under a stage prefix with their line counts and modification times."""
    return stage.list_files(_lines(spark, source), prefix)


def csv_stage_read(spark: SparkSession, source: str, prefix: str = "raw_pos/order_header/") -> DataFrame:
    """Staged order-header lines typed with the header schema and flagged valid or bad."""
    return stage.read_header_files(_lines(spark, source), prefix)


def validate_staged_rows(spark: SparkSession, source: str, quarantine: str | None = None) -> DataFrame:
    """Write every bad staged line to a quarantine table and return it."""
    quarantine = quarantine or os.path.join(new_run_root(spark, "quarantine"), "bad_lines")
    stage.bad_lines(_lines(spark, source)).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def copy_into(
    spark: SparkSession, source: str, prefix: str = "raw_pos/order_header/", target: str = "order_header"
) -> DataFrame:
    """Append the new, whole, valid files under ``prefix`` to ``target``; return the appended rows."""
    appended, _ = loader.copy_into(_store(spark, source), _lines(spark, source), prefix, target)
    return appended


def load_raw_zone(spark: SparkSession, source: str, subset: bool = False) -> DataFrame:
    """Load all eight raw tables from the stage and report per table."""
    store = _store(spark, source)
    audit = loader.load_raw_zone(store, _lines(spark, source), subset)
    return loader.summarize_by_table(audit)


def file_load_latency(lines: DataFrame, copy_log: DataFrame) -> DataFrame:
    """Per loaded file: when it was staged, when it was loaded, and the seconds in between.

    The stage is reduced to one row per file before it meets the load log, so
    a file with many lines costs one partial row per task.
    """
    staged = lines.groupBy("file_name").agg(F.max("file_modified_at").alias("modified_at"))
    loads = copy_log.where(F.col("status") == "LOADED").select("file_name", "table_name", "loaded_at")
    joined = loads.join(staged, "file_name")
    # Zone-less difference: no time zone (or daylight-saving change) enters it.
    micros = F.timestamp_diff("MICROSECOND", F.col("modified_at"), F.col("loaded_at"))
    return joined.select(
        "file_name", "table_name", "modified_at", "loaded_at",
        (micros.cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)").alias("latency_seconds"),
    )


def stage_load_latency(spark: SparkSession, source: str) -> DataFrame:
    """Per file loaded from the stage: modification time, load time and the latency between them."""
    return file_load_latency(_lines(spark, source), read_table(spark, source, "copy_log"))


def load_history(spark: SparkSession, source: str) -> DataFrame:
    """Per-file audit of a full stage load (status, rows loaded, bad lines), also kept in the log."""
    store = _store(spark, source)
    loader.load_raw_zone(store, _lines(spark, source), subset=False)
    return store.own_log().select(*loader.AUDIT_COLUMNS)


def resume_load(spark: SparkSession, source: str, store_root: str | None = None) -> DataFrame:
    """Finish an interrupted stage load; report rows and files added by all runs together.

    ``store_root`` names the load store of the interrupted run; the restarted
    load skips every file that run committed, so each file ends up loaded
    exactly once however often the load is stopped and restarted.
    """
    store = loader.LoadStore.create(spark, read_table(spark, source, "copy_log"), store_root)
    lines = _lines(spark, source)
    loader.load_raw_zone(store, lines, subset=False, tables=RAW_TABLES)
    added = loader.added_by_table(store)
    tables = _staged_tables(spark, lines)
    return tables.join(added, "table_name", "left").selectExpr(
        "table_name", "coalesce(rows_added, 0L) AS rows_added", "coalesce(files_added, 0L) AS files_added"
    )


def _staged_tables(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Raw tables with at least one staged file under their (non-subset) prefix."""
    prefixes = {t: stage.prefix_for(t) for t in RAW_TABLES}
    return (
        lines.select(stage.table_by_prefix(F.col("file_name"), prefixes).alias("table_name"))
        .where(F.col("table_name").isNotNull())
        .distinct()
    )


# ---------------------------------------------------------------- SQL stating each result (DuckDB dialect)

STAGE_LOAD_LATENCY_SQL = """
SELECT c.file_name, c.table_name, s.modified_at, c.loaded_at,
       CAST((epoch_us(c.loaded_at) - epoch_us(s.modified_at)) / 1000000.0 AS DECIMAL(18,6)) AS latency_seconds
FROM copy_log c
JOIN (SELECT file_name, max(file_modified_at) AS modified_at FROM stage_lines GROUP BY file_name) s
  ON c.file_name = s.file_name
WHERE c.status = 'LOADED'"""

STAGE_LIST_SQL = """
SELECT file_name, count(line) AS line_count, max(file_modified_at) AS modified_at
FROM stage_lines WHERE starts_with(file_name, 'raw_pos/order_header/')
GROUP BY file_name"""
