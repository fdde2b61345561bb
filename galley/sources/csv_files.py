"""Folders of real CSV files, read in a chosen format and loaded into a typed table.

Files are read as text, one record per line, so that Spark can split large
ones.  Records are checked by the same rules as staged lines.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.catalog import RAW_SCHEMAS
from galley.sources import stage
from galley.warehouse import new_run_root, publish_table

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _below(folder: str, path: Column) -> Column:
    """The part of a file's path below ``folder``; Spark gives paths as URIs."""
    root = re.sub(_SCHEME, "", folder).rstrip("/") + "/"
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(F.regexp_replace(plain, _SCHEME, ""), F.lit(len(root) + 1))


def list_csv_files(spark: SparkSession, folder: str, prefix: str = "", spread: int = 200) -> DataFrame:
    """The files below ``folder`` whose path there starts with ``prefix``: ``file_name, size_bytes, modified_at``.

    Empty files are listed too; Spark's own readers pass over them.  Tasks list the
    files: the driver only looks for folders until there are ``spread`` of them.
    """
    storage, root = fs.FileSystem.from_uri(folder)
    whole, single = [root], []  # folders to list with all below them, and those to list alone
    while whole and len(whole) + len(single) < spread:
        single.append(whole.pop(0))
        whole += [f.path for f in storage.get_file_info(fs.FileSelector(single[-1])) if f.type == fs.FileType.Directory]

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, below in zip(batch["path"].to_pylist(), batch["below"].to_pylist()):
                files = [f for f in storage.get_file_info(fs.FileSelector(path, recursive=below)) if f.type == fs.FileType.File]
                yield pa.RecordBatch.from_arrays([
                    pa.array([f.path[len(root):].lstrip("/") for f in files], pa.string()), pa.array([f.size for f in files], pa.int64()),
                    pa.array([f.mtime_ns // 1000 for f in files], pa.timestamp("us", "UTC")),
                ], names=["file_name", "size_bytes", "modified_at"])

    folders = spark.createDataFrame([*((p, False) for p in single), *((p, True) for p in whole)], "path string, below boolean")
    listed = folders.repartition(len(single) + len(whole)).mapInArrow(entries, "file_name string, size_bytes long, modified_at timestamp")
    return listed.where(F.col("file_name").startswith(prefix))


def _skip_lines(count: int):
    """Drop the first ``count`` lines of every file; a file's first block holds them, in order."""

    def skip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, int] = {}
        for batch in batches:
            keep = []
            for name, start in zip(batch["file_name"].to_pylist(), batch["start"].to_pylist()):
                keep.append(start > 0 or seen.get(name, 0) >= count)
                seen[name] = seen.get(name, 0) + 1
            yield pa.RecordBatch.from_arrays(
                [pc.filter(batch[c], pa.array(keep, pa.bool_())) for c in ("file_name", "line")], names=["file_name", "line"]
            )

    return skip


def read_csv_lines(spark: SparkSession, folder: str, prefix: str = "", header_lines: int = 0) -> DataFrame:
    """``file_name, line`` of every line below ``folder`` whose file name starts with ``prefix``.

    ``header_lines`` lines are left out at the start of each file.  Empty files
    give no lines.  A record must not hold a line end.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(folder)
    lines = text.select(
        _below(folder, F.col("_metadata.file_path")).alias("file_name"), F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("start"),
    ).where(F.col("file_name").startswith(prefix))
    if header_lines:
        return lines.mapInArrow(_skip_lines(header_lines), "file_name string, line string")
    return lines.drop("start")


def raw_table_name(table: str) -> str:
    """The catalog name of a raw table: loyalty members have a zone of their own."""
    return f"{'raw_customer' if table == 'customer_loyalty' else 'raw_pos'}.{table}"


def replace_from_csv(
    spark: SparkSession, folder: str, prefix: str, table: str,
    delimiter: str = ",", quote: str = '"', header_lines: int = 0, line_ends: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fill ``table`` anew from CSV files; return its rows, the bad records and a log of the files.

    The rows go to a fresh folder, which the catalog table (see
    :func:`raw_table_name`) then shows, so rows of earlier loads don't count.  A
    bad record is set aside alone (``file_name, line``), and the rest of its file
    loads.  The log has a row for each file, empty ones included:
    ``file_name, rows_loaded, error_count``.

    With ``line_ends``, quoted fields may hold line ends.  Each file is then read
    by one task, and header lines can't be skipped.
    """
    path = os.path.join(new_run_root(spark, "csv-load"), table)
    if line_ends:
        if header_lines:
            raise ValueError("header lines can't be skipped in files whose fields hold line ends")
        parsed = stage.parse_files(spark.read, folder, table, delimiter, quote)
        parsed = parsed.select(_below(folder, F.col("path")).alias("file_name"), *parsed.columns[1:])
        parsed = parsed.where(F.col("file_name").startswith(prefix))
    else:
        lines = read_csv_lines(spark, folder, prefix, header_lines).withColumn("line_no", F.lit(None).cast("int"))
        parsed = stage.parse_lines(lines, table, delimiter, quote).drop("line_no")
        parsed = parsed.withColumn("line", F.when(~F.col("is_valid"), F.col("line")))
    parsed.write.partitionBy("is_valid").parquet(path)
    stored = spark.read.schema(parsed.schema).parquet(path)

    rows = stored.where("is_valid").select("file_name", *RAW_SCHEMAS[table].names)
    publish_table(spark, raw_table_name(table), RAW_SCHEMAS[table], os.path.join(path, "is_valid=true"))
    counts = stored.groupBy("file_name").agg(
        F.count_if("is_valid").alias("rows_loaded"), F.count_if(~F.col("is_valid")).alias("error_count")
    )
    log = list_csv_files(spark, folder, prefix).select("file_name").join(counts, "file_name", "left").fillna(0)
    log.write.parquet(os.path.join(os.path.dirname(path), "load_log"))
    return rows, stored.where("NOT is_valid").select("file_name", "line"), log
