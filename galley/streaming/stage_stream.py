"""Continuous stage load: order-header files are loaded as they arrive, each exactly once.

The stream reads a landing folder of staged lines (schema of ``stage_lines``)
where every landing file holds whole staged files; Spark's file source never
splits a file across micro-batches, so every micro-batch holds whole staged
files (``files_per_batch`` landing files at most, oldest first).  Each micro-batch runs the same whole-file load as
``copy_into``: files already in the load log are skipped, a file with a bad
line is rejected whole, and a file's rows and its log row are committed
together.  The stream's checkpoint records which landing files were
processed; the load log makes a replayed micro-batch after a restart add
nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from galley.catalog import LOG_SCHEMAS, RAW_SCHEMAS
from galley.sources import loader


def start_stage_load(
    spark: SparkSession,
    landing: str,
    store: loader.LoadStore,
    prefix: str = "raw_pos/order_header/",
    table: str = "order_header",
    checkpoint: str | None = None,
    files_per_batch: int = 100,
):
    """Start the streaming load; returns the running ``StreamingQuery``."""
    lines = (
        spark.readStream.schema(LOG_SCHEMAS["stage_lines"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        loader.copy_into(store, batch, prefix, table)

    return (
        lines.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint or os.path.join(store.root, "_stream_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def loaded_rows(store: loader.LoadStore, table: str = "order_header") -> DataFrame:
    """Rows the stream committed to ``table``, with their file and line position."""
    return store.read_table(table).select("file_name", "line_no", *RAW_SCHEMAS[table].names)


def run_stage_load(spark: SparkSession, landing: str, store: loader.LoadStore,
                   prefix: str = "raw_pos/order_header/", table: str = "order_header",
                   files_per_batch: int = 100) -> DataFrame:
    """Load everything that has arrived in ``landing`` and return the committed rows."""
    query = start_stage_load(spark, landing, store, prefix, table, files_per_batch=files_per_batch)
    query.awaitTermination()
    return loaded_rows(store, table)
