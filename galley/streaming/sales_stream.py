"""Running daily sales per truck from order lines that arrive as a stream, in any order.

The stream carries order lines already joined to their headers
(``truck_id, order_ts, price``).  A stateful aggregation keeps, per truck and
calendar day of ``order_ts``, the revenue (sum of price, nulls ignored) and
the number of lines; a null ``order_ts`` forms its own day.  Event time is
declared with a 30-day watermark, and because state is keyed by day rather
than by a time window, no row is ever dropped as late: a line that arrives
30 days after newer orders still lands in its day.  State holds one row per
(truck, day), so it grows with the fleet and the calendar, not with the
number of orders.

Each micro-batch emits the days it changed (update mode); ``foreachBatch``
merges them into a result snapshot written under the batch id.  A replayed
batch rewrites the same snapshot from the previous one, and the checkpoint
restores the aggregation state, so a restart never counts a line twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.warehouse import path_exists

LINE_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.LongType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(38, 4)),
    ]
)
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("revenue", T.DecimalType(38, 4)),
        T.StructField("lines", T.LongType()),
    ]
)
LATENESS = "30 days"


def daily_sales(lines: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregation of joined order lines per truck and day."""
    # Watermarks need a zoned timestamp; the day itself comes from the zone-less order time.
    return (
        lines.withColumn("_event_time", F.col("order_ts").cast("timestamp"))
        .withWatermark("_event_time", LATENESS)
        .groupBy("truck_id", F.to_date("order_ts").alias("day"))
        .agg(
            F.sum("price").cast("decimal(38,4)").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def _snapshot_path(root: str, batch_id: int) -> str:
    return os.path.join(root, "snapshots", f"batch_id={batch_id}")


def start_daily_sales(spark: SparkSession, landing: str, root: str, files_per_batch: int = 100):
    """Start the stream over a landing folder of joined lines; returns the ``StreamingQuery``."""
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def merge(changed: DataFrame, batch_id: int) -> None:
        previous = _latest_snapshot(spark, root, before=batch_id)
        keys = changed.select("truck_id", "day")
        same = (previous["truck_id"].eqNullSafe(keys["truck_id"])) & (previous["day"].eqNullSafe(keys["day"]))
        kept = previous.join(keys, same, "left_anti")
        kept.unionByName(changed.select(*RESULT_SCHEMA.names)).write.mode("overwrite").parquet(
            _snapshot_path(root, batch_id)
        )

    return (
        daily_sales(lines)
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def _latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    folder = os.path.join(root, "snapshots")
    empty = spark.createDataFrame([], RESULT_SCHEMA)
    if not path_exists(spark, folder):
        return empty
    all_snapshots = spark.read.schema(
        T.StructType(list(RESULT_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    ).parquet(folder)
    ids = all_snapshots.select("batch_id").distinct()
    if before is not None:
        ids = ids.where(F.col("batch_id") < before)
    latest = ids.agg(F.max("batch_id")).first()[0]
    if latest is None:
        return empty
    return all_snapshots.where(F.col("batch_id") == latest).select(*RESULT_SCHEMA.names)


def run_daily_sales(spark: SparkSession, landing: str, root: str, files_per_batch: int = 100) -> DataFrame:
    """Process everything that has arrived in ``landing``; return the running totals."""
    query = start_daily_sales(spark, landing, root, files_per_batch)
    query.awaitTermination()
    return _latest_snapshot(spark, root)
