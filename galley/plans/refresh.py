"""Nightly refresh: load new files, then bring the stored daily brand sales up to date.

A refresh computes only the days that the new rows can touch.  The sales are
stored as snapshots; a line in the sales log names the snapshot and the loads
that it covers, and makes both count.  A refresh that stops after its load and
before that line is made good by the next one, which loads nothing twice.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.catalog import RAW_TABLES, read_table
from galley.plans import reports
from galley.sources import loader, stage
from galley.warehouse import path_exists

SALES = "date date, truck_brand_name string, line_revenue decimal(38,4), orders bigint, quantity decimal(15,0)"
SALES_LOG = "snapshot string, step int, loads array<string>"
FIGURES = ("line_revenue", "orders", "quantity")
ORDER_TABLES = tuple(t for t in RAW_TABLES if t != "country")


def touched_days(tables: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """The distinct days (column ``day``) of the orders that any of the ``new`` rows joins.

    ``tables`` hold the new rows as well.  A table without new rows is left out of
    ``new`` and costs nothing.
    """
    headers, trucks = tables["order_header"], tables["truck"]
    found = []
    if "order_header" in new:
        found.append(new["order_header"])
    if "order_detail" in new:
        found.append(headers.join(new["order_detail"], "order_id", "left_semi"))
    if "menu" in new:
        sold = tables["order_detail"].join(new["menu"], "menu_item_id", "left_semi")
        found.append(headers.join(sold, "order_id", "left_semi"))
    if "truck" in new:
        found.append(headers.join(new["truck"], "truck_id", "left_semi"))
    if "franchise" in new:
        found.append(headers.join(trucks.join(new["franchise"], "franchise_id", "left_semi"), "truck_id", "left_semi"))
    if "locations" in new:
        sites = new["locations"].select(F.col("location_id").cast("double").alias("location_id"))
        found.append(headers.join(sites, "location_id", "left_semi"))
    if "customer_loyalty" in new:
        found.append(headers.join(new["customer_loyalty"], "customer_id", "left_semi"))
    return reduce(DataFrame.union, [rows.select(F.to_date("order_ts").alias("day")) for rows in found]).distinct()


class SalesStore:
    """Snapshots of the daily brand sales below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.log_path = spark, root, os.path.join(root, "sales_log")

    def log(self) -> list:
        """One row for each refresh, oldest first."""
        if not path_exists(self.spark, self.log_path):
            return []
        return self.spark.read.schema(SALES_LOG).parquet(self.log_path).orderBy("step").collect()

    def read(self, snapshot: str) -> DataFrame:
        return self.spark.read.schema(SALES).parquet(os.path.join(self.root, "sales", snapshot))

    def store(self, sales: DataFrame, loads: list[str]) -> DataFrame:
        """Write ``sales`` as the newest snapshot, which covers ``loads`` as well."""
        snapshot, step = uuid.uuid4().hex, len(self.log())
        sales.write.parquet(os.path.join(self.root, "sales", snapshot))
        done = self.spark.createDataFrame([(snapshot, step, loads)], SALES_LOG)
        done.coalesce(1).write.mode("append").parquet(self.log_path)
        return self.read(snapshot)


def nightly_refresh(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Load the newly staged files and return the days and brands whose sales changed.

    ``source`` holds the raw tables as they were before the first refresh, the
    stage and the earlier load log.  ``root`` keeps what refreshes add (default: a
    fresh folder); pass the same one every night.  Bad lines are quarantined
    alone.  A second run without new files returns no rows.
    """
    store = loader.LoadStore.create(spark, read_table(spark, source, "copy_log"), root)
    sales = SalesStore(spark, store.root)
    given = {t: read_table(spark, source, t) for t in ORDER_TABLES}
    if not sales.log():
        sales.store(reports.brand_sales(given), [])
    loader.load_prefixes(
        store, read_table(spark, source, "stage_lines"), {t: stage.prefix_for(t) for t in RAW_TABLES}, whole_files=False
    )

    covered = [load for row in sales.log() for load in row["loads"]]
    added = store.own_log().where((F.col("rows_loaded") > 0) & ~F.col("load_id").isin(covered))
    pending = added.select("table_name", "load_id").distinct().collect()
    before = sales.read(sales.log()[-1]["snapshot"])
    loads = sorted({r["load_id"] for r in pending})
    new = {
        t: store.read_table(t, loads).select(*given[t].columns)
        for t in ORDER_TABLES if any(r["table_name"] == t for r in pending)
    }
    if not new:
        return before.withColumn("line_revenue_before", F.col("line_revenue")).limit(0)

    tables = {t: given[t].union(store.read_table(t).select(*given[t].columns)) for t in ORDER_TABLES}
    days_path = os.path.join(store.root, "touched_days", uuid.uuid4().hex)
    touched_days(tables, new).write.parquet(days_path)
    days = spark.read.schema("day date").parquet(days_path)
    headers = tables["order_header"]
    tables["order_header"] = headers.join(days, F.to_date(headers["order_ts"]).eqNullSafe(days["day"]), "left_semi")
    untouched = before.join(days, before["date"].eqNullSafe(days["day"]), "left_anti")
    after = sales.store(untouched.union(reports.brand_sales(tables)), loads)

    same_group = after["date"].eqNullSafe(before["date"]) & after["truck_brand_name"].eqNullSafe(before["truck_brand_name"])
    changed = before["orders"].isNull() | ~reduce(
        lambda a, b: a & b, [after[c].eqNullSafe(before[c]) for c in FIGURES]
    )
    return after.join(before, same_group, "left").where(changed).select(
        *(after[c] for c in after.columns), before["line_revenue"].alias("line_revenue_before")
    )
