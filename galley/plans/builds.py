"""The whole warehouse built anew from CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.catalog import RAW_TABLES
from galley.plans import marts
from galley.sources import csv_files, stage
from galley.warehouse import save_as_view, save_view


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Replace all raw tables and views by what the CSV files below ``folder`` hold; report every object.

    Bad records are set aside with their table.  The joined orders and the
    members' metrics are stored once, and the harmonized views show them; the
    analytics views are built on those and carry their comments.  Tables and
    views stay in the session's catalog.
    """
    for table in RAW_TABLES:
        csv_files.replace_from_csv(spark, folder, stage.prefix_for(table), table, line_ends=True)
    raw = {table: spark.table(csv_files.raw_table_name(table)) for table in RAW_TABLES}
    orders = marts.build_harmonized_orders(**{t: rows for t, rows in raw.items() if t != "country"})
    metrics = marts.build_loyalty_metrics(raw["customer_loyalty"], raw["order_header"])

    save_as_view(orders, f"harmonized.{marts.ORDERS_VIEW}")
    save_as_view(metrics, f"harmonized.{marts.METRICS_VIEW}")
    save_view(
        spark, f"analytics.{marts.ORDERS_VIEW}",
        f"SELECT to_date(order_ts) AS date, * FROM harmonized.{marts.ORDERS_VIEW}", marts.ORDER_VIEW_COMMENT,
    )
    save_view(
        spark, f"analytics.{marts.METRICS_VIEW}", f"SELECT * FROM harmonized.{marts.METRICS_VIEW}", marts.LOYALTY_VIEW_COMMENT
    )

    views = [f"{zone}.{view}" for zone in ("harmonized", "analytics") for view in (marts.ORDERS_VIEW, marts.METRICS_VIEW)]
    return reduce(DataFrame.union, [_report(spark, name) for name in [*map(csv_files.raw_table_name, RAW_TABLES), *views]])


def _report(spark: SparkSession, name: str) -> DataFrame:
    """What the catalog says of a table or view, with its number of rows."""
    known = spark.catalog.getTable(name)
    return spark.table(name).agg(F.count("*").alias("row_count")).select(
        F.lit(known.namespace[-1]).alias("zone"), F.lit(known.name).alias("object_name"),
        F.lit("view" if known.tableType == "VIEW" else "table").alias("kind"),
        F.lit(known.description).cast("string").alias("comment"), "row_count",
    )
