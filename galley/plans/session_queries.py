"""Reading tables by name and running SQL text over the raw tables.

``register_tables`` exposes every raw table of a source folder as a session
view under its own name, so that users can query them with Spark SQL text
exactly as they would query warehouse tables; named parameters are bound
with ``args`` rather than pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galley.catalog import RAW_TABLES, read_table

DEFAULT_SQL = """
SELECT menu_type, truck_brand_name, count(*) AS items, max(sale_price_usd) AS top_price
FROM menu GROUP BY menu_type, truck_brand_name"""


def register_tables(spark: SparkSession, source: str, tables=RAW_TABLES) -> None:
    """Register each table of ``source`` as a session view named after the table."""
    for name in tables:
        read_table(spark, source, name).createOrReplaceTempView(name)


def table_scan(spark: SparkSession, source: str, table: str = "menu") -> DataFrame:
    """Every row and column of one table, read by name."""
    register_tables(spark, source, (table,))
    return spark.table(table)


def sql_query(spark: SparkSession, source: str, text: str = DEFAULT_SQL, args: dict | None = None) -> DataFrame:
    """Run Spark SQL ``text`` over the raw tables of ``source``."""
    register_tables(spark, source)
    return spark.sql(text, args=args)


# ---------------------------------------------------------------- SQL stating each result (DuckDB dialect)

TABLE_SCAN_SQL = "SELECT * FROM menu"

SQL_QUERY_SQL = DEFAULT_SQL
