"""Checks of the raw tables before anyone relies on them: unbalanced orders and column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.catalog import RAW_SCHEMAS, RAW_TABLES, read_table
from galley.functions.scalar import MONEY


def unbalanced_orders(order_header: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Orders whose amount isn't the sum of their lines' prices, with the reason.

    Exact repeats of a line count once.  Lines are summed by order before the
    join, so an order with very many lines costs one row per task there.
    """
    amounts = order_header.select("order_id", "order_amount").distinct().withColumn("_header", F.lit(True))
    lines = order_detail.distinct().groupBy("order_id").agg(
        F.sum("price").cast(MONEY).alias("line_total"), F.count_if(F.col("price").isNull()).alias("_unpriced")
    )
    difference = (F.col("order_amount") - F.col("line_total")).cast(MONEY)
    issue = (
        F.when(F.col("_header").isNull(), "no header").when(F.col("_unpriced").isNull(), "no lines")
        .when(F.col("difference").isNull(), "no amount").otherwise("differs")
    )
    return (
        amounts.join(lines, "order_id", "full").withColumn("difference", difference)
        .where(F.col("difference").isNull() | (F.col("difference") != 0))
        .select(
            "order_id", "order_amount", "line_total", "difference",
            F.coalesce("_unpriced", F.lit(0)).alias("unpriced_lines"), issue.alias("issue"),
        )
    )


def plain_text(value: Column, kind: T.DataType) -> Column:
    """A value as text that reads the same everywhere.

    Numbers have plain digits without an exponent and without trailing zeros after the point,
    timestamps always six decimals.
    """
    text = value.cast("string")
    if isinstance(kind, T.TimestampNTZType):
        return F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        # Spark writes large and small ones as 1.25E7: move the point by the exponent.
        sign = F.when(text.startswith("-"), "-").otherwise("")
        whole, part, power = (F.regexp_extract(text, r"^-?([0-9]+)\.([0-9]+)E(-?[0-9]+)$", i) for i in (1, 2, 3))
        shift = power.try_cast("int")
        digits = F.rpad(F.concat(whole, part), F.greatest(shift + 1, F.length(part) + 1), "0")
        large = F.concat(F.substr(digits, F.lit(1), shift + 1), F.lit("."), F.substr(digits, shift + 2))
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
        text = F.when(shift >= 0, F.concat(sign, large)).when(shift < 0, F.concat(sign, small)).otherwise(text)
    if isinstance(kind, (T.DecimalType, T.DoubleType, T.FloatType)):
        text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
        text = F.regexp_replace(F.regexp_replace(text, r"\.$", ""), "^-0$", "0")
    return text


def column_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, exact number of values, and bounds of every column of every table.

    Counts and bounds take one pass that shuffles a row per task.  For the
    number of values, the columns of one type are laid under one another over all
    tables, each value with its column's number, and repeats are removed in each task
    first.  So a column with few values costs little, and one with many spreads over all
    tasks, which hold plain values and not their texts.
    """
    bounds, values, total = [], {}, 0
    for table, rows in tables.items():
        by_type = {}
        for f in rows.schema.fields:
            by_type.setdefault(f.dataType, []).append(f)
        fields = [f for same in by_type.values() for f in same]
        found = rows.agg(F.count(F.lit(1)).alias("_rows"), *(
            F.struct(F.count(f.name).alias("held"), F.min(f.name).alias("low"), F.max(f.name).alias("high")).alias(f.name) for f in fields
        ))
        bounds.append(found.select(F.lit(table).alias("table_name"), "_rows", F.inline(F.array(*(
            F.struct(
                F.lit(number).alias("_number"), F.lit(f.name).alias("column_name"), F.col(f"{f.name}.held").alias("_held"),
                plain_text(F.col(f"{f.name}.low"), f.dataType).alias("min_value"),
                plain_text(F.col(f"{f.name}.high"), f.dataType).alias("max_value"),
            ) for number, f in enumerate(fields, total)
        )))))
        for kind, same in by_type.items():
            held = rows.select(F.posexplode(F.array(*(f.name for f in same))).alias("_at", "_value"))
            values.setdefault(kind, []).append(held.select((F.col("_at") + total).alias("_column"), "_value"))
            total += len(same)
    distinct = reduce(DataFrame.union, (
        reduce(DataFrame.union, held).where(F.col("_value").isNotNull()).distinct()
        .groupBy("_column").agg(F.count(F.lit(1)).alias("_values")) for held in values.values()
    ))
    return reduce(DataFrame.union, bounds).join(distinct, F.col("_number") == F.col("_column"), "left").select(
        "table_name", "column_name", F.col("_rows").alias("row_count"), (F.col("_rows") - F.col("_held")).alias("null_count"),
        F.coalesce("_values", F.lit(0)).alias("distinct_count"), "min_value", "max_value",
    )


# ---------------------------------------------------------------- jobs over a source folder

def reconcile_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every order whose amount isn't the sum of its lines, to be settled before a revenue report."""
    return unbalanced_orders(read_table(spark, source, "order_header"), read_table(spark, source, "order_detail"))


def profile_raw_tables(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of the raw tables: how full it is, how many values it has, and their bounds."""
    return column_profiles({t: read_table(spark, source, t) for t in RAW_TABLES})


# ---------------------------------------------------------------- SQL stating each result (DuckDB dialect)

RECONCILE_ORDER_LINES_SQL = """
WITH h AS (SELECT DISTINCT order_id, order_amount FROM order_header),
d AS (SELECT order_id, sum(price) AS line_total, count(*) - count(price) AS unpriced
      FROM (SELECT DISTINCT * FROM order_detail) GROUP BY order_id)
SELECT coalesce(h.order_id, d.order_id), order_amount, line_total, order_amount - line_total, coalesce(unpriced, 0),
       CASE WHEN h.order_id IS NULL THEN 'no header' WHEN d.order_id IS NULL THEN 'no lines'
            WHEN order_amount IS NULL OR line_total IS NULL THEN 'no amount' ELSE 'differs' END
FROM h FULL JOIN d ON h.order_id = d.order_id
WHERE order_amount - line_total IS DISTINCT FROM 0"""


def _bound_sql(call: str, kind: T.DataType) -> str:
    if isinstance(kind, T.TimestampNTZType):
        return f"strftime({call}, '%Y-%m-%d %H:%M:%S.%f')"
    text = f"CAST({call} AS VARCHAR)"
    return f"rtrim(rtrim({text}, '0'), '.')" if isinstance(kind, (T.DecimalType, T.DoubleType)) else text


# The same SELECT for each column that the catalog declares.
PROFILE_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{table}', '{f.name}', count(*), count(*) - count({f.name}), count(DISTINCT {f.name}), "
    f"{_bound_sql(f'min({f.name})', f.dataType)}, {_bound_sql(f'max({f.name})', f.dataType)} FROM {table}"
    for table, schema in RAW_SCHEMAS.items() for f in schema.fields
)
