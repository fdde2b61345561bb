"""Aggregates that Spark has only in approximate or floating-point form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_STEPS = 64


def exact_median(df: DataFrame, key: str, value: str, out: str, scale: int = 5) -> DataFrame:
    """Exact median of ``value`` per ``key`` in decimal arithmetic.

    Spark's ``median`` and ``percentile`` return doubles.  Here equal values
    are counted first.  A fixed function of the value then puts each into one
    of many narrow ranges, so the ranges' counts tell which of them holds the
    middle, and only the values in there are sorted.

    Null values are ignored; a key whose values are all null yields null.
    Null keys form their own group.
    """
    size = F.col(value).cast("double")
    counted = df.groupBy(F.col(key).alias("_key"), F.col(value).alias("_value")).agg(
        F.count(value).alias("_rows"),
        F.first(F.signum(size) * F.floor(F.log2(1 + F.abs(size)) * _STEPS)).alias("_range"),
    )
    in_order = Window.partitionBy("_key").orderBy(F.col("_range").asc_nulls_last())
    ranges = counted.groupBy("_key", "_range").agg(F.sum("_rows").alias("_in_range")).select(
        F.col("_key").alias("_k"), F.col("_range").alias("_r"), "_in_range",
        F.sum("_in_range").over(in_order).alias("_to"),
        F.sum("_in_range").over(Window.partitionBy("_key")).alias("_total"),
    )
    middle = ranges.where("2 * (_to - _in_range) <= _total and 2 * _to >= _total")
    held = counted.join(middle, F.col("_key").eqNullSafe(F.col("_k")) & F.col("_range").eqNullSafe(F.col("_r")))
    reached = F.col("_to") - F.col("_in_range") + F.sum("_rows").over(
        Window.partitionBy("_key", "_range").orderBy("_value")
    )
    placed = held.withColumn("_reached", reached)
    lower = F.min(F.when(2 * F.col("_reached") >= F.col("_total"), F.col("_value")))
    upper = F.min(F.when(2 * F.col("_reached") > F.col("_total"), F.col("_value")))
    return placed.groupBy(F.col("_key").alias(key)).agg(
        ((lower + upper) / F.lit(2)).cast(f"decimal(38,{scale})").alias(out)
    )
