"""Row changes as DataFrame transforms: the result is written as a table's next version.

Parquet files are immutable, so an update or delete is a projection or a
filter over the current version.  All expressions see the old values, as in
SQL ``UPDATE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_all(df: DataFrame, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on every row; each value is cast to the column's type."""
    types = dict(df.dtypes)
    return df.select(
        *[
            assignments[c].cast(types[c]).alias(c) if c in assignments else F.col(c)
            for c in df.columns
        ]
    )


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns only on rows where ``predicate`` is true (NULL counts as false)."""
    types = dict(df.dtypes)
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(
        *[
            F.when(hit, assignments[c].cast(types[c])).otherwise(F.col(c)).alias(c)
            if c in assignments
            else F.col(c)
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def conform(df: DataFrame, schema) -> DataFrame:
    """Bind ``df``'s columns by position to ``schema``: rename and cast each to its declared type.

    Casts follow the session's ANSI setting, so a value that does not fit its
    column fails the write instead of turning into NULL.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]
    )


def literal_rows(spark, schema, rows: list[tuple]) -> DataFrame:
    """Rows written as literals (text, numbers or None), coerced by position to ``schema``.

    Text becomes a date, timestamp or number where the column says so, and
    None becomes a NULL of any type, as in ``INSERT INTO t VALUES (...)``.
    """
    text = [tuple(None if v is None else str(v) for v in row) for row in rows]
    names = ", ".join(f"`c{i}` string" for i in range(len(schema.fields)))
    return conform(spark.createDataFrame(text, names), schema)
