"""Raw tables written as staged CSV lines and parsed back come out unchanged."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from galley.catalog import DECLARED_LENGTHS, RAW_SCHEMAS, RAW_TABLES, read_table
from galley.sources import stage
from tests.conftest import data_dir

WRITE_OPTIONS = {
    "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd",
}


def _as_lines(df, table: str):
    """Each row as one CSV line, numbered, under the table's stage prefix."""
    text = [F.col(c).cast("string").alias(c) if c != "order_ts" else F.col(c) for c in df.columns]
    numbered = df.select(*text).withColumn("line_no", F.monotonically_increasing_id().cast("int"))
    return numbered.select(
        F.lit(f"{stage.prefix_for(table)}round_trip.csv").alias("file_name"),
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("file_modified_at"),
        "line_no",
        F.to_csv(F.struct(*[F.col(c) for c in df.columns]), WRITE_OPTIONS).alias("line"),
    ), numbered


def _same(a, b) -> bool:
    # CSV has no way to tell an empty text from a missing one.
    return a == b or ({a, b} <= {None, ""})


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("table", RAW_TABLES)
def test_csv_round_trip_is_lossless(spark, scale, table):
    original = read_table(spark, data_dir(scale), table)
    if table == "menu":
        # Documents must be JSON to load; SQL nulls stay allowed.
        original = original.where(
            F.col("menu_item_health_metrics_obj").isNull()
            | F.try_parse_json("menu_item_health_metrics_obj").isNotNull()
        )
    for column, width in DECLARED_LENGTHS.get(table, {}).items():
        # Text wider than its declared width is rejected by design; it cannot round-trip.
        original = original.where(F.col(column).isNull() | (F.length(column) <= width))
    lines, numbered = _as_lines(original, table)
    parsed = stage.parse_lines(lines, table)
    names = RAW_SCHEMAS[table].names
    back = {r["line_no"]: r for r in parsed.collect()}
    rows = {r["line_no"]: r for r in numbered.collect()}
    assert set(back) == set(rows)
    typed = {r["line_no"]: r for r in original.withColumn(
        "line_no", F.monotonically_increasing_id().cast("int")).collect()}
    for n, row in back.items():
        assert row["is_valid"], (table, row["line"])
        assert all(_same(row[c], typed[n][c]) for c in names), (table, row["line"])
