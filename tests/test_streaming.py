"""Streaming jobs on landing folders built here, including late rows and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from galley.catalog import LOG_SCHEMAS
from galley.sources import loader
from galley.streaming import sales_stream, stage_stream


def _land(spark, rows, folder, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def test_daily_sales_counts_late_rows_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    day = dt.datetime(2023, 10, 20, 12, 0)
    first = [(37, day, D("10.0000")), (37, day, D("2.5000")), (5, day + dt.timedelta(days=40), D("1.0000"))]
    # Arrives after a newer order: 29 days late, still counted in its own day.
    late = [(37, day + dt.timedelta(days=11, hours=1), D("4.0000")), (37, None, D("3.0000")), (37, day, None)]
    _land(spark, first, os.path.join(landing, "a=1"), sales_stream.LINE_SCHEMA)
    result_root = os.path.join(root, "result")
    sales_stream.run_daily_sales(spark, landing, result_root)
    _land(spark, late, os.path.join(landing, "a=2"), sales_stream.LINE_SCHEMA)
    got = sales_stream.run_daily_sales(spark, landing, result_root)
    again = sales_stream.run_daily_sales(spark, landing, result_root)  # a restart with nothing new
    rows = {(r["truck_id"], r["day"]): (r["revenue"], r["lines"]) for r in got.collect()}
    assert rows == {
        (37, dt.date(2023, 10, 20)): (D("12.5000"), 3),
        (37, dt.date(2023, 10, 31)): (D("4.0000"), 1),
        (37, None): (D("3.0000"), 1),
        (5, dt.date(2023, 11, 29)): (D("1.0000"), 1),
    }
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, got.collect()), key=repr)


def test_stage_stream_loads_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    t0 = dt.datetime(2023, 10, 25, 1, 0)
    # Staged lines made up for the test; the second file has a short (bad) line.
    good = "1,37,1177.0,,,5,08:00:00,14:00:00,Kiosk,2023-10-25 09:46:37,,USD,10.5000,,,10.5000"
    files = [
        [("raw_pos/order_header/a.csv", t0, 1, good), ("raw_pos/order_header/a.csv", t0, 2, good)],
        [("raw_pos/order_header/b.csv", t0, 1, good), ("raw_pos/order_header/b.csv", t0, 2, "2,37")],
        [("raw_pos/order_header/c.csv", t0, 1, good)],
    ]
    store = loader.LoadStore.create(spark, spark.createDataFrame([], LOG_SCHEMAS["copy_log"]), os.path.join(root, "store"))
    _land(spark, files[0], os.path.join(landing, "f=0"), LOG_SCHEMAS["stage_lines"])
    _land(spark, files[1], os.path.join(landing, "f=1"), LOG_SCHEMAS["stage_lines"])
    stage_stream.run_stage_load(spark, landing, store)
    _land(spark, files[2], os.path.join(landing, "f=2"), LOG_SCHEMAS["stage_lines"])
    got = stage_stream.run_stage_load(spark, landing, store)
    assert sorted((r["file_name"][-5:], r["line_no"]) for r in got.collect()) == [
        ("a.csv", 1), ("a.csv", 2), ("c.csv", 1)]
