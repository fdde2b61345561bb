"""The catalog views for analysts, on the given tables and on small ones built here."""

from __future__ import annotations

from decimal import Decimal

import pytest

from galley.catalog import RAW_SCHEMAS, read_table
from galley.operators.partitions import tasks_for
from galley.plans import marts
from tests.conftest import data_dir

TABLES = ("order_detail", "order_header", "truck", "menu", "franchise", "locations", "customer_loyalty")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_views_hold_the_same_rows_as_the_harmonized_tables(spark, scale):
    folder = data_dir(scale)
    tables = {t: read_table(spark, folder, t) for t in TABLES}
    orders = marts.build_analytics_orders(marts.build_harmonized_orders(**tables))
    metrics = marts.build_loyalty_metrics(tables["customer_loyalty"], tables["order_header"])
    for view, rows in ((marts.analytics_orders(spark, folder), orders), (marts.analytics_loyalty_metrics(spark, folder), metrics)):
        assert view.schema.simpleString() == rows.schema.simpleString()
        assert view.count() == rows.count() and view.exceptAll(rows).isEmpty()


def test_views_show_new_orders_without_a_rewrite(spark, tmp_path):
    # A made-up fleet of one truck with one member.
    rows = {
        "franchise": {"franchise_id": 7, "first_name": "Ann"}, "locations": {"location_id": 1001}, "menu": {"menu_item_id": 5},
        "truck": {"truck_id": 2, "franchise_id": 7}, "customer_loyalty": {"customer_id": 9, "first_name": "Bo"},
        "order_header": {"order_id": 11, "truck_id": 2, "location_id": 1001.0, "customer_id": 9, "order_total": Decimal(3)},
        "order_detail": {"order_detail_id": 1, "order_id": 11, "menu_item_id": 5},
    }

    def add(table, **changed):
        row = {**rows[table], **changed}
        df = spark.createDataFrame([tuple(row.get(c) for c in RAW_SCHEMAS[table].names)], RAW_SCHEMAS[table])
        df.write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))

    for table in TABLES:
        add(table)
    marts.analytics_orders(spark, str(tmp_path))
    marts.analytics_loyalty_metrics(spark, str(tmp_path))
    seen = lambda: (
        spark.table(f"analytics.{marts.ORDERS_VIEW}").count(),
        [(r.first_name, r.total_sales) for r in spark.table(f"analytics.{marts.METRICS_VIEW}").collect()],
    )
    assert seen() == (1, [("Bo", 3)])
    add("order_header", order_id=12)
    add("order_detail", order_detail_id=2, order_id=12)
    assert seen() == (2, [("Bo", 6)])
    assert spark.catalog.getTable(f"analytics.{marts.ORDERS_VIEW}").description == marts.ORDER_VIEW_COMMENT


def test_orders_without_a_member_are_dealt_out_by_their_order(spark, capsys):
    tables = {t: read_table(spark, data_dir("sf0.001"), t) for t in TABLES}
    tables["customer_loyalty"] = tables["customer_loyalty"].hint("merge")  # as with too many members to broadcast
    marts.build_harmonized_orders(**tables).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    assert any("hashpartitioning(customer_id" in line and "coalesce(customer_id" in line for line in shuffles)


def test_tasks_that_share_the_order_lines_follow_their_number(spark, capsys):
    lines = spark.range(1000)
    assert [tasks_for(lines, n) for n in (10, 999)] == [100, spark.sparkContext.defaultParallelism]
    tables = {t: read_table(spark, data_dir("sf0.001"), t) for t in TABLES}
    tables["order_header"] = tables["order_header"].hint("merge")  # as with too many orders to broadcast
    marts.build_harmonized_orders(**tables, tasks=23).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    assert sum("order_id" in line and ", 23)" in line.replace(", REPARTITION", ")") for line in shuffles) == 2, shuffles
