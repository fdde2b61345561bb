"""Physical plans and function behaviour that the result rows alone do not show."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from galley.catalog import read_table
from galley.functions import routines
from galley.plans import marts, menu, reports
from tests.conftest import data_dir


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_order_view_has_no_nested_loop_join_and_broadcasts_dimensions(spark):
    plan = plan_of(marts.harmonized_orders(spark, data_dir("sf0.01")))
    tree = plan.split("\n\n")[0]
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert tree.count("BroadcastHashJoin") >= 5
    assert tree.count("SortMergeJoin") + tree.count("ShuffledHashJoin") <= 1


def test_brand_filter_reaches_the_scan(spark):
    plan = plan_of(menu.brand_menu_items(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(truck_brand_name), EqualTo(truck_brand_name,Polar Spoon)]" in plan
    assert "ReadSchema: struct<truck_brand_name:string,menu_item_name:string>" in plan


def test_reports_aggregate_partially_before_shuffling(spark):
    plan = plan_of(reports.item_sales_by_truck(spark, data_dir("sf0.01")))
    assert "partial_count" in plan and "partial_sum" in plan


def _menu_with_prices(spark, prices):
    rows = [(i, f"item{i}", p) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "menu_id bigint, menu_item_name string, sale_price_usd decimal(38,4)")


def test_price_functions_round_and_reject_overflow(spark):
    routines.register_menu_routines(spark, _menu_with_prices(spark, [D("1.005"), D("2.345")]), "menu_small")
    assert routines.max_menu_price(spark).first()[0] == D("2.35")
    assert routines.min_menu_price(spark).first()[0] == D("1.01")
    assert routines.max_menu_price_converted(spark, "1.35").first()[0] == D("3.17")
    assert routines.max_menu_price_converted(spark, None).first()[0] is None
    routines.register_menu_routines(spark, _menu_with_prices(spark, [D("1234.5")]), "menu_big")
    with pytest.raises(Exception):
        routines.max_menu_price(spark).collect()
    routines.register_menu_routines(spark, _menu_with_prices(spark, []), "menu_empty")
    assert routines.max_menu_price(spark).first()[0] is None


def test_price_table_functions_are_strict_and_filter_by_word(spark):
    rows = [D("15"), D("15.01"), None, D("20")]
    df = spark.createDataFrame(
        [(0, "Chicken Gyro", rows[0]), (1, "KUNG PAO CHICKEN", rows[1]), (2, "Chicken", rows[2]), (3, "Fish", rows[3])],
        "menu_id bigint, menu_item_name string, sale_price_usd decimal(38,4)",
    )
    routines.register_menu_routines(spark, df, "menu_words")
    assert sorted(r[0] for r in routines.prices_above(spark, 15).collect()) == ["Fish", "KUNG PAO CHICKEN"]
    assert [r[0] for r in routines.prices_above_matching(spark, 15, "chicken").collect()] == ["KUNG PAO CHICKEN"]
    assert [r[0] for r in routines.prices_above_matching(spark, 15, "ChIcKeN").collect()] == ["KUNG PAO CHICKEN"]


def test_price_functions_take_exact_numbers_and_any_alphabet(spark):
    names = ["ΟΔΟΣ", "Straße", "Rice"]
    df = spark.createDataFrame(
        [(i, n, p) for i, (n, p) in enumerate(zip(names, [D("200"), D("3"), D("1")]))],
        "menu_id bigint, menu_item_name string, sale_price_usd decimal(38,4)",
    )
    routines.register_menu_routines(spark, df, "menu_exact")
    assert routines.max_menu_price_converted(spark, "0.000024999").first()[0] == D("0.00")
    assert [r[0] for r in routines.prices_below(spark, "3.00004").collect()] == ["Straße", "Rice"]
    assert [r[0] for r in routines.prices_above(spark, "2.99996").collect()] == ["ΟΔΟΣ", "Straße"]
    assert [r[0] for r in routines.prices_above_matching(spark, 0, "Σ").collect()] == ["ΟΔΟΣ"]
    assert [r[0] for r in routines.prices_above_matching(spark, 0, "STRASSE").collect()] == ["Straße"]
    # Rates with more decimals than SQL can multiply are exact too: the last is just under half a cent.
    for rate, price in (("0.1234567890123", "24.69"), ("0.00002500000000000001", "0.01"), ("0.00002499999999999999", "0.00")):
        assert routines.max_menu_price_converted(spark, rate).first()[0] == D(price)
    assert routines.prices_above(spark, 10**25).count() == 0 and routines.prices_below(spark, 10**40).count() == 3


def test_order_view_rows(spark):
    # A few orders made up for the test: a repeated member, no member, an unknown truck and a fractional site.
    from galley.catalog import RAW_SCHEMAS
    from pyspark.sql import types as T

    def table(name, rows):
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in RAW_SCHEMAS[name]])
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    tables = {
        "truck": [{"truck_id": 1, "franchise_id": 7}],
        "franchise": [{"franchise_id": 7, "first_name": "Ann", "last_name": "Lee"}],
        "locations": [{"location_id": 5}],
        "menu": [{"menu_item_id": 3, "menu_item_name": "Rice", "truck_brand_name": "Bowl"}],
        "customer_loyalty": [{"customer_id": 9, "phone_number": "1"}, {"customer_id": 9, "phone_number": "2"}, {"customer_id": 8}],
        "order_header": [
            {"order_id": 1, "truck_id": 1, "location_id": 5.0, "customer_id": 9},
            {"order_id": 2, "truck_id": 1, "location_id": 5.0},
            {"order_id": 3, "truck_id": 2, "location_id": 5.0},
            {"order_id": 4, "truck_id": 1, "location_id": 5.5},
        ],
        "order_detail": [{"order_detail_id": 10 * i, "order_id": i, "menu_item_id": 3} for i in (1, 2, 3, 4)]
        + [{"order_detail_id": 11, "order_id": 1, "menu_item_id": 4}],
    }
    view = marts.build_harmonized_orders(**{name: table(name, rows) for name, rows in tables.items()})
    got = view.select("order_detail_id", "truck_brand_name", "franchisee_last_name", "location_id", "customer_id", "phone_number")
    assert sorted(map(tuple, got.collect()), key=repr) == [
        (10, "Bowl", "Lee", 5, 9, "1"), (10, "Bowl", "Lee", 5, 9, "2"), (20, "Bowl", "Lee", 5, None, None),
    ]


def test_approximate_median_is_within_one_percent_of_rank(spark):
    headers = read_table(spark, data_dir("sf0.01"), "order_header")
    approx = reports.approx_median_total(headers)
    ranked = headers.where(F.col("order_total").isNotNull()).join(approx, "truck_id").groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("order_total") < F.col("median_total"), 1).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("order_total") <= F.col("median_total"), 1).otherwise(0)).alias("at_or_below"),
    )
    for r in ranked.collect():
        middle = r["n"] / 2
        slack = 0.01 * r["n"] + 1
        assert r["below"] - slack <= middle <= r["at_or_below"] + slack


def test_approximate_reach_is_within_five_percent(spark):
    folder = data_dir("sf0.01")
    headers, locations = read_table(spark, folder, "order_header"), read_table(spark, folder, "locations")
    exact = {r[0]: r[2] for r in reports.member_reach(headers, locations).collect()}
    approx = {r[0]: r[2] for r in reports.approx_member_reach(headers, locations).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert (approx[key] == 0) == (n == 0)
        assert abs(approx[key] - n) <= 0.05 * n


def test_table_function_filter_reaches_the_scan(spark):
    from galley.plans import menu as menu_plans

    plan = plan_of(menu_plans.udtf_filtered(spark, data_dir("sf0.01")))
    assert "GreaterThan(sale_price_usd,15.0000)" in plan
    assert "ReadSchema: struct<menu_item_name:string,sale_price_usd:decimal(38,4)>" in plan


def test_past_read_scans_one_version(spark):
    from galley.plans import versions

    plan = plan_of(versions.read_at_timestamp(spark, data_dir("sf0.01")))
    assert "EqualTo(version_id,1)" in plan


def test_stage_prefix_reaches_the_scan(spark):
    from galley.plans import loading

    plan = plan_of(loading.stage_list(spark, data_dir("sf0.01")))
    assert "StringStartsWith(file_name,raw_pos/order_header/)" in plan
    assert "ReadSchema: struct<file_name:string,file_modified_at:timestamp_ntz,line:string>" in plan


@pytest.mark.parametrize("module,name", [
    ("marts", "harmonized_orders"), ("marts", "loyalty_metrics"), ("menu", "median_profit_by_item"),
    ("menu", "variant_get_key"), ("menu", "items_by_ingredient"), ("menu", "udf_winsorize"),
    ("reports", "daily_brand_sales"), ("reports", "location_member_reach"), ("loading", "csv_stage_read"),
    ("loading", "stage_list"),
])
def test_queries_stay_in_the_jvm(spark, module, name):
    import importlib

    job = getattr(importlib.import_module(f"galley.plans.{module}"), name)
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan
