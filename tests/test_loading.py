"""Staged CSV validation and whole-file loads, on small stages built here."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from galley.catalog import LOG_SCHEMAS
from galley.plans import loading
from galley.sources import loader, stage

T0 = dt.datetime(2023, 10, 25, 1, 0)
# An order-header CSV line made up for the test; cases below alter it.
GOOD_HEADER = "1,37,1177.0,100001,,5,08:00:00,14:00:00,Kiosk,2023-10-25 09:46:37.242943,,USD,10.5000,,,10.5000"


def _stage(spark, rows):
    return spark.createDataFrame(
        [(f, T0, n, line) for f, n, line in rows], LOG_SCHEMAS["stage_lines"]
    )


def _empty_log(spark):
    return spark.createDataFrame([], LOG_SCHEMAS["copy_log"])


def test_header_lines_are_typed_and_flagged(spark):
    # Staged lines made up for the test, several of them deliberately malformed.
    rows = [
        ("raw_pos/order_header/a.csv", 1, GOOD_HEADER),
        ("raw_pos/order_header/a.csv", 2, GOOD_HEADER.replace("Kiosk", '"Kiosk, ""east"""')),
        ("raw_pos/order_header/a.csv", 3, "2,37,1177.0"),
        ("raw_pos/order_header/a.csv", 4, GOOD_HEADER + ",extra"),
        ("raw_pos/order_header/a.csv", 5, GOOD_HEADER.replace("10.5000,,,", "12,5O,,,")),
        ("raw_pos/order_header/a.csv", 6, GOOD_HEADER.replace(",USD,", ",USDX,")),
        ("raw_pos/order_header/a.csv", 7, GOOD_HEADER.replace("2023-10-25 09", "2023-02-30 09")),
        ("raw_pos/order_header/a.csv", 8, GOOD_HEADER.replace(",37,", ",two,")),
        ("raw_pos/order_header/b.csv", 0, None),
        ("raw_pos/subset_order_header/c.csv", 1, GOOD_HEADER),
    ]
    got = {r["line_no"]: r for r in stage.read_header_files(_stage(spark, rows)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert got[1]["is_valid"] and got[1]["order_id"] == 1
    assert got[1]["order_ts"] == dt.datetime(2023, 10, 25, 9, 46, 37, 242943)
    assert got[2]["is_valid"] and got[2]["order_channel"] == 'Kiosk, "east"'
    for bad in (3, 4, 5, 6, 7, 8):
        assert got[bad]["is_valid"] is False
        assert got[bad]["order_id"] is None


def test_bad_lines_cover_every_target(spark):
    # Staged lines made up for the test.
    rows = [
        ("raw_pos/menu/menu.csv", 1, '10001,1,T,B,1,Item,Main,Hot Option,1.0000,2.0000,"{""a"":[1]}"'),
        ("raw_pos/menu/menu.csv", 2, '10002,1,T,B,2,Item,Main,Hot Option,1.0000,2.0000,"{""a"":[1"'),
        ("raw_pos/country/c.csv", 1, "1,Land,USD,LD,1,City,\"1,000\""),
        ("raw_pos/country/c.csv", 2, "1,Land,USD,LND,1,City,1000"),
        ("raw_customer/customer_loyalty/m.csv", 1, "1,A,B,C,D,0001,en,g,br,m,0,2023-02-30,1990-01-01,,"),
        ("raw_pos/location/l.csv", 1, "1001,pk,Site,City,Region,LD,Land"),
        ("raw_pos/location/l.csv", 2, "x1001,pk,Site,City,Region,LD,Land"),
        ("elsewhere/file.csv", 1, "anything"),
    ]
    bad = {(r["file_name"], r["line_no"]): r["target_table"] for r in stage.bad_lines(_stage(spark, rows)).collect()}
    assert bad == {
        ("raw_pos/menu/menu.csv", 2): "menu",
        ("raw_pos/country/c.csv", 2): "country",
        ("raw_customer/customer_loyalty/m.csv", 1): "customer_loyalty",
        ("raw_pos/location/l.csv", 2): "locations",
    }


def test_lines_that_only_start_well_are_bad_in_every_load(spark):
    # Staged lines made up for the test: an empty one, JSON with more text after it, and a time that ends in a line end.
    item = '10001,1,T,B,1,Item,Main,Hot Option,1.0000,2.0000,'
    cases = {
        "order_header": ["", GOOD_HEADER.replace("2023-10-25 09:46:37.242943", '"2023-10-25 09:46:37\n"')],
        "menu": [item + '"{""a"":1} xyz"', item + '"1,2"', item + '"[1] [2]"'],
    }
    for table, bad in cases.items():
        rows = [(f"raw_pos/{table}/{i}.csv", 1, line) for i, line in enumerate(bad)]
        lines = _stage(spark, rows)
        assert stage.bad_lines(lines).count() == len(bad)
        store = loader.LoadStore.create(spark, _empty_log(spark), tempfile.mkdtemp(prefix="load-"))
        appended, audit = loader.copy_into(store, lines, f"raw_pos/{table}/", table)
        assert appended.count() == 0
        assert {r["status"] for r in audit.collect()} == {"LOAD_FAILED"}


def test_stage_list_counts_lines_and_keeps_empty_files(spark):
    rows = [
        ("raw_pos/order_header/a.csv", 1, GOOD_HEADER),
        ("raw_pos/order_header/a.csv", 2, GOOD_HEADER),
        ("raw_pos/order_header/empty.csv", 0, None),
        ("raw_pos/subset_order_header/c.csv", 1, GOOD_HEADER),
    ]
    got = {r[0]: r[1] for r in stage.list_files(_stage(spark, rows), "raw_pos/order_header/").collect()}
    assert got == {"raw_pos/order_header/a.csv": 2, "raw_pos/order_header/empty.csv": 0}
    assert len(stage.list_files(_stage(spark, rows), "").collect()) == 3


def test_copy_into_loads_whole_files_once(spark):
    rows = [
        ("raw_pos/order_header/good.csv", 1, GOOD_HEADER),
        ("raw_pos/order_header/good.csv", 2, GOOD_HEADER.replace("1,37", "2,37", 1)),
        ("raw_pos/order_header/bad.csv", 1, GOOD_HEADER.replace("1,37", "3,37", 1)),
        ("raw_pos/order_header/bad.csv", 2, "4,37"),
        ("raw_pos/order_header/done.csv", 1, GOOD_HEADER.replace("1,37", "5,37", 1)),
        ("raw_pos/order_header/copy.csv", 1, GOOD_HEADER),
        ("raw_pos/order_header/empty.csv", 0, None),
    ]
    lines = _stage(spark, rows)
    given = spark.createDataFrame(
        [("raw_pos/order_header/done.csv", "order_header", T0, "LOADED", 1, 0)], LOG_SCHEMAS["copy_log"]
    )
    store = loader.LoadStore.create(spark, given, tempfile.mkdtemp(prefix="load-"))
    appended, audit = loader.copy_into(store, lines, "raw_pos/order_header/", "order_header")
    assert sorted((r["file_name"].split("/")[-1], r["line_no"]) for r in appended.collect()) == [
        ("copy.csv", 1), ("good.csv", 1), ("good.csv", 2)]
    status = {r["file_name"].split("/")[-1]: (r["status"], r["rows_loaded"], r["error_count"]) for r in audit.collect()}
    assert status == {
        "good.csv": ("LOADED", 2, 0), "bad.csv": ("LOAD_FAILED", 0, 1), "done.csv": ("SKIPPED", 0, 0),
        "copy.csv": ("LOADED", 1, 0), "empty.csv": ("LOADED", 0, 0),
    }
    again, _ = loader.copy_into(store, lines, "raw_pos/order_header/", "order_header")
    assert again.count() == 0
    assert store.read_table("order_header").count() == 3


@pytest.mark.parametrize("stop", ["parse_lines", "table_by_prefix"])  # among the batches, or after them and before the log
def test_a_load_that_stops_leaves_nothing_visible_and_resumes(spark, tmp_path, monkeypatch, stop):
    item = "10001,1,T,B,1,Item,Main,Hot Option,1.0000,2.0000,"
    rows = [("raw_pos/order_header/a.csv", 1, GOOD_HEADER), ("raw_pos/menu/m.csv", 1, item), ("raw_pos/menu/m.csv", 2, item)]
    _stage(spark, rows).write.parquet(str(tmp_path / "stage_lines.parquet"))
    _empty_log(spark).write.parquet(str(tmp_path / "copy_log.parquet"))
    root = str(tmp_path / "store")
    store = loader.LoadStore.create(spark, None, root)
    real = getattr(stage, stop)

    def stopped(what, given, *more):
        if stop == "table_by_prefix" or given == "order_header":
            raise KeyboardInterrupt
        return real(what, given, *more)

    with monkeypatch.context() as patched:
        patched.setattr(stage, stop, stopped)
        with pytest.raises(KeyboardInterrupt):
            loader.load_raw_zone(store, _stage(spark, rows))
    assert store.read_table("menu").count() == store.read_table("order_header").count() == 0
    for _ in range(2):
        assert {tuple(r) for r in loading.resume_load(spark, str(tmp_path), root).collect()} == {("menu", 2, 1), ("order_header", 1, 1)}
    assert store.read_table("menu").count() == 2 and store.read_table("order_header").count() == 1


def test_each_staged_line_is_parsed_once(spark, monkeypatch):
    lines = _stage(spark, [("raw_pos/order_header/a.csv", 1, GOOD_HEADER)])
    parsed = stage.kept_rows(stage.parse_lines(lines, "order_header"), F.col("is_valid"))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        parsed.explain("extended")
    optimized = plan.getvalue().split("Optimized Logical Plan")[1].split("Physical Plan")[0]
    assert optimized.count("from_csv") == 1


def test_numbers_with_type_letters_are_bad(spark):
    # Location ids made up for the test; a plain cast would take the first three.
    cases = {"12d": False, "1177.0F": False, "0x1p3": False, "1e3": True, " 12.5 ": True, "-.5": True, "5.": True, "1,2": False}
    rows = [("raw_pos/order_header/a.csv", i, GOOD_HEADER.replace("1177.0", f'"{text}"')) for i, text in enumerate(cases)]
    got = {r["line_no"]: r["is_valid"] for r in stage.read_header_files(_stage(spark, rows)).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert stage.bad_lines(_stage(spark, rows)).count() == 4
    _, audit = loader.copy_into(loader.LoadStore.create(spark), _stage(spark, rows), "raw_pos/order_header/", "order_header")
    assert [(r["status"], r["error_count"]) for r in audit.collect()] == [("LOAD_FAILED", 4)]


def test_subset_load_takes_order_tables_from_subset_prefixes(spark):
    from tests.conftest import data_dir

    report = {r["table_name"]: r for r in loading.load_raw_zone(spark, data_dir("sf0.01"), subset=True).collect()}
    assert report["order_header"]["files_loaded"] == 1 and report["order_header"]["rows_loaded"] > 0
    assert "order_detail" not in report  # no staged file under the subset prefix for order lines
    full = {r["table_name"]: r for r in loading.load_raw_zone(spark, data_dir("sf0.01")).collect()}
    assert full["order_header"]["files_loaded"] > 1 and "order_detail" in full
