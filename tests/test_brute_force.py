"""Queries without a SQL statement, checked against plain-Python versions or round trips."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import duckdb
import pytest

from galley.catalog import DECLARED_LENGTHS, JSON_COLUMNS, RAW_SCHEMAS
from galley.plans import loading, menu
from tests.conftest import data_dir

INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
TIMESTAMP = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
PREFIXES = {
    "country": "raw_pos/country/", "franchise": "raw_pos/franchise/", "locations": "raw_pos/location/",
    "menu": "raw_pos/menu/", "truck": "raw_pos/truck/", "customer_loyalty": "raw_customer/customer_loyalty/",
    "order_header": "raw_pos/order_header/", "order_detail": "raw_pos/order_detail/",
}


def _field_ok(text: str | None, field, table: str) -> bool:
    if text is None or text == "":
        return True
    kind = field.dataType.typeName()
    try:
        if kind in ("long", "integer"):
            return bool(INTEGER.match(text)) and -(2**63) <= int(text) < 2**63
        if kind == "double":
            float(text)
            return True
        if kind == "decimal":
            value = Decimal(text.strip())
            return value.is_finite() and abs(value) < Decimal(10) ** (field.dataType.precision - field.dataType.scale)
        if kind == "date":
            return bool(DATE.match(text)) and bool(dt.date.fromisoformat(text))
        if kind == "timestamp_ntz":
            return bool(TIMESTAMP.match(text)) and bool(dt.datetime.fromisoformat(text))
    except (ValueError, InvalidOperation):
        return False
    width = DECLARED_LENGTHS.get(table, {}).get(field.name)
    if width is not None and len(text) > width:
        return False
    if field.name in JSON_COLUMNS.get(table, ()):
        try:
            json.loads(text)
        except ValueError:
            return False
    return True


def line_ok(line: str, table: str) -> bool:
    fields = next(csv.reader([line]))
    schema = RAW_SCHEMAS[table]
    return len(fields) == len(schema) and all(_field_ok(v, f, table) for v, f in zip(fields, schema.fields))


def target_of(name: str) -> str | None:
    m = re.match(r"^raw_(?:pos|customer)/(?:subset_)?([^/]+)/", name)
    if not m:
        return None
    seg = {"location": "locations"}.get(m.group(1), m.group(1))
    return seg if seg in RAW_SCHEMAS else None


def _stage_rows(folder: str):
    return duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{folder}/stage_lines.parquet')"
    ).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bad_lines_match_a_plain_python_check(spark, scale):
    folder = data_dir(scale)
    want = {
        (f, n) for f, n, line in _stage_rows(folder)
        if line is not None and target_of(f) and not line_ok(line, target_of(f))
    }
    got = {(r["file_name"], r["line_no"]) for r in loading.validate_staged_rows(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_audit_matches_a_plain_python_audit(spark, scale):
    folder = data_dir(scale)
    loaded = {r[0] for r in duckdb.connect().execute(
        f"SELECT file_name FROM read_parquet('{folder}/copy_log.parquet') WHERE status = 'LOADED'").fetchall()}
    files: dict[str, list] = {}
    for f, _, line in _stage_rows(folder):
        table = next((t for t, p in PREFIXES.items() if f.startswith(p)), None)
        if table is not None:
            files.setdefault(f, [table, 0, 0])
            if line is not None:
                files[f][1] += 1
                files[f][2] += 0 if line_ok(line, table) else 1
    want = {}
    for f, (table, lines, errors) in files.items():
        status = "SKIPPED" if f in loaded else ("LOAD_FAILED" if errors else "LOADED")
        want[f] = (table, status, lines if status == "LOADED" else 0, errors)
    got = {r[0]: tuple(r[1:]) for r in loading.load_history(spark, folder).collect()}
    assert got == want


def test_health_documents_round_trip_as_json(spark):
    folder = data_dir("sf0.01")
    from pyspark.sql import functions as F

    rows = menu.variant_ingest(spark, folder).select(
        "menu_id", F.to_json("health_metrics").alias("j")
    ).collect()
    texts = dict(duckdb.connect().execute(
        f"SELECT menu_id, menu_item_health_metrics_obj FROM read_parquet('{folder}/menu.parquet')").fetchall())
    assert len(rows) == len(texts)
    for r in rows:
        original = texts[r["menu_id"]]
        assert (r["j"] is None) == (original is None)
        if original is not None:
            assert json.loads(r["j"], parse_float=Decimal) == json.loads(original, parse_float=Decimal)


def test_menu_preview_is_a_sub_bag_of_the_menu(spark):
    folder = data_dir("sf0.01")
    preview = [tuple(r) for r in menu.menu_sample_rows(spark, folder, 10).collect()]
    whole = [tuple(r) for r in spark.read.parquet(f"{folder}/menu.parquet").collect()]
    assert len(preview) == 10
    for row in set(preview):
        assert preview.count(row) <= whole.count(row)
