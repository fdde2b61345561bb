"""Raw-zone table definitions and readers.

Every raw table is a bag of rows with named, nullable, typed columns.  The
schemas below are the declared column order and types of the raw zone; staged
CSV fields bind to them by position.  ``DECLARED_LENGTHS`` lists the text
columns whose declared width is enforced when a file is loaded, and
``JSON_COLUMNS`` the text columns that must hold a JSON document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_MONEY = T.DecimalType(38, 4)
_DATE = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "country": _schema(
        ("country_id", _L), ("country", _S), ("iso_currency", _S), ("iso_country", _S),
        ("city_id", _L), ("city", _S), ("city_population", _S),
    ),
    "franchise": _schema(
        ("franchise_id", _L), ("first_name", _S), ("last_name", _S), ("city", _S),
        ("country", _S), ("e_mail", _S), ("phone_number", _S),
    ),
    "locations": _schema(
        ("location_id", _L), ("placekey", _S), ("location", _S), ("city", _S),
        ("region", _S), ("iso_country_code", _S), ("country", _S),
    ),
    "menu": _schema(
        ("menu_id", _L), ("menu_type_id", _L), ("menu_type", _S), ("truck_brand_name", _S),
        ("menu_item_id", _L), ("menu_item_name", _S), ("item_category", _S),
        ("item_subcategory", _S), ("cost_of_goods_usd", _MONEY), ("sale_price_usd", _MONEY),
        ("menu_item_health_metrics_obj", _S),
    ),
    "truck": _schema(
        ("truck_id", _L), ("menu_type_id", _L), ("primary_city", _S), ("region", _S),
        ("iso_region", _S), ("country", _S), ("iso_country_code", _S), ("franchise_flag", _L),
        ("year", _L), ("make", _S), ("model", _S), ("ev_flag", _L), ("franchise_id", _L),
        ("truck_opening_date", _DATE),
    ),
    "customer_loyalty": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("city", _S),
        ("country", _S), ("postal_code", _S), ("preferred_language", _S), ("gender", _S),
        ("favourite_brand", _S), ("marital_status", _S), ("children_count", _S),
        ("sign_up_date", _DATE), ("birthday_date", _DATE), ("e_mail", _S),
        ("phone_number", _S),
    ),
    "order_header": _schema(
        ("order_id", _L), ("truck_id", _L), ("location_id", _D), ("customer_id", _L),
        ("discount_id", _S), ("shift_id", _L), ("shift_start_time", _S),
        ("shift_end_time", _S), ("order_channel", _S), ("order_ts", _TS), ("served_ts", _S),
        ("order_currency", _S), ("order_amount", _MONEY), ("order_tax_amount", _S),
        ("order_discount_amount", _S), ("order_total", _MONEY),
    ),
    "order_detail": _schema(
        ("order_detail_id", _L), ("order_id", _L), ("menu_item_id", _L), ("discount_id", _S),
        ("line_number", _L), ("quantity", T.DecimalType(5, 0)), ("unit_price", _MONEY),
        ("price", _MONEY), ("order_item_discount_amount", _S),
    ),
}

# The eight raw tables, in load order.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Declared text widths that a load enforces: VARCHAR(3) currencies, VARCHAR(2) country code.
DECLARED_LENGTHS: dict[str, dict[str, int]] = {
    "country": {"iso_currency": 3, "iso_country": 2},
    "order_header": {"order_currency": 3},
}

# Text columns that hold a semi-structured document and must parse as JSON.
JSON_COLUMNS: dict[str, tuple[str, ...]] = {"menu": ("menu_item_health_metrics_obj",)}

TRUCK_COLUMNS: tuple[str, ...] = tuple(RAW_SCHEMAS["truck"].names)

# Tables that describe the stage and the history kept next to the raw zone.
LOG_SCHEMAS: dict[str, T.StructType] = {
    "stage_lines": _schema(
        ("file_name", _S), ("file_modified_at", _TS), ("line_no", T.IntegerType()),
        ("line", _S),
    ),
    "copy_log": _schema(
        ("file_name", _S), ("table_name", _S), ("loaded_at", _TS), ("status", _S),
        ("rows_loaded", _L), ("error_count", _L),
    ),
    "statement_log": _schema(
        ("statement_id", _S), ("table_name", _S), ("operation", _S), ("started_at", _TS),
        ("committed_at", _TS), ("version_id", _L), ("rows_affected", _L),
    ),
    "truck_versions": T.StructType(
        [T.StructField("version_id", _L, True)] + list(RAW_SCHEMAS["truck"].fields)
    ),
}


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` under a folder that holds one Parquet dataset per table."""
    return os.path.join(source, f"{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table of a source folder with its declared schema.

    Reading with the declared schema (instead of trusting file footers) keeps
    column order and types stable, and lets Catalyst prune columns and push
    filters into the Parquet scan.
    """
    schema = RAW_SCHEMAS.get(name) or LOG_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source, name))
