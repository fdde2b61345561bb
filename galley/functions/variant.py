"""Semi-structured values: JSON text as Spark variants.

Documents are parsed with ``parse_json``.  SQL NULL stays SQL NULL while a
JSON ``null`` becomes a variant null; object keys are case-sensitive and array
indexes start at 0.  Reads use ``try_variant_get`` so that a missing path or a
value of the wrong kind gives NULL instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names reported for the top-level kind of a semi-structured value.
TYPE_NAMES = ("OBJECT", "ARRAY", "STRING", "BOOLEAN", "INTEGER", "DECIMAL", "DOUBLE", "NULL_VALUE")

HEALTH_INGREDIENTS_PATH = "$.menu_item_health_metrics[0].ingredients"


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value.

    Spark's parser stops after the first value.  Text after it, or a second
    value, breaks the text as the only member of an array or of an object.
    """
    return (
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    )


def parse_document(text: Column) -> Column:
    """Parse JSON text into a variant; invalid JSON raises an error."""
    wrong = F.raise_error(F.concat(F.lit("not valid JSON: "), F.substring(text, 1, 100))).cast("string")
    return F.parse_json(F.when(text.isNull() | is_json(text), text).otherwise(wrong))


def try_parse_document(text: Column) -> Column:
    """Parse JSON text into a variant; invalid JSON gives NULL."""
    return F.when(is_json(text), F.try_parse_json(text))


def json_type_name(text: Column) -> Column:
    """Top-level kind of JSON text: a number of digits alone is INTEGER, whatever its length."""
    return F.when(text.rlike(r"^\s*-?[0-9]+\s*$"), "INTEGER").when(text.rlike(r"^\s*-?[0-9]+\.[0-9]+\s*$"), "DECIMAL").otherwise(
        type_name(parse_document(text))
    )


def type_name(v: Column) -> Column:
    """Top-level kind of a variant value, or NULL for SQL NULL.

    JSON numbers without fraction or exponent are INTEGER, numbers with a
    fraction are DECIMAL and numbers with an exponent are DOUBLE.  The JSON
    parser stores integers beyond 64 bits as scale-0 decimals of 19 or more
    digits, so those are INTEGER too.  A decimal wrapped from a decimal column
    is DECIMAL whatever its value: Spark drops trailing zeros when it wraps
    one, so 2.0000 is held as a scale-0 decimal of one digit.
    """
    schema = F.schema_of_variant(v)
    head = F.regexp_extract(schema, r"^([A-Z]+)", 1)
    precision = F.regexp_extract(schema, r"^DECIMAL\((\d+),\d+\)", 1)
    scale = F.regexp_extract(schema, r"^DECIMAL\(\d+,(\d+)\)", 1)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(head == "OBJECT", "OBJECT")
        .when(head == "ARRAY", "ARRAY")
        .when(head == "STRING", "STRING")
        .when(head == "BOOLEAN", "BOOLEAN")
        .when(head.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "INTEGER")
        .when((head == "DECIMAL") & (scale == "0") & (precision.cast("int") >= 19), "INTEGER")
        .when(head == "DECIMAL", "DECIMAL")
        .when(head.isin("DOUBLE", "FLOAT"), "DOUBLE")
        .when(head == "VOID", "NULL_VALUE")
        .otherwise(head)
    )


def get_integer(v: Column, path: str) -> Column:
    """Integer at ``path``: a JSON integer, or a string of digits; otherwise NULL."""
    field = F.try_variant_get(v, path, "variant")
    kind = type_name(field)
    as_text = F.try_variant_get(field, "$", "string")
    return (
        F.when(kind == "INTEGER", F.try_variant_get(field, "$", "bigint"))
        .when((kind == "STRING") & as_text.rlike(r"^[0-9]+\z"), as_text.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def get_string_array(v: Column, path: str) -> Column:
    """Array of strings at ``path`` in document order; NULL when missing or not an array."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(type_name(field) == "ARRAY", F.try_variant_get(field, "$", "array<string>"))


def get_string(v: Column, path: str) -> Column:
    """Scalar at ``path`` rendered as text; NULL when missing or not a scalar."""
    field = F.try_variant_get(v, path, "variant")
    kind = type_name(field)
    return F.when(
        kind.isin("STRING", "BOOLEAN", "INTEGER", "DECIMAL", "DOUBLE"),
        F.try_variant_get(field, "$", "string"),
    )


def wrap_decimal(col: Column) -> Column:
    """Wrap a decimal as a semi-structured value, keeping its scale."""
    return col.cast("variant")


def unwrap_decimal(v: Column, type_: str = "decimal(38,4)") -> Column:
    """The decimal held by a semi-structured value."""
    return F.variant_get(v, "$", type_)
