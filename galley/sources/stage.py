"""Staged CSV files as a table of lines, and their validation against raw-table schemas.

The stage is read as rows ``(file_name, file_modified_at, line_no, line)``:
one row per CSV record, and a row with a null line for an empty file.  Each
record is comma separated with no header; quoted fields may hold commas and
doubled quotes; an empty field is null; fields bind by position to the
target table's columns.

A line is *bad* when it is empty, its field count differs from the table's column count,
a non-empty field does not convert to its column type (dates ``YYYY-MM-DD``,
timestamps ``YYYY-MM-DD HH:MM:SS[.ffffff]``), text exceeds its declared
width, or a document column is not JSON.  Parsing uses Spark's CSV reader
(``from_csv``) with an all-text schema plus a corrupt-record column, which
flags wrong field counts; conversions are ``try_cast`` checks.  All of it is
one projection per line: no shuffle, no Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.catalog import DECLARED_LENGTHS, JSON_COLUMNS, RAW_SCHEMAS, RAW_TABLES
from galley.functions.variant import is_json

# Path segments that name a raw table differently from the table itself.
SEGMENT_TABLES = {"location": "locations"}

# Stage prefix that holds each raw table's files; the subset prefixes hold a
# smaller selection of the order tables.
RAW_PREFIXES: dict[str, str] = {
    "country": "raw_pos/country/",
    "franchise": "raw_pos/franchise/",
    "locations": "raw_pos/location/",
    "menu": "raw_pos/menu/",
    "truck": "raw_pos/truck/",
    "customer_loyalty": "raw_customer/customer_loyalty/",
    "order_header": "raw_pos/order_header/",
    "order_detail": "raw_pos/order_detail/",
}
SUBSET_PREFIXES: dict[str, str] = {
    "order_header": "raw_pos/subset_order_header/",
    "order_detail": "raw_pos/subset_order_detail/",
}

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A cast to double also takes Java's type letters and hexadecimal numbers, such as 12d and 0x1p3.
_DOUBLE_TEXT = r"(?i)^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?\s*$|^\s*([+-]?inf(inity)?|nan)\s*$"
_CORRUPT = "_corrupt"


def prefix_for(table: str, subset: bool = False) -> str:
    """Stage prefix of a raw table's files."""
    if subset and table in SUBSET_PREFIXES:
        return SUBSET_PREFIXES[table]
    return RAW_PREFIXES[table]


def target_table(file_name: Column) -> Column:
    """Raw table a staged file belongs to, from the segment after ``raw_pos/`` or ``raw_customer/``.

    A leading ``subset_`` is removed; files outside the raw roots, or naming
    no raw table, have a null target.
    """
    segment = F.regexp_extract(file_name, r"^raw_(?:pos|customer)/(?:subset_)?([^/]+)/", 1)
    named = segment
    for seg, table in SEGMENT_TABLES.items():
        named = F.when(segment == seg, F.lit(table)).otherwise(named)
    return F.when(named.isin(*RAW_TABLES), named)


def _fields(line: Column, table: str, delimiter: str = ",", quote: str = '"') -> Column:
    n = len(RAW_SCHEMAS[table])
    schema = ", ".join(f"`f{i}` STRING" for i in range(n)) + f", `{_CORRUPT}` STRING"
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "sep": delimiter, "quote": quote, "escape": quote}
    return F.from_csv(line, schema, options)


def _convert(raw: Column, field: T.StructField, table: str) -> tuple[Column, Column]:
    """(typed value, field is acceptable) for one text field."""
    dtype = field.dataType
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        value = raw.try_cast(dtype)
        ok = raw.rlike(_INTEGER_TEXT) & value.isNotNull()
    elif isinstance(dtype, T.DateType):
        value = raw.try_cast(dtype)
        ok = raw.rlike(_DATE_TEXT) & value.isNotNull()
    elif isinstance(dtype, T.TimestampNTZType):
        value = raw.try_cast(dtype)
        ok = raw.rlike(_TIMESTAMP_TEXT) & value.isNotNull()
    elif isinstance(dtype, T.DoubleType):
        value = raw.try_cast(dtype)
        ok = raw.rlike(_DOUBLE_TEXT) & value.isNotNull()
    elif isinstance(dtype, T.StringType):
        value = raw
        ok = F.lit(True)
        width = DECLARED_LENGTHS.get(table, {}).get(field.name)
        if width is not None:
            ok = ok & (F.length(raw) <= width)
        if field.name in JSON_COLUMNS.get(table, ()):
            ok = ok & is_json(raw)
    else:
        value = raw.try_cast(dtype)
        ok = value.isNotNull()
    return value, raw.isNull() | ok


def kept_rows(rows: DataFrame, condition: Column) -> DataFrame:
    """The rows for which ``condition`` is true, without working out again the columns that it reads.

    Spark moves a plain filter below the projection that makes such a column, and so
    parses every line twice; it can't move one below an explosion.
    """
    return rows.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_kept")).drop("_kept")


def parse_lines(lines: DataFrame, table: str, delimiter: str = ",", quote: str = '"') -> DataFrame:
    """Staged lines parsed as rows of ``table``.

    Returns ``file_name, line_no, line`` plus the table's typed columns and
    ``is_valid``.  Null lines (empty files) keep a null ``is_valid``; on a bad
    line every typed column is null.
    """
    parsed = lines.select("file_name", "line_no", "line", _fields(F.col("line"), table, delimiter, quote).alias("_p"))
    return _typed(parsed, table, F.when(F.col("line").isNotNull(), F.col("line") != ""))


def _typed(parsed: DataFrame, table: str, readable: Column) -> DataFrame:
    """The text fields in ``_p`` as typed columns, with ``is_valid``; other columns stay in front."""
    schema = RAW_SCHEMAS[table]
    converted = [_convert(F.col(f"_p.f{i}"), f, table) for i, f in enumerate(schema.fields)]
    valid = reduce(lambda a, b: a & b, [ok for _, ok in converted], F.col(f"_p.{_CORRUPT}").isNull())
    typed = [
        F.when(F.col("_valid"), value).cast(f.dataType).alias(f.name)
        for (value, _), f in zip(converted, schema.fields)
    ]
    return parsed.withColumn("_valid", F.when(readable.isNotNull(), valid & readable)).select(
        *(c for c in parsed.columns if c != "_p"), *typed, F.col("_valid").alias("is_valid")
    )


def parse_files(files: DataFrameReader, folder: str, table: str, delimiter: str = ",", quote: str = '"') -> DataFrame:
    """CSV files below ``folder`` parsed as rows of ``table``; records may hold line ends within quotes.

    Returns ``path, line``, the table's typed columns and ``is_valid``.  ``line`` is
    the text of a bad record.  One task reads a whole file, and blank lines are
    no records.
    """
    names = [f"f{i}" for i in range(len(RAW_SCHEMAS[table]))]
    text = files.schema(", ".join(f"`{n}` STRING" for n in [*names, _CORRUPT])).options(
        multiLine=True, lineSep="\n", columnNameOfCorruptRecord=_CORRUPT, sep=delimiter, quote=quote, escape=quote,
        recursiveFileLookup=True,
    ).csv(folder)
    fields = text.select(F.col("_metadata.file_path").alias("path"), F.struct(*names, _CORRUPT).alias("_p"))
    typed = _typed(fields.withColumn("_text", F.col("_p")), table, F.lit(True))
    again = F.to_csv(F.struct(*(F.col(f"_text.{n}") for n in names)), {"sep": delimiter, "quote": quote, "escape": quote})
    line = F.when(~F.col("is_valid"), F.coalesce(f"_text.{_CORRUPT}", again))
    return typed.select("path", line.alias("line"), *RAW_SCHEMAS[table].names, "is_valid")


def with_validity(lines: DataFrame, table_col: str = "target_table") -> DataFrame:
    """``lines`` plus ``is_valid``: whether each non-null line is valid for the table in ``table_col``.

    Each line is parsed once, with its own table's schema only: one struct
    column per table, filled only on lines of that table, in a projection of
    its own (Spark does not inline an expensive expression into several
    references), and the checks then read that struct.  Null for null lines
    and for lines without a table.
    """
    parsed = lines.select(
        "*",
        *[
            F.when(F.col(table_col) == table, _fields(F.col("line"), table)).alias(f"_p_{table}")
            for table in RAW_TABLES
        ],
    )
    # One flat CASE with a branch per table.
    checks = None
    for table in RAW_TABLES:
        schema = RAW_SCHEMAS[table]
        p = F.col(f"_p_{table}")
        oks = [_convert(p.getField(f"f{i}"), f, table)[1] for i, f in enumerate(schema.fields)]
        ok = reduce(lambda a, b: a & b, oks, p.getField(_CORRUPT).isNull())
        branch = F.col(table_col) == table
        checks = F.when(branch, ok) if checks is None else checks.when(branch, ok)
    valid = F.when(F.col("line").isNotNull(), checks & (F.col("line") != ""))
    return parsed.select(*lines.columns, valid.alias("is_valid"))


def line_validity(lines: DataFrame) -> DataFrame:
    """Every non-null staged line with its target table and whether it is valid there."""
    target = target_table(F.col("file_name"))
    with_target = lines.where(F.col("line").isNotNull()).select(
        "file_name", "line_no", "line", target.alias("target_table")
    ).where(F.col("target_table").isNotNull())
    return with_validity(with_target)


def table_by_prefix(file_name: Column, prefixes: dict[str, str]) -> Column:
    """The table whose stage prefix ``file_name`` starts with, or null."""
    out = F.lit(None).cast("string")
    for table, prefix in prefixes.items():
        out = F.when(file_name.startswith(prefix), F.lit(table)).otherwise(out)
    return out


def under_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose name starts with ``prefix`` (case-sensitive; empty lists all)."""
    if not prefix:
        return lines
    return lines.where(F.col("file_name").startswith(prefix))


def list_files(lines: DataFrame, prefix: str) -> DataFrame:
    """One row per staged file under ``prefix``: name, non-null line count, modification time."""
    return under_prefix(lines, prefix).groupBy("file_name").agg(
        F.count("line").alias("line_count"),
        F.max("file_modified_at").alias("modified_at"),
    )


def read_header_files(lines: DataFrame, prefix: str = "raw_pos/order_header/") -> DataFrame:
    """Staged order-header lines under ``prefix``, typed and flagged valid or bad."""
    return parse_lines(
        under_prefix(lines, prefix).where(F.col("line").isNotNull()), "order_header"
    ).drop("line")


def bad_lines(lines: DataFrame) -> DataFrame:
    """The bad lines of the whole stage, with file, position, target table and text."""
    return kept_rows(line_validity(lines), ~F.col("is_valid")).select(
        "file_name", "line_no", "target_table", "line"
    )
