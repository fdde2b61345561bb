"""Maintenance of the raw tables on clones: rehearsals, undoing a statement, erasing members, clearing repeats.

Every job clones the tables it changes into a versioned store, writes each change as
the clone's next version and leaves the source tables as they are.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from galley.catalog import LOG_SCHEMAS, RAW_SCHEMAS, RAW_TABLES, read_table
from galley.operators import history as H
from galley.plans import marts, versions
from galley.sources.stage import RAW_PREFIXES, SUBSET_PREFIXES
from galley.warehouse import new_run_root

TRUCK = RAW_SCHEMAS["truck"]
# The id column of each raw table.
KEYS = {t: "city_id" if t == "country" else s.names[0] for t, s in RAW_SCHEMAS.items()}
VIEW_TABLES = ("order_detail", "order_header", "truck", "menu", "franchise", "locations", "customer_loyalty")


def _cloned(spark: SparkSession, source: str, label: str, tables: Iterable[str]) -> H.VersionedStore:
    store = H.VersionedStore(spark, new_run_root(spark, label))
    store.commit_many({t: read_table(spark, source, t) for t in tables}, "CREATE_CLONE")
    return store


# ---------------------------------------------------------------- rehearsal

def _fingerprint(rows: DataFrame) -> list[Column]:
    """128 bits that stand for a whole row: two hashes of all its values, each with a mark for null."""
    values = [F.col(c).cast("string") if kind.startswith("array") else F.col(c) for c, kind in rows.dtypes]
    marked = [part for value in values for part in (value.isNull(), value)]
    return [F.xxhash64(F.lit(seed), *marked).alias(f"_h{seed}") for seed in (0, 1)]


def difference(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """How many rows of ``before`` are missing in ``after`` and the reverse, whole rows compared and repeats counted.

    Rows are grouped by their first column, by which they often lie together already, and by a fingerprint
    of all columns, so whole rows aren't shuffled.
    """
    first = F.col(before.columns[0]).alias("_first")
    both = before.select(first, *_fingerprint(before), F.lit(1).alias("_b"), F.lit(0).alias("_a")).union(
        after.select(first, *_fingerprint(after), F.lit(0), F.lit(1))
    )
    counts = both.groupBy("_first", "_h0", "_h1").agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    return counts.agg(*(
        F.coalesce(F.sum(n), F.lit(0)).alias(alias) for alias, n in (
            ("rows_before", F.col("_b")), ("rows_after", F.col("_a")),
            ("rows_lost", F.greatest(F.col("_b") - F.col("_a"), F.lit(0))), ("rows_gained", F.greatest(F.col("_a") - F.col("_b"), F.lit(0))),
        )
    )).select(F.lit(name).alias("object_name"), "*")


def rehearse_maintenance(
    spark: SparkSession, source: str, days: int = 180, step=1, item: str = "Mango Sticky Rice",
) -> DataFrame:
    """Purge old orders and change prices on a clone of the warehouse; show what that changes in each table and view.

    A table that no statement changed still has the version that was cloned, so its rows
    are counted and not compared, and both sides of a view read it there, so that Spark shuffles it once.
    """
    store = _cloned(spark, source, "rehearsal", RAW_TABLES)
    versions.purge_before(store, "order_header", days)
    versions.raise_prices(store, "menu", step)
    versions.lower_item_price(store, "menu", item, step)

    new = {t: store.read(t, RAW_SCHEMAS[t]) for t in RAW_TABLES}
    changed = [t for t in RAW_TABLES if store.parts(t) != [1]]
    old = new | {t: read_table(spark, source, t) for t in changed}
    copied = store.log().where((F.col("operation") == "CREATE_CLONE") & ~F.col("table_name").isin(changed))
    found = [copied.select(
        F.col("table_name").alias("object_name"), F.col("rows_affected").alias("rows_before"), F.col("rows_affected").alias("rows_after"),
        F.lit(0).alias("rows_lost"), F.lit(0).alias("rows_gained"),
    )]
    found += [difference(t, old[t], new[t]) for t in changed]
    orders, members = (
        [build(**{t: tables[t] for t in names}) for tables in (old, new)] for build, names in (
            (marts.build_harmonized_orders, VIEW_TABLES), (marts.build_loyalty_metrics, ("customer_loyalty", "order_header")),
        )
    )
    return reduce(DataFrame.union, [*found, difference("harmonized_orders", *orders), difference("loyalty_metrics", *members)])


# ---------------------------------------------------------------- undoing one statement

def without_statement(rows: DataFrame, key: str, before: int, after: int, current: int) -> DataFrame:
    """The rows of the version ``current`` without what led from ``before`` to ``after``.

    ``rows`` are those of all versions with their ``version_id``.  Later changes stay: a value is
    taken back only where it is still the one that the statement left, a row that it added goes only if
    it is as it was, and one that it removed returns unless there is one again.  ``_changed`` tells
    whether a row differs from the current one; rows that go are null in every other column.
    """
    columns = [c for c in rows.columns if c != "version_id"]
    at = lambda version, name: F.max(F.when(F.col("version_id") == version, F.struct(*columns))).alias(name)
    matched = rows.where(F.col("version_id").isin(before, after, current)).groupBy(F.col(key).alias("_key")).agg(
        at(before, "_before"), at(after, "_after"), at(current, "_current")
    )
    kept = F.struct(*(
        F.when(F.col(f"_current.{c}").eqNullSafe(F.col(f"_after.{c}")), F.col(f"_before.{c}")).otherwise(F.col(f"_current.{c}")).alias(c)
        for c in columns
    ))
    had, has, now = (F.col(c).isNotNull() for c in ("_before", "_after", "_current"))
    undone = (
        F.when(had & has & now, kept).when(had & ~has & ~now, F.col("_before"))
        .when(~had & has & F.col("_current").eqNullSafe(F.col("_after")), F.lit(None)).otherwise(F.col("_current"))
    )
    found = matched.where(now | (had & ~has)).select(undone.alias("_row"), "_current")
    return found.select("_row.*", (~F.col("_row").eqNullSafe(F.col("_current"))).alias("_changed"))


def undo_statement(spark: SparkSession, source: str, statement_id: str | None = None) -> DataFrame:
    """Take back what one statement (default: the first update) did to the truck table; keep later changes.

    The result is the table's next version, logged as a statement of its own; earlier
    versions stay readable.
    """
    given, log = read_table(spark, source, "truck_versions"), read_table(spark, source, "statement_log")
    written = log.where((F.col("table_name") == "truck") & F.col("version_id").isNotNull())
    if statement_id is None:
        first = written.where("operation = 'UPDATE'").orderBy("started_at", "version_id").select("statement_id").first()
        if first is None:
            raise H.HistoryError("no UPDATE statement in the log")
        statement_id = first[0]
    after = written.where(F.col("statement_id") == statement_id).agg(F.max("version_id")).first()[0]
    if after is None:
        raise H.HistoryError(f"statement {statement_id} is unknown or wrote no version of truck")
    before, current = written.agg(F.max(F.when(F.col("version_id") < after, F.col("version_id"))), F.max("version_id")).first()
    if before is None:
        raise H.HistoryError(f"statement {statement_id} wrote the first version of truck")

    store = H.VersionedStore(spark, new_run_root(spark, "undo"))
    store.import_history("truck", given, log)
    changed = Observation(f"undone_{uuid.uuid4().hex}")
    undone = without_statement(store.versions("truck", TRUCK), "truck_id", before, after, current)
    counted = undone.observe(changed, F.count_if("_changed").alias("rows")).where(F.col("truck_id").isNotNull())
    store.commit("truck", counted.select(*TRUCK.names), "UNDO", changed, f"statement_id={statement_id}")
    return store.read("truck", TRUCK)


# ---------------------------------------------------------------- erasing members

# A quoted field may hold commas and doubled quotes.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
MEMBER_LINES = (RAW_PREFIXES["customer_loyalty"],)
ORDER_LINES = (RAW_PREFIXES["order_header"], SUBSET_PREFIXES["order_header"])


def _id_field(number: int) -> Column:
    """The integer in a staged line's field, counted from 0, or null."""
    text = F.regexp_extract("line", rf"(?s)^(?:{_FIELD},){{{number}}}({_FIELD})", 1)
    return F.regexp_extract(text, r'^"?\s*([+-]?[0-9]+)\s*"?\z', 1).try_cast("bigint")


def erase(store: H.VersionedStore, customer_ids: Iterable[int]) -> DataFrame:
    """Erase members from the tables ``customer_loyalty``, ``order_header`` and ``stage_lines`` of ``store``.

    Their member rows and staged member lines go.  Their orders and staged orders stay, without
    the member's id.  Versions that still hold the members can't be read afterwards, and
    their rows are deleted.  Returns what happened to each table.
    """
    spark = store.spark
    ids = spark.createDataFrame(pa.table({"_id": pa.array(sorted(set(customer_ids)), pa.int64())}))
    staged = {p: _id_field(0) for p in MEMBER_LINES} | {p: _id_field(3) for p in ORDER_LINES}
    line_id = F.coalesce(*(F.when(F.col("file_name").startswith(p), found) for p, found in staged.items()))
    member_line = reduce(lambda a, b: a | b, (F.col("file_name").startswith(p) for p in MEMBER_LINES))
    emptied = F.regexp_replace("line", rf"(?s)^((?:{_FIELD},){{3}}){_FIELD}", "$1")
    plans = {  # table: schema, member id, whether the row goes, or else what it becomes
        "customer_loyalty": (RAW_SCHEMAS["customer_loyalty"], F.col("customer_id"), F.lit(True), {}),
        "order_header": (RAW_SCHEMAS["order_header"], F.col("customer_id"), F.lit(False), {"customer_id": F.lit(None).cast("long")}),
        "stage_lines": (LOG_SCHEMAS["stage_lines"], line_id, member_line, {"line": emptied}),
    }
    report = []
    for table, (schema, member, goes, becomes) in plans.items():
        seen = Observation(f"erased_{uuid.uuid4().hex}")
        marked = store.read(table, schema).withColumn("_member", member).join(ids, F.col("_member") == F.col("_id"), "left")
        hit = F.col("_id").isNotNull()
        counted = marked.withColumn("_goes", hit & goes).observe(
            seen, F.count(F.lit(1)).alias("all"), F.count_if("_goes").alias("removed"), F.count_if(hit).alias("rows"),
        )
        left = counted.where(~F.col("_goes")).select(*(
            F.when(hit, becomes[c]).otherwise(F.col(c)).alias(c) if c in becomes else F.col(c) for c in schema.names
        ))
        store.commit(table, left, "ERASE", seen)
        store.expire(table, schema, 0, dt.datetime.now() + dt.timedelta(seconds=1))
        report.append((table, seen.get["all"], seen.get["removed"], seen.get["rows"] - seen.get["removed"]))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_changed long")


def erase_members(spark: SparkSession, source: str, customer_ids: Iterable[int] = (100001, 7100000)) -> DataFrame:
    """Erase loyalty members from clones of the member, order and staged-line tables; keep their orders without a name."""
    return erase(_cloned(spark, source, "erasure", ("customer_loyalty", "order_header", "stage_lines")), customer_ids)


# ---------------------------------------------------------------- rows loaded twice

def clear_repeats(store: H.VersionedStore, conflicts: str) -> DataFrame:
    """Keep one of the rows that are equal in every column, in each raw table of ``store``.

    Rows that share an id and still differ all stay.  They are also written to the Parquet table at the
    new path ``conflicts``: ``table_name``, the ``key`` they share, and the whole ``row`` as JSON.
    Returns what happened to each table.
    """
    before = {t: store.read(t, s) for t, s in RAW_SCHEMAS.items()}
    earlier = reduce(DataFrame.union, (
        rows.agg(F.count(F.lit(1)).alias("rows_before")).select(F.lit(t).alias("table_name"), "rows_before") for t, rows in before.items()
    ))
    written = store.commit_many({t: rows.distinct() for t, rows in before.items()}, "OVERWRITE")

    current = {t: store.read(t, s) for t, s in RAW_SCHEMAS.items()}
    # The shared ids are stored first: there Spark sees how few they are, and needn't shuffle whole tables to find their rows.
    ids = f"{conflicts}_ids"
    reduce(DataFrame.union, (
        rows.groupBy(F.col(KEYS[t]).alias("key")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(F.lit(t).alias("table_name"), "key")
        for t, rows in current.items()
    )).write.parquet(ids)
    shared = store.spark.read.schema("table_name string, key long").parquet(ids)

    reduce(DataFrame.union, (
        rows.join(
            shared.where(F.col("table_name") == t).select(F.col("key").alias("_key")), F.col(KEYS[t]).eqNullSafe(F.col("_key")), "left_semi"
        ).select(
            F.lit(t).alias("table_name"), F.col(KEYS[t]).alias("key"),
            F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row"),
        ) for t, rows in current.items()
    )).write.parquet(conflicts)

    conflicting = shared.groupBy("table_name").agg(F.count(F.lit(1)).alias("_keys"))
    newest = store.spark.createDataFrame(list(written.items()), "table_name string, version_id long")
    after = store.log().where("operation = 'OVERWRITE'").join(newest, ["table_name", "version_id"])
    return after.join(earlier, "table_name").join(conflicting, "table_name", "left").select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_affected")).alias("repeats_removed"),
        F.col("rows_affected").alias("rows_after"), F.coalesce("_keys", F.lit(0)).alias("conflicting_keys"),
    )


def clear_double_loads(spark: SparkSession, source: str) -> DataFrame:
    """Clear clones of the raw tables of rows loaded twice, and set apart the rows that contradict each other."""
    store = _cloned(spark, source, "clearing", RAW_TABLES)
    return clear_repeats(store, os.path.join(store.root, "conflicts"))


# ---------------------------------------------------------------- SQL stating each result (DuckDB dialect)

_UNDONE = ", ".join(
    f"CASE WHEN NOT m.had OR NOT m.has THEN coalesce(c.{n}, b.{n}) WHEN c.{n} IS NOT DISTINCT FROM a.{n} THEN b.{n} ELSE c.{n} END AS {n}"
    for n in TRUCK.names
)
_AS_LEFT = " AND ".join(f"c.{n} IS NOT DISTINCT FROM a.{n}" for n in TRUCK.names)

UNDO_STATEMENT_SQL = f"""
WITH l AS (SELECT * FROM statement_log WHERE table_name = 'truck' AND version_id IS NOT NULL),
s AS (SELECT version_id AS after FROM l WHERE operation = 'UPDATE' ORDER BY started_at LIMIT 1),
b AS (SELECT *, true AS had FROM truck_versions WHERE version_id = (SELECT max(version_id) FROM l, s WHERE version_id < after)),
a AS (SELECT *, true AS has FROM truck_versions WHERE version_id = (SELECT after FROM s)),
c AS (SELECT *, true AS now FROM truck_versions WHERE version_id = (SELECT max(version_id) FROM l)),
m AS (SELECT truck_id, coalesce(had, false) AS had, coalesce(has, false) AS has, coalesce(now, false) AS now
      FROM (SELECT DISTINCT truck_id FROM truck_versions) LEFT JOIN b USING (truck_id) LEFT JOIN a USING (truck_id) LEFT JOIN c USING (truck_id))
SELECT {_UNDONE}
FROM m LEFT JOIN b ON b.truck_id = m.truck_id LEFT JOIN a ON a.truck_id = m.truck_id LEFT JOIN c ON c.truck_id = m.truck_id
WHERE (m.now AND NOT (NOT m.had AND m.has AND {_AS_LEFT})) OR (m.had AND NOT m.has AND NOT m.now)"""

CLEAR_DOUBLE_LOADS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}', (SELECT count(*) FROM {t}), (SELECT count(*) FROM {t}) - coalesce(sum(n), 0), coalesce(sum(n), 0), count_if(n > 1)
    FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM {t}) GROUP BY {key})""" for t, key in KEYS.items()
)
