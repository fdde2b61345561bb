"""Jobs over versioned tables: updates on copies, point-in-time reads, clones and retention.

The truck table's committed history is given as ``truck_versions`` (every
version's rows) and ``statement_log`` (every statement, with the version it
wrote).  Reads of the past work on that history directly; jobs that change
or copy tables write into a versioned store under the session's shared
folder.  A moment called ``now`` defaults to the clock; the moment of a past read
defaults to the start of the first update in the statement log.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.catalog import RAW_SCHEMAS, RAW_TABLES, TRUCK_COLUMNS, read_table
from galley.functions.scalar import money, ntz
from galley.operators import history as H
from galley.operators.mutations import conform, literal_rows, update_all
from galley.plans import marts
from galley.warehouse import delete_at_end, list_files, new_run_root

TRUCK = RAW_SCHEMAS["truck"]
MENU = RAW_SCHEMAS["menu"]


def _given(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "truck_versions"), read_table(spark, source, "statement_log")


def _first_statement(log: DataFrame, operation: str) -> tuple[str, dt.datetime]:
    row = log.where(F.col("operation") == operation).orderBy("started_at").limit(1).collect()
    if not row:
        raise H.HistoryError(f"no {operation} statement in the log")
    return row[0]["statement_id"], row[0]["started_at"]


def _store(spark: SparkSession, label: str) -> H.VersionedStore:
    return H.VersionedStore(spark, new_run_root(spark, label))


# ---------------------------------------------------------------- reads of the given history

def read_at_timestamp(spark: SparkSession, source: str, at: dt.datetime | None = None) -> DataFrame:
    """The truck table as it stood at ``at`` (default: the moment the first update started)."""
    versions, log = _given(spark, source)
    if at is None:
        at = _first_statement(log, "UPDATE")[1]
    return H.rows_of(versions, H.version_at(log, "truck", at), TRUCK_COLUMNS)


def read_before_statement(spark: SparkSession, source: str, statement_id: str | None = None) -> DataFrame:
    """The truck table as it stood just before a statement (default: the first update)."""
    versions, log = _given(spark, source)
    if statement_id is None:
        statement_id = _first_statement(log, "UPDATE")[0]
    return H.rows_of(versions, H.version_before(log, "truck", statement_id), TRUCK_COLUMNS)


def read_at_offset(
    spark: SparkSession, source: str, now: dt.datetime | None = None, offset_seconds: float = -60 * 0.1
) -> DataFrame:
    """The truck table ``offset_seconds`` from ``now`` (default: the clock)."""
    versions, log = _given(spark, source)
    now = now or dt.datetime.now()
    at = now + dt.timedelta(seconds=float(offset_seconds))
    return H.rows_of(versions, H.version_at(log, "truck", at), TRUCK_COLUMNS)


def _kept_settings(spark: SparkSession, source: str) -> H.VersionedStore:
    """What jobs keep with the truck table of ``source`` for later sessions."""
    return H.VersionedStore.named(spark, f"truck-{hashlib.sha256(source.encode()).hexdigest()[:16]}")


def expire_versions(
    spark: SparkSession, source: str, retention_days: int | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """Apply a retention period to a copy of the truck history; return the versions still readable.

    Without ``retention_days``, the period that :func:`set_retention` last kept with the
    table applies, in this session or an earlier one (90 days if none was set).
    """
    versions, log = _given(spark, source)
    if retention_days is None:
        retention_days = _kept_settings(spark, source).retention("truck")
    store = _store(spark, "history")
    store.import_history("truck", versions, log)
    return store.expire("truck", TRUCK, retention_days, now or dt.datetime.now())


def set_retention(spark: SparkSession, source: str, retention_days: int = H.DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Keep a retention period with the truck table; show until when each version stays readable.

    The period lies in the shared folder, where :func:`expire_versions` finds it.
    """
    settings = _kept_settings(spark, source)
    settings.set_retention("truck", retention_days)
    return H.version_lifetimes(read_table(spark, source, "statement_log"), "truck", settings.retention("truck"))


def truck_changes(spark: SparkSession, source: str) -> DataFrame:
    """The trucks that each committed statement added, removed or altered, with old and new values."""
    versions, log = _given(spark, source)
    return H.row_changes(versions, log, "truck", "truck_id")


def restore_dropped(spark: SparkSession, source: str) -> DataFrame:
    """Drop the truck table and restore it: it reads again as its last version before the drop.

    The given history is replayed up to its latest drop, then the drop is
    logged and the restore writes the last rows as the next version.
    """
    versions, log = _given(spark, source)
    dropped = log.where("table_name = 'truck' AND operation = 'DROP'").agg(F.max("committed_at")).first()[0]
    if dropped is None:
        raise H.HistoryError("truck was never dropped")
    before = log.where(F.col("committed_at") < ntz(dropped))
    kept_versions = before.where(F.col("version_id").isNotNull()).select("version_id")
    store = _store(spark, "restore")
    store.import_history("truck", versions.join(kept_versions, "version_id", "left_semi"), before)
    store.drop("truck")
    store.undrop("truck", TRUCK)
    return store.read("truck", TRUCK)


# ---------------------------------------------------------------- copies

def clone_table(spark: SparkSession, source: str, store: H.VersionedStore | None = None) -> DataFrame:
    """Copy truck into ``truck_clone``, a table with its own history."""
    store = store or _store(spark, "clone")
    store.commit("truck_clone", read_table(spark, source, "truck"), "CREATE_CLONE")
    return store.read("truck_clone", TRUCK)


def clone_scratch_table(spark: SparkSession, source: str, kind: str = "transient") -> DataFrame:
    """A short-lived copy of truck without history.

    ``transient`` copies are kept but have no history (past reads fail,
    retention is 0 days); ``temporary`` copies are also registered as the
    session view ``truck_temporary``, and their files go when Spark ends, on
    whatever storage they are.
    """
    if kind not in ("transient", "temporary"):
        raise ValueError(f"unknown copy kind {kind!r}")
    folder = new_run_root(spark, kind)
    path = os.path.join(folder, "truck_copy")
    if kind == "temporary":
        delete_at_end(spark, folder)
    read_table(spark, source, "truck").write.parquet(path)
    copy = spark.read.schema(TRUCK).parquet(path)
    if kind == "temporary":
        copy.createOrReplaceTempView("truck_temporary")
    return copy


def clone_as_of(
    spark: SparkSession, source: str, now: dt.datetime | None = None, offset_seconds: float = -60 * 0.1
) -> DataFrame:
    """Copy the truck table as it stood ``offset_seconds`` from ``now`` into ``truck_clone_time_travel``."""
    rows = read_at_offset(spark, source, now, offset_seconds)
    store = _store(spark, "clone")
    store.commit("truck_clone_time_travel", rows, "CREATE_CLONE")
    return store.read("truck_clone_time_travel", TRUCK)


def clone_schema(spark: SparkSession, source: str, store: H.VersionedStore) -> dict[str, DataFrame]:
    """Copy every raw table into ``store`` (version 1 of each) and publish views over the copies."""
    store.commit_many({t: read_table(spark, source, t) for t in RAW_TABLES}, "CREATE_CLONE")
    copies = {t: store.read(t, RAW_SCHEMAS[t]) for t in RAW_TABLES}
    harmonized = marts.build_harmonized_orders(**{k: copies[k] for k in (
        "order_detail", "order_header", "truck", "menu", "franchise", "locations", "customer_loyalty")})
    loyalty = marts.build_loyalty_metrics(copies["customer_loyalty"], copies["order_header"])
    for name, view, comment in (
        ("harmonized_orders", harmonized, None),
        ("loyalty_metrics", loyalty, None),
        ("analytics_orders", marts.build_analytics_orders(harmonized), marts.ORDER_VIEW_COMMENT),
        ("analytics_loyalty_metrics", loyalty, marts.LOYALTY_VIEW_COMMENT),
        ("truck_franchise", marts.build_truck_franchise_view(copies["truck"], copies["franchise"]), None),
    ):
        marts.publish_view(spark, view, "clone", name, comment)
    return copies


def clone_namespace(spark: SparkSession, source: str) -> DataFrame:
    """Copy the eight raw tables into a new schema; report each copy's row count."""
    store = _store(spark, "namespace")
    clone_schema(spark, source, store)
    counts = store.log().where(F.col("operation") == "CREATE_CLONE")
    return counts.select("table_name", F.col("rows_affected").alias("row_count"))


def insert_select(spark: SparkSession, source: str) -> DataFrame:
    """Clone truck, then append truck's rows to the clone again by position."""
    store = _store(spark, "insert")
    clone_table(spark, source, store)
    store.append("truck_clone", conform(read_table(spark, source, "truck"), TRUCK))
    return store.read("truck_clone", TRUCK)


# One new truck, written as literals in column order; the opening date is text.
NEW_TRUCK = (9001, 4, "Port Lerin", "Region East", "AR-1", "Arvenia", "AR", 1, 2024, "Nissan", "NV200", 1, 2, "2024-05-01")


def insert_values(spark: SparkSession, source: str, rows: tuple[tuple, ...] = (NEW_TRUCK,)) -> DataFrame:
    """On ``truck_dev`` (a clone of truck), append rows given as literals; return the table after.

    Values bind by position and are coerced to the declared column types
    (text to date, None to a typed NULL).
    """
    store = _store(spark, "insert")
    store.commit("truck_dev", read_table(spark, source, "truck"), "CREATE_CLONE")
    store.append("truck_dev", literal_rows(spark, TRUCK, list(rows)))
    return store.read("truck_dev", TRUCK)


def stored_sizes(store: H.VersionedStore, tables: tuple[str, ...]) -> DataFrame:
    """Files and bytes that each table's current version consists of, and the bytes that only earlier ones need.

    Spark lists the stored files; their content isn't read.
    """
    parts = store.spark.createDataFrame([(t, store.parts(t)) for t in tables], "table_name string, parts array<long>")
    files = list_files(store.spark, store.root, "*.parquet").select(
        F.regexp_extract("file_name", r"^([^/]+)/version_id=", 1).alias("table_name"),
        F.regexp_extract("file_name", r"/version_id=([0-9]+)/", 1).try_cast("bigint").alias("version_id"), "size_bytes",
    )
    active = F.array_contains("parts", F.col("version_id"))
    return files.join(F.broadcast(parts), "table_name").groupBy("table_name").agg(
        F.count_distinct("version_id").alias("versions"),
        F.count_if(active).alias("active_files"),
        F.coalesce(F.sum(F.when(active, F.col("size_bytes"))), F.lit(0)).alias("active_bytes"),
        F.coalesce(F.sum(F.when(~active, F.col("size_bytes"))), F.lit(0)).alias("history_bytes"),
    )


def storage_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Stored size of the truck table (with its history) and of a clone: active and historical."""
    versions, log = _given(spark, source)
    store = _store(spark, "storage")
    store.import_history("truck", versions, log.where(F.col("operation") != "DROP"))
    store.commit("truck_clone", store.read("truck", TRUCK), "CREATE_CLONE")
    return stored_sizes(store, ("truck", "truck_clone")).select(F.lit("galley").alias("table_catalog"), "*")


# ---------------------------------------------------------------- changes on copies

def update_all_years(spark: SparkSession, source: str, today: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """On ``truck_dev`` (a clone of truck), set every year to that of ``today`` minus 1000.

    A live run passes the current date; the fixed default makes runs repeatable.

    The statement id and time are marked before the update, and the earlier
    version stays readable by time or by that statement.
    """
    store = _store(spark, "dev")
    store.commit("truck_dev", read_table(spark, source, "truck"), "CREATE_CLONE")
    store.mark("truck_dev", "SELECT")
    current = store.read("truck_dev", TRUCK)
    store.commit("truck_dev", update_all(current, {"year": F.lit(today.year - 1000)}), "UPDATE")
    return store.read("truck_dev", TRUCK)


def raise_prices(store: H.VersionedStore, table: str, step) -> None:
    """Raise every sale price of a menu table by ``step``."""
    raised = F.col("sale_price_usd") + money(step)
    store.commit(table, update_all(store.read(table, MENU), {"sale_price_usd": raised}), "UPDATE")


def lower_item_price(store: H.VersionedStore, table: str, item: str, step) -> int:
    """Lower the sale price of one named item of a menu table by ``step`` (no floor); return its rows."""
    return store.update(table, MENU, F.col("menu_item_name") == F.lit(item), {"sale_price_usd": F.col("sale_price_usd") - money(step)})


def increase_prices(spark: SparkSession, source: str, step=1) -> DataFrame:
    """Raise every sale price on a clone of the menu by ``step``."""
    store = _store(spark, "menu")
    store.commit("menu_dev", read_table(spark, source, "menu"), "CREATE_CLONE")
    raise_prices(store, "menu_dev", step)
    return store.read("menu_dev", MENU)


def decrease_item_price(spark: SparkSession, source: str, item: str = "Mango Sticky Rice", step=1) -> DataFrame:
    """Lower one named item's sale price by ``step`` on a clone of the menu (no floor)."""
    store = _store(spark, "menu")
    store.commit("menu_dev", read_table(spark, source, "menu"), "CREATE_CLONE")
    lower_item_price(store, "menu_dev", item, step)
    return store.read("menu_dev", MENU)


def purge_before(store: H.VersionedStore, table: str = "order_header", days: int = 180,
                 time_column: str = "order_ts") -> int:
    """Delete rows more than ``days`` days older than the newest ``time_column``; return removed rows.

    The cutoff is the newest time minus ``days`` whole days; rows at or after
    it and rows without a time stay.  The new version is written only when a
    row goes; either way the cutoff used is recorded in the statement log, so a
    second run with the same parameters changes nothing.
    """
    schema = RAW_SCHEMAS[table]
    newest, oldest = store.read(table, schema).agg(F.max(time_column), F.min(time_column)).first()
    if newest is None:
        return 0
    cutoff = newest - dt.timedelta(days=int(days))
    note = f"cutoff={cutoff.isoformat(sep=' ')}"
    if oldest < cutoff:
        return store.delete(table, schema, F.col(time_column) < ntz(cutoff), note)
    store.mark(table, "DELETE", note)
    return 0


def purge_old_orders(spark: SparkSession, source: str, days: int = 180) -> DataFrame:
    """On a clone of the raw schema, delete headers more than ``days`` days older than the newest order.

    Order lines are left alone.  Returns the header rows kept.
    """
    store = _store(spark, "purge")
    clone_schema(spark, source, store)
    purge_before(store, "order_header", days)
    return store.read("order_header", RAW_SCHEMAS["order_header"])


# ---------------------------------------------------------------- SQL stating each result (DuckDB dialect)

_FIRST_UPDATE = "(SELECT min(started_at) FROM statement_log WHERE operation = 'UPDATE')"

READ_AT_TIMESTAMP_SQL = f"""
SELECT {", ".join(TRUCK_COLUMNS)} FROM truck_versions
WHERE version_id = (SELECT version_id FROM statement_log
                    WHERE table_name = 'truck' AND (version_id IS NOT NULL OR operation = 'DROP')
                      AND committed_at <= {_FIRST_UPDATE}
                    ORDER BY committed_at DESC LIMIT 1)"""

READ_BEFORE_STATEMENT_SQL = f"""
SELECT {", ".join(TRUCK_COLUMNS)} FROM truck_versions
WHERE version_id = (SELECT version_id FROM statement_log
                    WHERE table_name = 'truck' AND (version_id IS NOT NULL OR operation = 'DROP')
                      AND committed_at < {_FIRST_UPDATE}
                    ORDER BY committed_at DESC LIMIT 1)"""

READ_AT_OFFSET_SQL = f"""
SELECT {", ".join(TRUCK_COLUMNS)} FROM truck_versions
WHERE version_id = (SELECT version_id FROM statement_log
                    WHERE table_name = 'truck' AND (version_id IS NOT NULL OR operation = 'DROP')
                      AND committed_at <= CAST(now() AS TIMESTAMP) - INTERVAL 6 SECOND
                    ORDER BY committed_at DESC LIMIT 1)"""

CLONE_AS_OF_SQL = READ_AT_OFFSET_SQL

CLONE_TABLE_SQL = "SELECT * FROM truck"

INSERT_SELECT_SQL = "SELECT * FROM truck UNION ALL SELECT * FROM truck"

INSERT_VALUES_SQL = """
SELECT * FROM truck
UNION ALL
SELECT 9001, 4, 'Port Lerin', 'Region East', 'AR-1', 'Arvenia', 'AR', 1, 2024, 'Nissan', 'NV200', 1, 2,
       DATE '2024-05-01'"""

CLONE_SCRATCH_TABLE_SQL = "SELECT * FROM truck"

RESTORE_DROPPED_SQL = f"""
SELECT {", ".join(TRUCK_COLUMNS)} FROM truck_versions
WHERE version_id = (SELECT version_id FROM statement_log
                    WHERE table_name = 'truck' AND version_id IS NOT NULL
                      AND committed_at < (SELECT max(committed_at) FROM statement_log
                                          WHERE table_name = 'truck' AND operation = 'DROP')
                    ORDER BY committed_at DESC LIMIT 1)"""

EXPIRE_VERSIONS_SQL = """
WITH c AS (
  SELECT version_id, committed_at,
         lead(committed_at) OVER (ORDER BY committed_at, version_id) AS superseded_at
  FROM statement_log WHERE table_name = 'truck' AND version_id IS NOT NULL),
n AS (SELECT version_id, count(*) AS row_count FROM truck_versions GROUP BY version_id)
SELECT c.version_id, c.committed_at, coalesce(n.row_count, 0) AS row_count
FROM c LEFT JOIN n ON c.version_id = n.version_id
WHERE c.superseded_at IS NULL
   OR c.superseded_at >= CAST(now() AS TIMESTAMP) - INTERVAL 90 DAY"""

SET_RETENTION_SQL = """
SELECT version_id, committed_at, lead(committed_at) OVER (ORDER BY version_id) AS superseded_at,
       lead(committed_at) OVER (ORDER BY version_id) + INTERVAL 2160 HOUR AS readable_until
FROM statement_log WHERE table_name = 'truck' AND version_id IS NOT NULL"""

INCREASE_PRICES_SQL = """
SELECT menu_id, menu_type_id, menu_type, truck_brand_name, menu_item_id, menu_item_name,
       item_category, item_subcategory, cost_of_goods_usd, sale_price_usd + 1 AS sale_price_usd,
       menu_item_health_metrics_obj
FROM menu"""

DECREASE_ITEM_PRICE_SQL = """
SELECT menu_id, menu_type_id, menu_type, truck_brand_name, menu_item_id, menu_item_name,
       item_category, item_subcategory, cost_of_goods_usd,
       CASE WHEN menu_item_name = 'Mango Sticky Rice' THEN sale_price_usd - 1 ELSE sale_price_usd END
         AS sale_price_usd,
       menu_item_health_metrics_obj
FROM menu"""

PURGE_OLD_ORDERS_SQL = """
SELECT * FROM order_header
WHERE order_ts IS NULL
   OR order_ts >= (SELECT max(order_ts) FROM order_header) - INTERVAL 180 DAY"""

CLONE_NAMESPACE_SQL = """
SELECT 'country' AS table_name, count(*) AS row_count FROM country
UNION ALL SELECT 'franchise', count(*) FROM franchise
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'menu', count(*) FROM menu
UNION ALL SELECT 'truck', count(*) FROM truck
UNION ALL SELECT 'customer_loyalty', count(*) FROM customer_loyalty
UNION ALL SELECT 'order_header', count(*) FROM order_header
UNION ALL SELECT 'order_detail', count(*) FROM order_detail"""
