"""Versioned tables: point-in-time reads, clones, drops, restores and retention.

A versioned table is a Parquet dataset partitioned by the ``version_id`` that wrote
each row, plus a statement log ``(statement_id, table_name, operation, started_at,
committed_at, version_id, rows_affected, note, parts)``.  A change reads the current
version and writes the next one.  An append writes only its new rows: the log
lists as ``parts`` the earlier partitions that the new version also consists of.  A read
of the past looks up one version in the (small) log and then scans only its
parts.  Only log lookups reach the Spark driver, never table rows.

Rules for reading the past:

* The state at time ``t`` is the last version committed at or before ``t``;
  a commit exactly at ``t`` counts.  A time before the first commit is an
  error, and so is a state that was dropped (until it is restored) or whose
  version has expired.
* The state before statement ``s`` is the last version committed strictly
  before ``s`` started; ``s`` may be a read that wrote nothing.

A table keeps its retention period in the log.  Expiry marks the versions
outside it, which can no longer be read, and deletes the rows of those that the
same store object wrote.  The current version is always kept.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.catalog import LOG_SCHEMAS
from galley.functions.scalar import ntz
from galley.operators.mutations import delete_where, update_where
from galley.warehouse import path_exists, shared_root

LOG_SCHEMA = T.StructType([
    *LOG_SCHEMAS["statement_log"].fields, T.StructField("note", T.StringType()), T.StructField("parts", T.ArrayType(T.LongType())),
])
STATE_CHANGES = ("DROP",)
EXPIRE = "EXPIRE"
SET_RETENTION = "SET_RETENTION"
DEFAULT_RETENTION_DAYS = 90


class HistoryError(LookupError):
    """A past state that cannot be read: before the first commit, dropped, expired or unknown."""


def _state_rows(log: DataFrame, table: str) -> DataFrame:
    """Log rows that change what the table reads as: version writes and drops."""
    return log.where(
        (F.col("table_name") == table)
        & (F.col("operation") != EXPIRE)
        & (F.col("version_id").isNotNull() | F.col("operation").isin(*STATE_CHANGES))
    )


def _expired(log: DataFrame, table: str) -> set[int]:
    if "note" not in log.columns:
        return set()
    rows = log.where((F.col("table_name") == table) & (F.col("operation") == EXPIRE)).select("version_id").collect()
    return {r[0] for r in rows}


def _pick(rows: DataFrame, log: DataFrame, table: str, what: str) -> int:
    last = rows.orderBy(F.col("committed_at").desc(), F.col("started_at").desc()).limit(1).collect()
    if not last:
        raise HistoryError(f"{table}: no version committed {what}")
    if last[0]["version_id"] is None:
        raise HistoryError(f"{table}: dropped {what}")
    version = int(last[0]["version_id"])
    if version in _expired(log, table):
        raise HistoryError(f"{table}: version {version} is no longer retained")
    return version


def version_at(log: DataFrame, table: str, at: dt.datetime) -> int:
    """Version the table reads as at time ``at``."""
    rows = _state_rows(log, table).where(F.col("committed_at") <= ntz(at))
    return _pick(rows, log, table, f"at or before {at}")


def version_before(log: DataFrame, table: str, statement_id: str) -> int:
    """Version the table read as just before statement ``statement_id`` started."""
    found = log.where(F.col("statement_id") == statement_id).select("started_at").limit(1).collect()
    if not found:
        raise HistoryError(f"unknown statement {statement_id}")
    started = found[0][0]
    rows = _state_rows(log, table).where(F.col("committed_at") < ntz(started))
    return _pick(rows, log, table, f"before statement {statement_id}")


def current_version(log: DataFrame, table: str) -> int | None:
    """Current version, or None when the table has none or is dropped."""
    rows = _state_rows(log, table).orderBy(F.col("committed_at").desc(), F.col("started_at").desc()).limit(1).collect()
    if not rows or rows[0]["version_id"] is None:
        return None
    return int(rows[0]["version_id"])


def _with_parts(log: DataFrame) -> DataFrame:
    """The log with the partitions that each version consists of: its own, if nothing else is said."""
    own = F.when(F.col("version_id").isNotNull(), F.array("version_id"))
    return log.withColumn("parts", F.coalesce("parts", own) if "parts" in log.columns else own)


def rows_of(versions: DataFrame, version: int, columns: tuple[str, ...]) -> DataFrame:
    """The rows of one version (a filter on the partition column prunes to one folder)."""
    return versions.where(F.col("version_id") == F.lit(version)).select(*columns)


def retained_versions(log: DataFrame, versions: DataFrame, table: str, retention_days: int, now: dt.datetime) -> DataFrame:
    """Versions kept under a retention period: ``version_id, committed_at, row_count``.

    A version is kept when it is the current one or when the commit that
    superseded it is at or after ``now - retention_days`` days.
    """
    commits = _with_parts(log).where(
        (F.col("table_name") == table) & F.col("version_id").isNotNull() & (F.col("operation") != EXPIRE)
    )
    order = Window.partitionBy("table_name").orderBy("committed_at", "version_id")
    timed = commits.select(
        "version_id", "committed_at", "parts", F.lead("committed_at").over(order).alias("superseded_at")
    )
    horizon = F.timestamp_add("DAY", F.lit(-int(retention_days)), ntz(now))
    kept = timed.where(F.col("superseded_at").isNull() | (F.col("superseded_at") >= horizon))
    counts = versions.groupBy(F.col("version_id").alias("part")).agg(F.count(F.lit(1)).alias("row_count"))
    held = kept.select("version_id", "committed_at", F.explode("parts").alias("part")).join(counts, "part", "left")
    return held.groupBy("version_id", "committed_at").agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"))


def version_lifetimes(log: DataFrame, table: str, retention_days: int) -> DataFrame:
    """When each version was committed and superseded, and the last moment at which it can be read.

    The latest version is not superseded and never expires.
    """
    written = log.where((F.col("table_name") == table) & F.col("version_id").isNotNull() & (F.col("operation") != EXPIRE))
    following = F.lead("committed_at").over(Window.partitionBy("table_name").orderBy("version_id"))
    return written.select("version_id", "committed_at", following.alias("superseded_at")).withColumn(
        "readable_until", F.timestamp_add("HOUR", F.lit(24 * int(retention_days)), F.col("superseded_at"))
    )


def row_changes(versions: DataFrame, log: DataFrame, table: str, key: str) -> DataFrame:
    """What each version changed against the one before it, in rows matched by ``key``.

    A row is ``added``, ``removed`` or, for each column that differs,
    ``altered`` with its old and new value as text.  Nulls are equal.  The log
    names the versions, so one without rows counts as an empty table.
    """
    order = Window.partitionBy("table_name").orderBy("version_id")
    steps = log.where((F.col("table_name") == table) & F.col("version_id").isNotNull() & (F.col("operation") != EXPIRE)).select(
        "version_id", "operation", F.lag("version_id").over(order).alias("_earlier")
    ).where(F.col("_earlier").isNotNull())
    columns = [c for c in versions.columns if c not in ("version_id", key)]
    values = F.struct(*(F.col(c).cast("string").alias(c) for c in columns))
    new = versions.join(steps.select("version_id"), "version_id").select("version_id", key, values.alias("_new"))
    old = versions.withColumnRenamed("version_id", "_earlier").join(steps, "_earlier").select("version_id", key, values.alias("_old"))

    def change(kind: str, name: str | None = None) -> Column:
        before, after = (F.col(f"{side}.{name}") if name else F.lit(None) for side in ("_old", "_new"))
        return F.struct(
            F.lit(kind).alias("change"), F.lit(name).cast("string").alias("column_name"),
            before.cast("string").alias("old_value"), after.cast("string").alias("new_value"),
        )

    altered = F.array_compact(F.array(*(
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), change("altered", c)) for c in columns
    )))
    changes = (
        F.when(F.col("_old").isNull(), F.array(change("added")))
        .when(F.col("_new").isNull(), F.array(change("removed"))).otherwise(altered)
    )
    found = old.join(new, ["version_id", key], "full").select("version_id", key, F.explode(changes).alias("_change"))
    return found.join(steps, "version_id").select("version_id", "operation", key, "_change.*")


@dataclass
class VersionedStore:
    """Versioned tables and their statement log under one shared folder.

    One writer per table: the store remembers the versions it wrote, so a
    change costs one data write and one log append.
    """

    spark: SparkSession
    root: str

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "VersionedStore":
        """The store that any session with the same shared folder finds under ``name``."""
        return cls(spark, os.path.join(shared_root(spark), "galley", "stores", name))

    def __post_init__(self) -> None:
        self._last_version: dict[str, int] = {}
        self._current: dict[str, int | None] = {}
        self._made: set[tuple[str, int]] = set()

    @property
    def log_path(self) -> str:
        return os.path.join(self.root, "_statement_log")

    def data_path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def log(self) -> DataFrame:
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def _append_log(self, table: str, operation: str, version: int | None, rows: int | None,
                    started: dt.datetime, note: str | None = None, parts: list[int] | None = None) -> str:
        sid = uuid.uuid4().hex
        self._write_log([(sid, table, operation, started, dt.datetime.now(), version, rows, note, parts)])
        return sid

    def _write_log(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def _next_version(self, table: str) -> int:
        if table not in self._last_version:
            last = self.log().where(F.col("table_name") == table).agg(F.max("version_id")).first()[0]
            self._last_version[table] = 0 if last is None else int(last)
        return self._last_version[table] + 1

    def _write_version(self, table: str, df: DataFrame) -> tuple[int, int]:
        """Write ``df`` as the next version's folder; return (version, rows written)."""
        version = self._next_version(table)
        path = os.path.join(self.data_path(table), f"version_id={version}")
        observed = Observation(f"{table}_v{version}_{uuid.uuid4().hex[:6]}")
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        self._made.add((table, version))
        return version, int(observed.get["rows"])

    def versions(self, table: str, schema: T.StructType) -> DataFrame:
        full = T.StructType([T.StructField("version_id", T.LongType())] + list(schema.fields))
        return self.spark.read.schema(full).parquet(self.data_path(table))

    def commit(self, table: str, df: DataFrame, operation: str, rows_affected: int | Observation | None = None,
               note: str | None = None, started: dt.datetime | None = None, earlier: tuple[int, ...] = ()) -> int:
        """Write ``df`` as the next version of ``table`` and log it; return the version id.

        The rows of the ``earlier`` parts belong to the version as well.  Rows affected may be
        the measure ``rows`` of an observation of ``df``, counted while it is written.

        The version folder is written with overwrite, so a retried job leaves
        exactly one copy; the log row is appended only after the data write
        succeeded, so a failed change stays invisible.
        """
        started = started or dt.datetime.now()
        version, count = self._write_version(table, df)
        if isinstance(rows_affected, Observation):
            rows_affected = rows_affected.get["rows"]
        self._append_log(table, operation, version, rows_affected if rows_affected is not None else count,
                         started, note, [*earlier, version] if earlier else None)
        self._last_version[table] = version
        self._current[table] = version
        return version

    def append(self, table: str, df: DataFrame, operation: str = "INSERT", note: str | None = None) -> int:
        """Add rows to ``table`` as its next version; only they are written."""
        return self.commit(table, df, operation, note=note, earlier=tuple(self.parts(table)))

    def delete(self, table: str, schema: T.StructType, predicate: Column, note: str | None = None) -> int:
        """Write the rows for which ``predicate`` isn't true as the next version; return how many went.

        They are counted while the others are written.
        """
        gone = Observation(f"removed_{uuid.uuid4().hex}")
        counted = self.read(table, schema).observe(gone, F.count_if(predicate).alias("rows"))
        self.commit(table, delete_where(counted, predicate), "DELETE", gone, note)
        return gone.get["rows"]

    def update(self, table: str, schema: T.StructType, predicate: Column, assignments: dict[str, Column]) -> int:
        """Set columns on the rows for which ``predicate`` is true, as the next version; return their number."""
        hit = Observation(f"changed_{uuid.uuid4().hex}")
        counted = self.read(table, schema).observe(hit, F.count_if(predicate).alias("rows"))
        self.commit(table, update_where(counted, predicate, assignments), "UPDATE_WHERE", hit)
        return hit.get["rows"]

    def note(self, table: str) -> str | None:
        """What the statement that wrote the current version noted, if the table exists."""
        log = self.log()
        version = self._current[table] if table in self._current else current_version(log, table)
        written = (F.col("table_name") == table) & (F.col("version_id") == version) & (F.col("operation") != EXPIRE)
        found = None if version is None else log.where(written).select("note").first()
        return found[0] if found else None

    def parts(self, table: str, version: int | None = None) -> list[int]:
        """The partitions whose rows make up a version (default: the current one)."""
        log = self.log()
        if version is None:
            version = self._current[table] if table in self._current else current_version(log, table)
            if version is None:
                raise HistoryError(f"{table} does not exist")
        elif version in _expired(log, table):
            raise HistoryError(f"{table}: version {version} is no longer retained")
        written = (F.col("table_name") == table) & (F.col("version_id") == version) & (F.col("operation") != EXPIRE)
        found = _with_parts(log).where(written).select("parts").first()
        if found is None:
            raise HistoryError(f"{table} has no version {version}")
        return found[0]

    def commit_many(self, tables: dict[str, DataFrame], operation: str) -> dict[str, int]:
        """Write several tables' next versions, then log them all in one append.

        The writes are independent Spark jobs, submitted concurrently so that
        small tables do not leave the cluster idle while large ones run.
        """
        started = dt.datetime.now()
        for t in tables:
            self._next_version(t)
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
            futures = {t: pool.submit(self._write_version, t, df) for t, df in tables.items()}
            written = {t: f.result() for t, f in futures.items()}
        now = dt.datetime.now()
        self._write_log([
            (uuid.uuid4().hex, t, operation, started, now, v, n, None, None) for t, (v, n) in written.items()
        ])
        for t, (v, _) in written.items():
            self._last_version[t] = v
            self._current[t] = v
        return {t: v for t, (v, _) in written.items()}

    def mark(self, table: str, operation: str = "SELECT", note: str | None = None) -> tuple[str, dt.datetime]:
        """Log a statement that writes no version, such as a read; return its id and start time."""
        started = dt.datetime.now()
        return self._append_log(table, operation, None, None, started, note), started

    def read(self, table: str, schema: T.StructType, version: int | None = None) -> DataFrame:
        """The rows of a version (default: the current one)."""
        parts = self.parts(table, version)
        return self.versions(table, schema).where(F.col("version_id").isin(parts)).select(*schema.names)

    def read_at(self, table: str, schema: T.StructType, at: dt.datetime) -> DataFrame:
        return self.read(table, schema, version_at(self.log(), table, at))

    def read_before(self, table: str, schema: T.StructType, statement_id: str) -> DataFrame:
        return self.read(table, schema, version_before(self.log(), table, statement_id))

    def drop(self, table: str) -> str:
        if current_version(self.log(), table) is None:
            raise HistoryError(f"{table} does not exist")
        self._current[table] = None
        return self._append_log(table, "DROP", None, 0, dt.datetime.now())

    def undrop(self, table: str, schema: T.StructType) -> int:
        """Restore a dropped table with the rows it last held, as its next version."""
        log = self.log()
        if current_version(log, table) is not None:
            raise HistoryError(f"{table} is in use; cannot restore a dropped table onto it")
        last = _state_rows(log, table).where(F.col("version_id").isNotNull()).orderBy(
            F.col("committed_at").desc()).limit(1).collect()
        if not last:
            raise HistoryError(f"{table} was never committed")
        return self.commit(table, self.read(table, schema, int(last[0]["version_id"])), "UNDROP", rows_affected=0)

    def set_retention(self, table: str, retention_days: int) -> None:
        """Keep a retention period with the table; a negative one is an error and changes nothing."""
        if retention_days < 0:
            raise ValueError(f"retention of {retention_days} days")
        self._append_log(table, SET_RETENTION, None, None, dt.datetime.now(), str(int(retention_days)))

    def retention(self, table: str) -> int:
        """The retention period kept with the table, in days."""
        kept = self.log().where((F.col("table_name") == table) & (F.col("operation") == SET_RETENTION))
        last = kept.orderBy(F.col("committed_at").desc()).select("note").first()
        return int(last[0]) if last else DEFAULT_RETENTION_DAYS

    def expire(self, table: str, schema: T.StructType, retention_days: int | None, now: dt.datetime) -> DataFrame:
        """End the versions outside the retention period; return the retained ones.

        Without ``retention_days`` the period kept with the table applies.
        Rows that no retained version consists of are deleted by writing an empty
        version over them, which works on any storage.
        """
        days = self.retention(table) if retention_days is None else retention_days
        log = self.log()
        kept = retained_versions(log, self.versions(table, schema), table, days, now)
        kept_ids = {r[0] for r in kept.select("version_id").collect()}
        all_ids = {
            r[0] for r in log.where((F.col("table_name") == table) & F.col("version_id").isNotNull()
                                    & (F.col("operation") != EXPIRE)).select("version_id").collect()
        }
        expired = sorted(all_ids - kept_ids - _expired(log, table))
        if expired:
            now_ = dt.datetime.now()
            self._write_log([
                (uuid.uuid4().hex, table, EXPIRE, now_, now_, v, None, f"retention_days={days}", None) for v in expired
            ])
        in_use = {part for version in kept_ids for part in self.parts(table, version)} if expired else set()
        for version in expired:
            if (table, version) in self._made and version not in in_use:
                self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(
                    os.path.join(self.data_path(table), f"version_id={version}")
                )
        return retained_versions(log, self.versions(table, schema), table, days, now)

    def import_history(self, table: str, versions: DataFrame, log: DataFrame) -> None:
        """Copy an existing history (versions with a ``version_id`` column plus its log) into this store."""
        self._last_version.pop(table, None)
        self._current.pop(table, None)
        versions.write.mode("overwrite").partitionBy("version_id").parquet(self.data_path(table))
        own = log.where(F.col("table_name") == table)
        self._made |= {(table, r[0]) for r in own.where("version_id IS NOT NULL").select("version_id").collect()}
        own.select(
            *LOG_SCHEMAS["statement_log"].names, F.lit(None).cast("string").alias("note"),
            F.lit(None).cast("array<long>").alias("parts"),
        ).write.mode("append").parquet(self.log_path)
