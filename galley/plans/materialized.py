"""Stored query results that a refresh brings level with their source tables.

A materialized result is a versioned table next to its source tables in one
``VersionedStore``.  It remembers which parts of the sources its rows come from, so a
refresh after appends works out only what the new rows add.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.catalog import RAW_SCHEMAS, read_table
from galley.operators.history import VersionedStore
from galley.plans import marts
from galley.warehouse import new_run_root


@dataclass
class MaterializedResult:
    """The stored rows of a query over tables of ``store``.

    ``definition`` takes one DataFrame for each table in ``sources`` (names with their
    schemas), by name.  It must select, filter, union or inner-join them, so that
    new rows only ever add to the result.
    """

    store: VersionedStore
    name: str
    sources: dict[str, T.StructType]
    definition: Callable[..., DataFrame]

    def _rows(self, parts: dict[str, list[int]]) -> DataFrame:
        return self.definition(**{
            t: self.store.versions(t, schema).where(F.col("version_id").isin(parts[t])).select(*schema.names)
            for t, schema in self.sources.items()
        })

    def refresh(self) -> int:
        """Bring the stored rows level with the sources; return the version that holds them.

        If rows were only appended to the sources, the result gets what these
        rows add: each table's new rows meet the others' old and new ones once.
        After any other change the query runs anew.  Without a change nothing is
        written.
        """
        now = {t: self.store.parts(t) for t in self.sources}
        done = self.store.note(self.name)
        before = json.loads(done) if done else None
        if before == now:
            return max(self.store.parts(self.name))
        if before is None or any(not set(before[t]) <= set(now[t]) for t in now):
            return self.store.commit(self.name, self._rows(now), "REFRESH", note=json.dumps(now))
        added, known = [], dict(before)
        for table in now:
            if new := [part for part in now[table] if part not in before[table]]:
                added.append(self._rows({**known, table: new}))
                known[table] = now[table]
        return self.store.append(self.name, reduce(DataFrame.unionAll, added), "REFRESH", json.dumps(now))

    def read(self) -> DataFrame:
        """The rows as of the last refresh."""
        none = {t: [] for t in self.sources}
        return self.store.read(self.name, self._rows(none).schema)


def trucks_of_make(truck: DataFrame, make: str) -> DataFrame:
    """Every truck row of one make, compared exactly."""
    return truck.where(F.col("make") == F.lit(make))


def _stored(spark: SparkSession, source: str, name: str, definition: Callable[..., DataFrame], *tables: str) -> MaterializedResult:
    """The result of ``definition`` over copies of the given tables, refreshed once."""
    store = VersionedStore(spark, new_run_root(spark, "materialized"))
    store.commit_many({t: read_table(spark, source, t) for t in tables}, "CREATE_CLONE")
    result = MaterializedResult(store, name, {t: RAW_SCHEMAS[t] for t in tables}, definition)
    result.refresh()
    return result


def materialized_filter(spark: SparkSession, source: str, make: str = "Nissan") -> DataFrame:
    """Store the trucks of one make as a refreshable result; return the stored row count."""
    result = _stored(spark, source, "trucks_of_make", lambda truck: trucks_of_make(truck, make), "truck")
    return result.read().agg(F.count(F.lit(1)).alias("truck_count"))


def materialized_join(spark: SparkSession, source: str) -> DataFrame:
    """Store the truck-franchisee join as a refreshable result; return the stored rows."""
    return _stored(spark, source, "truck_franchise", marts.build_truck_franchise_view, "truck", "franchise").read()


# ---------------------------------------------------------------- SQL stating each result (DuckDB dialect)

MATERIALIZED_FILTER_SQL = "SELECT count(*) AS truck_count FROM truck WHERE make = 'Nissan'"
