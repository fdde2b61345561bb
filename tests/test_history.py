"""Point-in-time reads, drops, restores and retention of versioned tables."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile
import time

import pytest
from pyspark.sql import functions as F

import galley
from galley.catalog import LOG_SCHEMAS
from galley.operators import history as H
from galley.plans import versions
from galley.plans.materialized import MaterializedResult
from tests.conftest import data_dir

LOG = LOG_SCHEMAS["statement_log"]


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG)


def t(h, m=0, s=0):
    return dt.datetime(2023, 11, 2, h, m, s)


def test_version_lookup_rules(spark):
    log = _log(spark, [
        ("s1", "truck", "CREATE_CLONE", t(9), t(10), 1, 3),
        ("s2", "truck", "SELECT", t(11), t(11, 0, 5), None, 3),
        ("s3", "truck", "UPDATE", t(12), t(13), 2, 3),
        ("s4", "truck", "DROP", t(14), t(15), None, 0),
        ("s5", "truck", "UNDROP", t(16), t(17), 3, 0),
    ])
    assert H.version_at(log, "truck", t(10)) == 1  # a commit exactly at the time counts
    assert H.version_at(log, "truck", t(12, 59)) == 1
    assert H.version_at(log, "truck", t(13)) == 2
    assert H.version_at(log, "truck", t(18)) == 3
    assert H.version_before(log, "truck", "s2") == 1  # the statement may be a read
    assert H.version_before(log, "truck", "s4") == 2
    with pytest.raises(H.HistoryError):
        H.version_at(log, "truck", t(9))
    with pytest.raises(H.HistoryError):
        H.version_at(log, "truck", t(16))  # dropped until restored
    with pytest.raises(H.HistoryError):
        H.version_before(log, "truck", "nope")
    with pytest.raises(H.HistoryError):
        H.version_before(log, "truck", "s1")


def test_store_changes_drop_restore_and_retention(spark):
    store = H.VersionedStore(spark, tempfile.mkdtemp(prefix="hist-"))
    schema = "id bigint, year bigint"
    base = spark.createDataFrame([(1, 2009), (2, 2015)], schema)
    store.commit("t", base, "CREATE_CLONE")
    sid, marked = store.mark("t")
    store.commit("t", base.select("id", (F.col("year") * 0 + 1026).alias("year")), "UPDATE")
    current = {r[0]: r[1] for r in store.read("t", base.schema).collect()}
    before = {r[0]: r[1] for r in store.read_before("t", base.schema, sid).collect()}
    assert current == {1: 1026, 2: 1026} and before == {1: 2009, 2: 2015}
    with pytest.raises(H.HistoryError):
        store.undrop("t", base.schema)  # the name is in use
    store.drop("t")
    with pytest.raises(H.HistoryError):
        store.read("t", base.schema)
    store.undrop("t", base.schema)
    assert {r[0]: r[1] for r in store.read("t", base.schema).collect()} == {1: 1026, 2: 1026}
    kept = store.expire("t", base.schema, 0, dt.datetime.now() + dt.timedelta(days=1))
    assert [r["version_id"] for r in kept.collect()] == [3]
    with pytest.raises(H.HistoryError):
        store.read("t", base.schema, 1)
    # A new handle on the same folder knows only the log: expiry markers are not versions.
    reopened = H.VersionedStore(spark, store.root)
    assert {r[0]: r[1] for r in reopened.read("t", base.schema).collect()} == {1: 1026, 2: 1026}
    assert H.current_version(reopened.log(), "t") == 3
    with pytest.raises(H.HistoryError):
        reopened.read_before("t", base.schema, sid)


def test_recorded_results_of_the_truck_history(spark):
    folder = data_dir("sf0.001")
    at_saved_time = {r["truck_id"]: r["year"] for r in versions.read_at_timestamp(spark, folder).collect()}
    before_statement = {r["truck_id"]: r["year"] for r in versions.read_before_statement(spark, folder).collect()}
    assert at_saved_time[1] == 2009
    assert before_statement[2] == 2015
    dev = {r["truck_id"]: r["year"] for r in versions.update_all_years(spark, folder, dt.date(2026, 4, 1)).collect()}
    assert dev[1] == 1026


def test_clone_is_independent_of_its_source(spark):
    store = H.VersionedStore(spark, tempfile.mkdtemp(prefix="hist-"))
    folder = data_dir("sf0.001")
    clone = versions.clone_table(spark, folder, store)
    n = clone.count()
    store.commit("truck_clone", clone.where(F.col("truck_id") > 1), "DELETE")
    assert store.read("truck_clone", clone.schema).count() == n - 1
    assert versions.clone_table(spark, folder).count() == n


def test_a_refresh_works_out_only_what_new_rows_add(spark):
    store = H.VersionedStore(spark, tempfile.mkdtemp(prefix="mv-"))
    frame = lambda *rows: spark.createDataFrame(list(rows), "id long, owner long")
    people = lambda *rows: spark.createDataFrame(list(rows), "owner long, name string")
    seen = []

    def joined(truck, franchise):
        seen.append(truck.count() * franchise.count())
        return truck.join(franchise, "owner").select("id", "name")

    result = MaterializedResult(store, "joined", {"truck": frame((1, 1)).schema, "franchise": people((1, "a")).schema}, joined)
    rows = lambda: sorted(map(tuple, result.read().collect()))
    store.commit_many({"truck": frame((1, 1), (2, 1), (3, 2)), "franchise": people((1, "a"), (1, "b"))}, "CREATE_CLONE")
    first = result.refresh()
    assert rows() == [(1, "a"), (1, "b"), (2, "a"), (2, "b")]
    assert result.refresh() == first  # nothing changed, nothing written

    store.append("truck", frame((4, 1)))
    assert len(rows()) == 4  # stored rows stay until refreshed
    seen.clear()
    assert result.refresh() == first + 1 and seen == [1 * 2]  # one new truck meets its owners, nothing else
    assert rows()[4:] == [(4, "a"), (4, "b")]

    store.append("truck", frame((5, 2)))
    store.append("franchise", people((2, "c")))
    result.refresh()
    assert rows() == sorted(map(tuple, joined(store.read("truck", frame((1, 1)).schema), store.read("franchise", people((1, "a")).schema)).collect()))
    store.commit("truck", frame((9, 2)), "DELETE")
    result.refresh()
    assert rows() == [(9, "c")]


def test_a_second_purge_removes_nothing_and_lines_stay(spark):
    from galley.catalog import RAW_SCHEMAS

    store = H.VersionedStore(spark, tempfile.mkdtemp(prefix="purge-"))
    copies = versions.clone_schema(spark, data_dir("sf0.001"), store)
    lines_before = copies["order_detail"].count()
    first = versions.purge_before(store, "order_header", 180)
    assert first > 0
    assert versions.purge_before(store, "order_header", 180) == 0
    kept = store.read("order_header", RAW_SCHEMAS["order_header"])
    newest = kept.agg(F.max("order_ts")).first()[0]
    cutoff = newest - dt.timedelta(days=180)
    assert kept.where(F.col("order_ts") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")).count() == 0
    assert store.read("order_detail", RAW_SCHEMAS["order_detail"]).count() == lines_before


def test_version_lookups_ignore_the_session_time_zone(spark):
    log = _log(spark, [
        ("s1", "truck", "CREATE_CLONE", t(9), t(10), 1, 3),
        ("s2", "truck", "UPDATE", t(12), t(13), 2, 3),
    ])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert H.version_at(log, "truck", t(10)) == 1
        assert H.version_at(log, "truck", t(13)) == 2
        assert H.version_at(log, "truck", t(12, 59, 59)) == 1
        assert H.version_before(log, "truck", "s2") == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_retention_stays_with_the_table_and_expiry_deletes_rows(spark):
    store = H.VersionedStore(spark, tempfile.mkdtemp(prefix="hist-"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    for _ in range(3):
        store.commit("t", rows, "UPDATE")
    assert store.retention("t") == H.DEFAULT_RETENTION_DAYS
    store.set_retention("t", 1)
    with pytest.raises(ValueError):
        store.set_retention("t", -1)
    later = H.VersionedStore(spark, store.root)
    assert later.retention("t") == 1
    assert store.expire("t", rows.schema, None, dt.datetime.now()).count() == 3
    kept = store.expire("t", rows.schema, None, dt.datetime.now() + dt.timedelta(days=2)).collect()
    assert [(r["version_id"], r["row_count"]) for r in kept] == [(3, 2)]
    stored = store.versions("t", rows.schema).groupBy("version_id").count().collect()
    assert {tuple(r) for r in stored} == {(3, 2)}
    assert store.read("t", rows.schema).count() == 2


def test_versions_stay_readable_until_their_period_ends(spark):
    log = _log(spark, [
        ("s1", "truck", "CREATE_CLONE", t(9), t(10), 1, 3), ("s2", "truck", "SELECT", t(11), t(11), None, 3),
        ("s3", "truck", "UPDATE", t(12), t(13), 2, 3), ("s4", "menu", "UPDATE", t(12), t(14), 3, 3),
    ])
    assert sorted(map(tuple, H.version_lifetimes(log, "truck", 2).collect())) == [
        (1, t(10), t(13), t(13) + dt.timedelta(days=2)), (2, t(13), None, None),
    ]


def test_row_changes_between_versions(spark):
    log = _log(spark, [
        (f"s{v}", "truck", operation, t(9), t(9 + v), v, 0)
        for v, operation in ((1, "CREATE_CLONE"), (2, "UPDATE"), (4, "DELETE"), (5, "INSERT"))
    ])
    rows = spark.createDataFrame(
        [(1, 1, 2009, None), (1, 2, 2010, "x"), (1, 3, 1, "y"), (2, 1, 2009, None), (2, 2, None, "X"), (2, 4, 5, None), (5, 1, 3, None)],
        "version_id bigint, truck_id bigint, year bigint, make string",
    )
    assert {tuple(r) for r in H.row_changes(rows, log, "truck", "truck_id").collect()} == {
        (2, "UPDATE", 2, "altered", "year", "2010", None), (2, "UPDATE", 2, "altered", "make", "x", "X"),
        (2, "UPDATE", 3, "removed", None, None, None), (2, "UPDATE", 4, "added", None, None, None),
        (4, "DELETE", 1, "removed", None, None, None), (4, "DELETE", 2, "removed", None, None, None),
        (4, "DELETE", 4, "removed", None, None, None), (5, "INSERT", 1, "added", None, None, None),
    }


def test_an_append_writes_only_its_rows(spark):
    store = H.VersionedStore(spark, tempfile.mkdtemp(prefix="hist-"))
    row = lambda i: spark.createDataFrame([(i, None)], "id bigint, name string")
    schema = row(1).schema
    ids = lambda version=None: sorted(r.id for r in store.read("t", schema, version).collect())
    store.commit("t", row(1), "CREATE_CLONE")
    store.append("t", row(2))
    store.append("t", row(2))
    assert [ids(v) for v in (1, 2, 3)] == [[1], [1, 2], [1, 2, 2]] and ids() == [1, 2, 2]
    assert {tuple(r) for r in store.versions("t", schema).groupBy("version_id").count().collect()} == {(1, 1), (2, 1), (3, 1)}
    assert H.VersionedStore(spark, store.root).read("t", schema).count() == 3
    # The latest version consists of the expired ones' rows, which stay.
    kept = store.expire("t", schema, 0, dt.datetime.now() + dt.timedelta(days=1))
    assert [(r["version_id"], r["row_count"]) for r in kept.collect()] == [(3, 3)] and ids() == [1, 2, 2]
    store.drop("t")
    store.undrop("t", schema)
    store.commit("t", store.read("t", schema).where("id = 2"), "DELETE")
    assert ids() == [2, 2] and ids(4) == [1, 2, 2]


def test_a_kept_retention_period_governs_later_expiry(spark, tmp_path):
    truck = spark.read.parquet(f"{data_dir('sf0.001')}/truck_versions.parquet")
    truck.write.parquet(str(tmp_path / "truck_versions.parquet"))
    spark.read.parquet(f"{data_dir('sf0.001')}/statement_log.parquet").write.parquet(str(tmp_path / "statement_log.parquet"))
    folder, last = str(tmp_path), truck.agg(F.max("version_id")).first()[0]
    now = spark.read.parquet(f"{folder}/statement_log.parquet").agg(F.max("committed_at")).first()[0] + dt.timedelta(minutes=1)
    assert versions.expire_versions(spark, folder, now=now).count() > 1
    versions.set_retention(spark, folder, 0)
    with pytest.raises(ValueError):
        versions.set_retention(spark, folder, -1)
    # Another session shares only the folder: the job opens the store anew.
    assert [r["version_id"] for r in versions.expire_versions(spark.newSession(), folder, now=now).collect()] == [last]
    assert versions.expire_versions(spark, folder, 90, now).count() > 1


_SCRATCH_JOB = """
import sys
from pyspark.sql import SparkSession
from galley.plans.versions import clone_scratch_table
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate()
clone_scratch_table(spark, sys.argv[1])
assert clone_scratch_table(spark, sys.argv[1], "temporary").count() == spark.table("truck_temporary").count() > 0
if sys.argv[3] == "stop":
    spark.stop()
"""


@pytest.mark.parametrize("end", ["stop", "exit"])
def test_temporary_copies_leave_no_file_behind(tmp_path, end):
    library = os.path.dirname(os.path.dirname(galley.__file__))
    subprocess.run(
        [sys.executable, "-c", _SCRATCH_JOB, data_dir("sf0.001"), f"file://{tmp_path}", end], check=True, timeout=300,
        env={**os.environ, "PYTHONPATH": library},
    )
    until = time.time() + 30  # the Java process may end a little later
    while (left := [p.name.split("-")[0] for p in (tmp_path / "galley").iterdir()]) != ["transient"] and time.time() < until:
        time.sleep(0.2)
    assert left == ["transient"]


def test_stored_sizes_are_those_of_the_files(spark, tmp_path):
    store = H.VersionedStore(spark, str(tmp_path))
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long").coalesce(1)
    store.commit("t", rows(1, 2, 3), "CREATE_CLONE")
    store.commit("t", rows(1), "DELETE")
    store.append("t", rows(4, 5))
    store.commit("u", rows(7), "CREATE_CLONE")
    size = {v: [p.stat().st_size for p in (tmp_path / v).glob("*.parquet")] for v in ("t/version_id=1", "t/version_id=2", "t/version_id=3", "u/version_id=1")}
    assert {tuple(r) for r in versions.stored_sizes(store, ("t", "u")).collect()} == {
        ("t", 3, 2, sum(size["t/version_id=2"] + size["t/version_id=3"]), sum(size["t/version_id=1"])),
        ("u", 1, 1, sum(size["u/version_id=1"]), 0),
    }
