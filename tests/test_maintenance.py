"""Maintenance jobs on clones: what they change, what they leave, and that a second run changes nothing."""

from __future__ import annotations

import csv
import datetime as dt
from collections import Counter

import pytest

from galley.catalog import LOG_SCHEMAS, RAW_SCHEMAS, RAW_TABLES, read_table
from galley.operators.history import HistoryError, VersionedStore
from galley.plans import checks, customers, maintenance, marts
from galley.warehouse import new_run_root

STAGED = "file_name string, file_modified_at timestamp_ntz, line_no int, line string"


def _bag(df) -> Counter:
    return Counter(str(r) for r in df.collect())


def test_difference_counts_whole_rows_with_repeats(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "x ")], "id int, name string")
    after = spark.createDataFrame([(1, "a"), (2, None), (3, "x"), (4, "y")], "id int, name string")
    assert [tuple(r) for r in maintenance.difference("t", before, after).collect()] == [("t", 5, 4, 3, 2)]
    assert maintenance.difference("t", before.limit(0), after.limit(0)).first()[1:] == (0, 0, 0, 0)


def test_rehearsal_matches_plain_comparison_of_the_views(spark, sf0001):
    found = {r.object_name: tuple(r)[1:] for r in maintenance.rehearse_maintenance(spark, sf0001).collect()}
    assert set(found) == {*RAW_TABLES, "harmonized_orders", "loyalty_metrics"}
    assert all(after == before - lost + gained for before, after, lost, gained in found.values())

    old = {t: read_table(spark, sf0001, t) for t in maintenance.VIEW_TABLES}
    newest = old["order_header"].selectExpr("max(order_ts)").first()[0]
    cutoff = newest - dt.timedelta(days=180)
    kept = old["order_header"].where(f"order_ts is null or order_ts >= timestamp_ntz'{cutoff}'")
    for name, build in (("harmonized_orders", marts.build_harmonized_orders), ("loyalty_metrics", marts.build_loyalty_metrics)):
        tables = old if name == "harmonized_orders" else {t: old[t] for t in ("customer_loyalty", "order_header")}
        before, after = _bag(build(**tables)), _bag(build(**{**tables, "order_header": kept}))
        want = before.total(), after.total(), (before - after).total(), (after - before).total()
        assert found[name] == want, name
    priced = old["menu"].where("sale_price_usd is not null and menu_item_name is distinct from 'Mango Sticky Rice'").count()
    assert found["menu"][2:] == (priced, priced)


def test_undo_takes_back_only_what_the_statement_left(spark):
    # Version 2 is the mistake: it altered 1 to 3, removed 4 and 5, and added 6 and 7.
    rows = {
        1: [(1, "a", None), (2, "a", 1), (3, "a", 1), (4, "a", 1), (5, "a", 1), (8, "a", 1)],
        2: [(1, "b", None), (2, "b", 2), (3, "b", 1), (6, "b", None), (7, "b", 1), (8, "a", 1)],
        3: [(1, "b", 9), (2, "c", 2), (5, "z", 1), (6, "b", None), (7, "b", 2), (8, "a", None), (9, "n", 1)],
    }
    versions = spark.createDataFrame([(v, *r) for v, kept in rows.items() for r in kept], "version_id long, id int, name string, n int")

    def undone(after: int, current: int) -> set[tuple]:
        return {tuple(r)[:3] for r in maintenance.without_statement(versions, "id", after - 1, after, current).collect() if r.id is not None}

    assert undone(2, 3) == {(1, "a", 9), (2, "c", 1), (4, "a", 1), (5, "z", 1), (7, "b", 2), (8, "a", None), (9, "n", 1)}
    assert undone(2, 2) == set(rows[1]) and undone(3, 3) == set(rows[2])


def test_undo_needs_a_statement_with_a_version_before_it(spark, sf0001):
    first = read_table(spark, sf0001, "statement_log").where("version_id = 1").first().statement_id
    for statement in (first, "unknown"):
        with pytest.raises(HistoryError):
            maintenance.undo_statement(spark, sf0001, statement)


def test_members_are_erased_from_tables_versions_and_staged_lines(spark):
    at = dt.datetime(2023, 5, 1)
    lines = {  # made up for the test: quoted ids, commas in quotes, short lines and ids in other fields
        "raw_customer/customer_loyalty/a.csv": ["7,Ann,Lee", '"7",Bo', "8,7,7", "7", None, ' +7 ,"x,y"', "77,Al"],
        "raw_pos/order_header/b.csv": ['1,2,"3,0",7,rest,"a ""7"", b"', "1,2,3,8,7", "1,2,3", '1,2,3,"7"', "7,7,7,,7", "1,2,,7,"],
        "raw_pos/subset_order_header/c.csv": ["1,2,3,7,x"],
        "raw_pos/menu/d.csv": ["7,7,7,7,7"],
    }
    staged = [(f, at, i, text) for f, texts in lines.items() for i, text in enumerate(texts)]
    wide = lambda table, rows: spark.createDataFrame(
        [r + (None,) * (len(RAW_SCHEMAS[table]) - len(r)) for r in rows], RAW_SCHEMAS[table])
    store = VersionedStore(spark, new_run_root(spark, "erase"))
    store.commit_many({
        "customer_loyalty": wide("customer_loyalty", [(7, "Ann"), (7, "Ann"), (8, "Bo")]),
        "order_header": wide("order_header", [(1, 2, 3.0, 7), (1, 2, 3.0, 7), (2, 7, 3.0, 8), (3, 2, 3.0, None)]),
        "stage_lines": spark.createDataFrame(staged, STAGED),
    }, "CREATE_CLONE")
    ids = [7, 7, 404]
    assert {tuple(r) for r in maintenance.erase(store, ids).collect()} == {
        ("customer_loyalty", 3, 2, 0), ("order_header", 4, 0, 2), ("stage_lines", 15, 4, 4)}

    assert [r.customer_id for r in store.read("customer_loyalty", RAW_SCHEMAS["customer_loyalty"]).collect()] == [8]
    assert sorted((r.order_id, r.customer_id) for r in store.read("order_header", RAW_SCHEMAS["order_header"]).fillna(0).collect()) == [
        (1, 0), (1, 0), (2, 8), (3, 0)]
    left = {(r.file_name, r.line_no): r.line for r in store.read("stage_lines", LOG_SCHEMAS["stage_lines"]).collect()}
    assert [left.get(("raw_customer/customer_loyalty/a.csv", i), "gone") for i in range(7)] == ["gone", "gone", "8,7,7", "gone", None, "gone", "77,Al"]
    for name, texts in lines.items():
        if "order_header" in name:
            for i, text in enumerate(texts):
                want = next(csv.reader([text]))
                if len(want) > 3 and want[3] == "7":
                    want[3] = ""
                assert next(csv.reader([left[name, i]])) == want
    with pytest.raises(HistoryError):
        store.read("customer_loyalty", RAW_SCHEMAS["customer_loyalty"], 1)
    assert store.versions("customer_loyalty", RAW_SCHEMAS["customer_loyalty"]).where("customer_id = 7").isEmpty()
    assert all(r[2:] == (0, 0) for r in maintenance.erase(store, ids).collect())


def test_clearing_twice_removes_nothing_more_and_keeps_conflicts(spark):
    rows = {t: spark.createDataFrame([], s) for t, s in RAW_SCHEMAS.items()}
    franchise = [(1, "A", None, "x", "y", None, None)] * 3 + [(1, "a", None, "x", "y", None, None), (2, "B", None, "x", "y", None, None)]
    rows["franchise"] = spark.createDataFrame(franchise, RAW_SCHEMAS["franchise"])
    store = VersionedStore(spark, new_run_root(spark, "clear"))
    store.commit_many(rows, "CREATE_CLONE")
    for before, gone in ((5, 2), (3, 0)):
        conflicts = new_run_root(spark, "conflicts")
        found = {r.table_name: tuple(r)[1:] for r in maintenance.clear_repeats(store, conflicts).collect()}
        assert found == {t: (0, 0, 0, 0) for t in RAW_TABLES} | {"franchise": (before, gone, 3, 1)}
        kept = spark.read.parquet(conflicts).collect()
        assert len(kept) == 2 and {(r.table_name, r.key) for r in kept} == {("franchise", 1)}


def test_profile_writes_numbers_in_plain_digits(spark):
    values = [1.25e9, -2.5e-7, 0.0, -0.0, None]
    found = checks.column_profiles({"t": spark.createDataFrame([(v,) for v in values], "n double")}).first()
    assert tuple(found) == ("t", "n", 5, 1, 3, "-0.00000025", "1250000000")
    empty = checks.column_profiles({"t": spark.createDataFrame([], "n double, s string")}).collect()
    assert {tuple(r) for r in empty} == {("t", c, 0, 0, 0, None, None) for c in "ns"}


def test_profile_looks_for_repeats_among_plain_values(spark, capsys):
    rows = spark.createDataFrame([(1, 7, "1", 0.5), (1, 8, "01", 0.5), (2, None, None, None)], "a long, b long, c string, d double")
    profile = checks.column_profiles({"t": rows, "u": rows.select("c", "b")})
    profile.explain()
    # One for each type: as texts, numbers would take several times their memory in each task.
    keys = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(_column" in line and "_value" in line]
    assert len(keys) == 3
    found = {(r.table_name, r.column_name): r.distinct_count for r in profile.collect()}
    assert found == {("t", "a"): 2, ("t", "b"): 2, ("t", "c"): 2, ("t", "d"): 1, ("u", "b"): 2, ("u", "c"): 2}


def test_scores_of_few_and_equal_members(spark):
    schema = "customer_id long, last_order_date date, orders long, total_sales decimal(38,4)"
    rows = [(i, None if i < 3 else dt.date(2023, 1, i), 1, i % 2) for i in range(1, 11)]
    made = spark.createDataFrame(rows[:0], schema).union(
        spark.createDataFrame(rows, "a long, b date, c long, d long").selectExpr("a", "b", "c", "cast(d as decimal(38,4))"))
    found = {r.customer_id: (r.recency_score, r.frequency_score, r.value_score) for r in customers.member_scores(made).collect()}
    assert [found[i][0] for i in range(1, 11)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert {f[1] for f in found.values()} == {1} and [found[i][2] for i in (1, 2)] == [3, 1]


def test_difference_tells_nulls_apart_and_shuffles_no_texts(spark, capsys):
    schema = "id int, a string, b string, visited array<int>"
    before = spark.createDataFrame([(1, None, "x", [1]), (1, "x", "", [None, 1])], schema)
    after = spark.createDataFrame([(1, "x", None, [1]), (1, "x", "", [1])], schema)
    found = maintenance.difference("t", before, after)
    assert found.first()[1:] == (2, 2, 2, 2)
    found.explain()
    keys = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    assert keys and not any("visited" in line for line in keys)


def test_shared_ids_are_stored_before_their_rows_are_sought(spark):
    rows = {t: spark.createDataFrame([], s) for t, s in RAW_SCHEMAS.items()}
    rows["franchise"] = spark.createDataFrame([(i, n, *[None] * 5) for i, n in ((None, "A"), (None, "B"), (1, "A"), (1, "A"), (2, "A"), (2, "a"))], RAW_SCHEMAS["franchise"])
    store, conflicts = VersionedStore(spark, new_run_root(spark, "clear")), new_run_root(spark, "conflicts")
    store.commit_many(rows, "CREATE_CLONE")
    assert [tuple(r) for r in maintenance.clear_repeats(store, conflicts).where("rows_before > 0").collect()] == [("franchise", 6, 1, 5, 2)]
    assert {tuple(r) for r in spark.read.parquet(f"{conflicts}_ids").collect()} == {("franchise", None), ("franchise", 2)}
    assert spark.read.parquet(conflicts).count() == 4
