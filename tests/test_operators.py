"""Edge cases of the operators and functions, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from galley.functions import variant as V
from galley.functions.scalar import add_days, money, round_half_away, winsorize
from galley.operators.aggregates import exact_median
from galley.operators.mutations import delete_where, update_where
from galley.plans import menu as M


def test_exact_median_odd_even_duplicates_and_null_groups(spark):
    rows = [
        ("odd", D("1.0000")), ("odd", D("3.0000")), ("odd", D("2.0000")),
        ("even", D("1.0000")), ("even", D("2.0001")),
        ("dup", D("5.0000")), ("dup", D("5.0000")), ("dup", D("7.0000")), ("dup", None),
        ("none", None),
        (None, D("4.0000")), (None, D("6.0000")),
    ]
    df = spark.createDataFrame(rows, "k string, v decimal(38,4)")
    got = {r["k"]: r["m"] for r in exact_median(df, "k", "v", "m", scale=5).collect()}
    assert got == {
        "odd": D("2.00000"),
        "even": D("1.50005"),  # the midpoint needs a fifth decimal
        "dup": D("5.00000"),
        "none": None,
        None: D("5.00000"),
    }


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("2.5"),), (D("-2.5"),), (D("2.4"),)], "x decimal(10,1)")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 0)).collect()]
    assert got == [D("3"), D("-3"), D("2")]


def test_add_days_keeps_time_across_leap_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 28, 13, 45, 1, 5),)], "ts timestamp_ntz")
    got = df.select(add_days(F.col("ts"), 1).alias("a"), add_days(F.col("ts"), -180).alias("b")).first()
    assert got["a"] == dt.datetime(2024, 2, 29, 13, 45, 1, 5)
    assert got["b"] == dt.datetime(2023, 9, 1, 13, 45, 1, 5)


def test_winsorize_nulls_and_inverted_bounds(spark):
    df = spark.createDataFrame([(D("12"),), (D("3"),), (D("5"),), (None,)], "p decimal(38,4)")
    normal = [r[0] for r in df.select(winsorize(F.col("p"), money("11"), money("4"))).collect()]
    assert normal == [D("11.0000"), D("4.0000"), D("5.0000"), None]
    inverted = [r[0] for r in df.select(winsorize(F.col("p"), money("4"), money("11"))).collect()]
    assert inverted == [D("4.0000"), D("11.0000"), D("4.0000"), None]
    no_upper = [r[0] for r in df.select(winsorize(F.col("p"), money(None), money("4"))).collect()]
    assert no_upper == [D("12.0000"), D("4.0000"), D("5.0000"), None]


def test_winsorize_stays_in_the_jvm(spark):
    df = spark.createDataFrame([(D("12"),)], "p decimal(38,4)")
    plan = _plan_text(df.select(winsorize(F.col("p"), money("11"), money("4"))))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_variant_type_names(spark):
    # JSON texts made up for the test.
    texts = ['{"a":1}', "[1]", '"s"', "true", "7", "1.50", "1e5", "null", None, "12345678901234567890"]
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    got = [r[0] for r in df.select(V.type_name(V.parse_document(F.col("j")))).collect()]
    assert got == ["OBJECT", "ARRAY", "STRING", "BOOLEAN", "INTEGER", "DECIMAL", "DOUBLE", "NULL_VALUE", None, "INTEGER"]
    costs = spark.createDataFrame([(D("2.0000"),), (D("0.0500"),)], "c decimal(38,4)")
    assert {r[0] for r in costs.select(V.type_name(V.wrap_decimal(F.col("c")))).collect()} == {"DECIMAL"}


def test_only_whole_json_texts_are_documents(spark):
    # JSON texts made up for the test; all but the first are broken.
    df = spark.createDataFrame([(t,) for t in ['{"a":1}', '{"a":1} xyz', "1,2", "", "[1"]], "j string")
    assert [r[0] for r in df.select(V.try_parse_document(F.col("j")).isNotNull()).collect()] == [True] + [False] * 4
    with pytest.raises(Exception, match="not valid JSON"):
        df.select(V.parse_document(F.col("j")).cast("string")).collect()
    kinds = spark.createDataFrame([("1000000000000000000.0",), ("9" * 42,), ('"7"',)], "j string")
    assert [r[0] for r in kinds.select(V.json_type_name(F.col("j"))).collect()] == ["DECIMAL", "INTEGER", "STRING"]


def test_variant_key_path_and_element(spark):
    # Health documents made up for the test.
    docs = [
        '{"menu_item_id":7,"menu_item_health_metrics":[{"ingredients":["a","b","a"]}]}',
        '{"Menu_Item_Id":8,"menu_item_health_metrics":[]}',
        '{"menu_item_id":"9","menu_item_health_metrics":[{"ingredients":[]}]}',
        '{"menu_item_id":1.5,"menu_item_health_metrics":{"ingredients":["x"]}}',
        '{"menu_item_id":true}',
        "null",
        None,
        "[1,2]",
    ]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, d string")
    v = V.try_parse_document(F.col("d"))
    rows = df.select(
        V.get_integer(v, "$.menu_item_id").alias("k"),
        V.get_string_array(v, V.HEALTH_INGREDIENTS_PATH).alias("p"),
        V.get_string(v, V.HEALTH_INGREDIENTS_PATH + "[0]").alias("e"),
    ).collect()
    assert [r["k"] for r in rows] == [7, None, 9, None, None, None, None, None]
    assert [r["p"] for r in rows] == [["a", "b", "a"], None, [], None, None, None, None, None]
    assert [r["e"] for r in rows] == ["a", None, None, None, None, None, None, None]


def test_menu_id_text_is_exact(spark):
    df = spark.createDataFrame([(10007,), (2**62 + 1,)], "menu_id bigint")
    assert [r[0] for r in M.rows_with_id_text(df, " 10007 ").collect()] == [10007]
    assert [r[0] for r in M.rows_with_id_text(df, str(2**62 + 1)).collect()] == [2**62 + 1]
    assert M.rows_with_id_text(df, "10007.0").count() == 0
    assert M.rows_with_id_text(df, "abc").count() == 0


def test_update_and_delete_treat_null_predicates_as_false(spark):
    df = spark.createDataFrame([(1, D("5")), (2, None), (3, D("1"))], "id int, p decimal(38,4)")
    upd = update_where(df, F.col("p") > 2, {"p": F.col("p") - 10})
    assert sorted((r[0], r[1]) for r in upd.collect()) == [(1, D("-5.0000")), (2, None), (3, D("1.0000"))]
    kept = delete_where(df, F.col("p") < 2)
    assert sorted(r[0] for r in kept.collect()) == [1, 2]


def _plan_text(df) -> str:
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_literal_rows_coerce_text_and_nulls(spark):
    from pyspark.sql import types as T

    from galley.operators.mutations import literal_rows

    schema = T.StructType([
        T.StructField("n", T.DecimalType(38, 0)), T.StructField("s", T.StringType()),
        T.StructField("b", T.BooleanType()), T.StructField("d", T.DateType()),
    ])
    row = literal_rows(spark, schema, [(20, "ha!", True, "2026-04-01"), (None, None, None, None)]).collect()
    assert tuple(row[0]) == (D("20"), "ha!", True, dt.date(2026, 4, 1))
    assert tuple(row[1]) == (None, None, None, None)
    with pytest.raises(Exception):
        literal_rows(spark, schema, [("x", "a", True, "2026-04-01")]).collect()


_money = st.decimals(min_value=-1000, max_value=1000, places=4, allow_nan=False, allow_infinity=False)


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.one_of(st.none(), _money), min_size=1, max_size=40),
    bounds=st.tuples(_money, _money),
)
def test_clamp_stays_within_its_bounds(spark, values, bounds):
    low, up = min(bounds), max(bounds)
    df = spark.createDataFrame([(v,) for v in values], "p decimal(38,4)")
    got = [r[0] for r in df.select(winsorize(F.col("p"), money(up), money(low))).collect()]
    for v, g in zip(values, got):
        if v is None:
            assert g is None
        else:
            assert low <= g <= up
            assert g == v or g in (low, up)


def test_exact_median_of_a_key_spread_over_many_partitions(spark):
    import random
    import statistics

    rng = random.Random(7)
    rows = [("hot", D(rng.randint(0, 10**6)) / 10000) for _ in range(3000)]  # many distinct values
    rows += [("hot", D("50.0000"))] * 500  # and a heap of copies of one value
    rows += [("cold", D(v)) for v in ("1", "2", "3", "4")] + [("cold", None), (None, D("9"))]
    df = spark.createDataFrame(rows, "k string, v decimal(38,4)")
    got = {r["k"]: r["m"] for r in exact_median(df, "k", "v", "m", scale=5).collect()}
    for k in ("hot", "cold", None):
        values = sorted(v for key, v in rows if key == k and v is not None)
        want = (D(statistics.median_low(values)) + D(statistics.median_high(values))) / 2
        assert got[k] == want.quantize(D("0.00001"))
