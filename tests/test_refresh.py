"""The warehouse build and the nightly refresh, on small tables built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from galley.catalog import LOG_SCHEMAS, RAW_SCHEMAS, RAW_TABLES
from galley.plans import builds, marts, refresh
from galley.sources import loader, stage

T0 = dt.datetime(2023, 10, 25, 1, 0)
DAY = dt.date(2023, 10, 1)

# A made-up fleet of one truck: one order of 3.00 by a member, and one without a time.
LINES = {
    "country": ["1,Land,USD,LD,1,City,1000"],
    "franchise": ["7,Ann,Lee,City,Land,,"],
    "locations": ["1001,,Site,City,Region,LD,Land"],
    "menu": ["1,1,Tea,Brand,5,Tea,Main,Hot Option,1,3,"],
    "truck": ["2,1,City,Region,R,Land,LD,1,2020,Make,Model,0,7,2020-01-01"],
    "customer_loyalty": ["9,Bo,Ray,City,Land,,,,,,,,,,"],
    "order_header": [
        "11,2,1001.0,9,,,,,Kiosk,2023-10-01 09:00:00,,USD,3,,,3",
        "12,2,1001.0,,,,,,Kiosk,,,USD,3,,,3",
    ],
    "order_detail": ["1,11,5,,1,1,3,3,", "2,12,5,,1,1,3,3,"],
}


@pytest.fixture
def source(spark, tmp_path):
    """A folder of raw tables and an empty stage; ``put`` fills the stage."""
    for table in RAW_TABLES:
        lines = spark.createDataFrame([("f", 1, line) for line in LINES[table]], "file_name string, line_no int, line string")
        stage.parse_lines(lines, table).select(*RAW_SCHEMAS[table].names).write.parquet(str(tmp_path / f"{table}.parquet"))
    spark.createDataFrame([], LOG_SCHEMAS["copy_log"]).write.parquet(str(tmp_path / "copy_log.parquet"))

    def put(**files):
        rows = [
            (f"{stage.prefix_for(table)}{name}.csv", T0, n, line)
            for table, some in files.items() for name, lines in some.items() for n, line in enumerate(lines, 1)
        ]
        path = str(tmp_path / "stage_lines.parquet")
        spark.createDataFrame(rows, LOG_SCHEMAS["stage_lines"]).write.mode("overwrite").parquet(path)

    put()
    return str(tmp_path), put


def _changes(spark, folder, root):
    return sorted(map(tuple, refresh.nightly_refresh(spark, folder, root).collect()), key=lambda row: row[0] or dt.date.min)


def test_refresh_reports_the_days_that_new_rows_touch(spark, source, tmp_path):
    folder, put = source
    root = str(tmp_path / "nightly")
    assert _changes(spark, folder, root) == []

    # A late line for the old order, one bad line in the same file, and a line for the order without a time.
    first = {"order_detail": {"a": ["3,11,5,,2,2,3,6,", "x,11,5,,2,2,3,6,", "4,12,5,,2,1,3,3,"]}}
    put(**first)
    three, nine, six = Decimal(3), Decimal(9), Decimal(6)
    assert _changes(spark, folder, root) == [(None, "Brand", six, 1, 2, three), (DAY, "Brand", nine, 1, 3, three)]
    bad = loader.LoadStore.create(spark, None, root).quarantined("order_detail")
    assert [(r["file_name"], r["line_no"]) for r in bad.collect()] == [("raw_pos/order_detail/a.csv", 2)]
    assert _changes(spark, folder, root) == []

    # The member appears once more, so the lines of their order count twice; the other day stays.
    put(**first, customer_loyalty={"b": LINES["customer_loyalty"]})
    assert _changes(spark, folder, root) == [(DAY, "Brand", Decimal(18), 1, 6, nine)]


def test_a_stopped_refresh_is_made_good(spark, source, tmp_path):
    folder, put = source
    root = str(tmp_path / "nightly")
    assert _changes(spark, folder, root) == []
    put(order_detail={"a": ["3,11,5,,2,2,3,6,"]})
    # The load ends, and the refresh stops before it stores the sales.
    store = loader.LoadStore.create(spark, None, root)
    lines = spark.read.parquet(f"{folder}/stage_lines.parquet")
    loader.load_prefixes(store, lines, {"order_detail": stage.prefix_for("order_detail")}, whole_files=False)
    assert _changes(spark, folder, root) == [(DAY, "Brand", Decimal(9), 1, 3, Decimal(3))]
    assert store.read_table("order_detail").count() == 1


def test_a_new_build_replaces_the_tables_and_views(spark, tmp_path):
    for n, repeats in enumerate((2, 1)):
        folder = tmp_path / f"files {n}"
        for table, lines in LINES.items():
            path = folder / stage.prefix_for(table)
            path.mkdir(parents=True)
            (path / "a.csv").write_text("".join(line + "\n" for line in lines * repeats))
        report = {(r["zone"], r["object_name"]): r for r in builds.build_warehouse(spark, str(folder)).collect()}
        assert len(report) == 12
        assert report["raw_pos", "order_header"]["row_count"] == 2 * repeats
        orders = report["analytics", marts.ORDERS_VIEW]
        assert (orders["kind"], orders["comment"]) == ("view", marts.ORDER_VIEW_COMMENT)
    assert orders["row_count"] == 2
    assert spark.table("analytics.orders_v").columns[0] == "date"
