"""Folders of CSV files: listing, formats, header lines and bad records."""

from __future__ import annotations

import os

import pytest

from galley.catalog import RAW_SCHEMAS
from galley.sources import csv_files

# Made-up records: quoted commas and quotes, a repeat, one with a bad number and one that is blank.
RECORDS = [["1", "Ann, A.", 'says "hi"'], ["1", "Ann, A.", 'says "hi"'], ["x", "Bo", ""], None, ["2", "", "ends"]]


def _write(path, delimiter, quote, header_lines):
    def field(text):
        return quote + text.replace(quote, quote * 2) + quote if set(text) & {delimiter, quote} else text

    lines = ["franchise_id and more"] * header_lines
    for record in RECORDS:
        lines.append("" if record is None else delimiter.join(map(field, record + [""] * 4)))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines))


@pytest.mark.parametrize("delimiter,quote,header_lines", [(",", '"', 0), (";", "'", 2), ("|", '"', 1)])
def test_records_load_alike_in_every_format(spark, tmp_path, delimiter, quote, header_lines):
    folder = tmp_path / "a stage+more"
    _write(folder / "franchise" / "one.csv", delimiter, quote, header_lines)
    _write(folder / "franchise" / "deep" / "two.csv", delimiter, quote, header_lines)
    _write(folder / "other" / "three.csv", delimiter, quote, header_lines)
    (folder / "franchise" / "empty.csv").write_text("")
    for _ in range(2):  # a second load replaces the first
        rows, bad, log = csv_files.replace_from_csv(
            spark, str(folder), "franchise/", "franchise", delimiter, quote, header_lines
        )
        names = ["franchise/deep/two.csv", "franchise/one.csv"]
        assert sorted(tuple(r)[:4] for r in rows.na.fill("-").collect()) == sorted(
            row for name in names for row in [(name, 1, "Ann, A.", 'says "hi"')] * 2 + [(name, 2, "-", "ends")]
        )
        assert sorted(r["file_name"] for r in bad.collect()) == sorted(names * 2)
        assert sorted(map(tuple, log.collect())) == [(names[0], 3, 2), ("franchise/empty.csv", 0, 0), (names[1], 3, 2)]
        assert spark.table("raw_pos.franchise").count() == 6


def test_quoted_fields_may_hold_line_ends(spark, tmp_path):
    # Made-up records: line ends and blanks within quotes, a short record and one with a bad number.
    text = '1,"Ann\nA.\r\nB "," ""x"", y",,,,\n2,short\n3,,,,,,\nx,"a\nb",,,,,\n'
    (tmp_path / "franchise").mkdir()
    (tmp_path / "franchise" / "one.csv").write_bytes(text.encode())
    (tmp_path / "truck").mkdir()
    (tmp_path / "truck" / "empty.csv").write_text("")
    rows, bad, log = csv_files.replace_from_csv(spark, str(tmp_path), "franchise/", "franchise", line_ends=True)
    assert sorted(tuple(r)[1:4] for r in rows.collect()) == [(1, "Ann\nA.\r\nB ", ' "x", y'), (3, None, None)]
    assert sorted(r["line"].split(",")[0] for r in bad.collect()) == ["2", "x"]
    assert [tuple(r) for r in log.collect()] == [("franchise/one.csv", 2, 2)]
    csv_files.replace_from_csv(spark, str(tmp_path), "truck/", "truck", line_ends=True)
    trucks = spark.table("raw_pos.truck")
    assert trucks.schema == RAW_SCHEMAS["truck"] and trucks.isEmpty()


def test_listing_shows_each_file_with_its_size_and_time(spark, tmp_path):
    files = {"a/x.csv": "1\n2\n", "a/deep/é +%20.csv": "é\n", "a/empty.csv": "", "b.csv": "1"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (1_600_000_000, 1_600_000_000))
    listed = lambda prefix="": {r.file_name: r for r in csv_files.list_csv_files(spark, str(tmp_path), prefix).collect()}
    found = listed()
    assert {name: r.size_bytes for name, r in found.items()} == {name: len(text.encode()) for name, text in files.items()}
    assert {r.modified_at.timestamp() for r in found.values()} == {1_600_000_000}
    assert csv_files.list_csv_files(spark, f"file://{tmp_path}", spread=1).exceptAll(csv_files.list_csv_files(spark, str(tmp_path))).isEmpty()
    assert set(listed("a/")) == set(files) - {"b.csv"}
    (tmp_path / "b.csv").write_text("12")
    assert listed("b")["b.csv"].size_bytes == 2 and listed("b")["b.csv"].modified_at > found["b.csv"].modified_at
