"""Cutting raw lines with layouts, on lines and layouts built in the test.

The layouts carry a byte-order mark and a carriage return, as delivered files
do; the lines include a Latin letter, leading zeros, a short line, a repeat,
a blank line and a line without a record number. All are made up.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from decadal.plans.ingest_questions import ingest_lines
from decadal.sources.layouts import load_layouts
from decadal.sources.raw_lines import best_lines, parse_lines

LAYOUT_SCHEMA = (
    "layout_id string, dialect string, period int, segment int, position int, field_name string, "
    "field_type string, width_text string, scale int, description string"
)
LINE_SCHEMA = "archive string, member string, line_no bigint, line string"


def _layouts(spark):
    fixed = [("STUSAB", "2.00000"), ("LOGRECNO", "7.00000"), ("NAME", "10.00000"), ("POP100", "5.00000")]
    rows = [("geo_2010", "width", 2010, 0, i + 1, n, None, w, None, None) for i, (n, w) in enumerate(fixed)]
    names = ["\ufeffSTUSAB", "LOGRECNO", "NAME", "POP100\r"]
    rows += [("geo_2020", "names", 2020, 0, i + 1, n, None, None, None, None) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)


def _lines(spark):
    rows = [
        ("xx2010_pl.zip", "xxgeo2010.pl", 1, "XX0000001Añasco      120"),
        ("xx2010_pl.zip", "xxgeo2010.pl", 2, "XX0000002Short"),
        ("xx2010_pl.zip", "xxgeo2010.pl", 3, "XX0000001Añasco      120"),
        ("xx2010_pl.zip", "xxgeo2010.pl", 4, "   "),
        ("xx2020_pl.zip", "xxgeo2020.pl", 1, "XX|0000001|Añasco|130"),
        ("xx2020_pl.zip", "xxgeo2020.pl", 2, "XX|0000002|Tiny"),
        ("xx2020_pl.zip", "xxgeo2020.pl", 3, "XX|ABC|Nowhere|5"),
        ("xx2020_pl.zip", "xxgeo2020.pl", 4, "XX|0000003|Extra|5|9"),
        ("xx2020_pl.zip", "readme.txt", 1, "not a record"),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_layout_names_are_cleaned(spark):
    lays = load_layouts(_layouts(spark))
    assert lays["geo_2020"].names == ("stusab", "logrecno", "name", "pop100")
    assert lays["geo_2010"].widths == (2, 7, 10, 5) and lays["geo_2010"].record_width == 24


def test_parse_both_dialects(spark):
    lays = {lay.period: lay for lay in load_layouts(_layouts(spark)).values()}
    types = {"pop100": "bigint"}
    parsed = parse_lines(_lines(spark), lays, ["stusab", "logrecno", "name", "pop100"], types)
    recs = best_lines(parsed.where(F.col("lrn").isNotNull()))
    got = sorted((r["period"], r["logrecno"], r["name"], r["pop100"]) for r in recs.collect())
    assert got == [
        (2010, "0000001", "Añasco", 120),
        (2010, "0000002", "Short", None),
        (2020, "0000001", "Añasco", 130),
        (2020, "0000002", "Tiny", None),
        (2020, "0000003", "Extra", 5),
    ]


def test_ingest_quarantines_bad_lines(spark, tmp_path):
    lays = {lay.period: lay for lay in load_layouts(_layouts(spark)).values()}
    cols = ["period", "stusab", "logrecno", "name", "pop100"]
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    out = ingest_lines(_lines(spark), lays, cols, {"pop100": "bigint"}, table, quarantine)
    assert sorted((r["period"], r["logrecno"]) for r in out.collect()) == [
        (2010, "0000001"), (2010, "0000002"), (2020, "0000001"), (2020, "0000002")
    ]
    reasons = sorted(r["reason"] for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["blank line", "more fields than the layout", "no integer LOGRECNO"]
    # a second run replaces the first
    again = ingest_lines(_lines(spark), lays, cols, {"pop100": "bigint"}, table, quarantine)
    assert again.count() == 4
