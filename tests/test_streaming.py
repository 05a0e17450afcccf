"""Streams resume from their checkpoints and fold in late corrections.

Input files are written by the test in two deliveries; the second holds a
correction of a summary record (later load time) and a new lower-numbered
record for one area. The rows are made up.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from decadal.streaming.running_totals import running_totals, start_running_totals

T1 = dt.datetime(2022, 7, 1)
T2 = dt.datetime(2022, 9, 1)


def _deliver(spark, folder, name, rows):
    """One delivery is one Parquet file in the watched folder."""
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema(
        [("period", pa.int32()), ("stusab", pa.string()), ("logrecno", pa.string()),
         ("loaded_at", pa.timestamp("us")), ("p0010001", pa.int64())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, f"{folder}/{name}.parquet")


def _run(spark, src, root):
    q = start_running_totals(spark, src, f"{root}/state", f"{root}/checkpoint", file_glob="*.parquet")
    q.awaitTermination()
    return tuple(running_totals(spark, f"{root}/state").first())


def test_running_totals_follow_deliveries(spark, tmp_path):
    src, root = str(tmp_path / "in"), str(tmp_path / "stream")
    _deliver(
        spark,
        src,
        "part1",
        [(2000, "AA", "0000001", T1, 100), (2000, "AA", "0000005", T1, 7), (2010, "AA", "0000001", T1, 110),
         (2000, "BB", "0000002", T1, 50), (2020, "BB", "0000002", T1, 60)],
    )
    assert _run(spark, src, root) == (150, 110, 60)
    # a rerun without new files changes nothing
    assert _run(spark, src, root) == (150, 110, 60)
    _deliver(
        spark,
        src,
        "part2",
        [(2000, "AA", "1", T2, 105), (2000, "BB", "0000001", T1, 40), (2020, "AA", "0000003", T1, 130)],
    )
    assert _run(spark, src, root) == (145, 110, 190)


LAYOUT_SCHEMA = (
    "layout_id string, dialect string, period int, segment int, position int, field_name string, "
    "field_type string, width_text string, scale int, description string"
)


def _geo_layouts(spark):
    fixed = [("STUSAB", "2.00000"), ("LOGRECNO", "7.00000"), ("NAME", "10.00000"), ("POP100", "5.00000")]
    rows = [("geo_2010", "width", 2010, 0, i + 1, n, None, w, None, None) for i, (n, w) in enumerate(fixed)]
    names = ["\ufeffSTUSAB", "LOGRECNO", "NAME", "POP100\r"]
    rows += [("geo_2020", "names", 2020, 0, i + 1, n, None, None, None, None) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)


def _lines(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), f"{folder}/{name}.parquet")


def test_geo_stream_resolves_records_across_deliveries(spark, tmp_path):
    from decadal.streaming.geo_stream import geo_stream_quarantine, geo_stream_table, start_geo_ingest

    src, out, ck = str(tmp_path / "lines"), str(tmp_path / "geo"), str(tmp_path / "ck")

    def run():
        start_geo_ingest(spark, src, _geo_layouts(spark), out, ck).awaitTermination()
        return sorted((r["period"], r["logrecno"], r["name"], r["pop100"]) for r in geo_stream_table(spark, out).collect())

    # made-up header lines
    _lines(src, "a", [("xx2010_pl.zip", "xxgeo2010.pl", 1, "XX0000001Short"),
                      ("xx2010_pl.zip", "xxgeo2010.pl", 2, "   ")])
    assert run() == [(2010, "0000001", "Short", None)]
    _lines(src, "b", [("xx2010_pl.zip", "xxgeo2010.pl", 9, "XX0000001Añasco      120"),
                      ("xx2020_pl.zip", "xxgeo2020.pl", 1, "XX|0000001|Añasco|130")])
    assert run() == [(2010, "0000001", "Añasco", 120), (2020, "0000001", "Añasco", 130)]
    assert run() == [(2010, "0000001", "Añasco", 120), (2020, "0000001", "Añasco", 130)]
    assert [r["reason"] for r in geo_stream_quarantine(spark, out).collect()] == ["blank line"]
