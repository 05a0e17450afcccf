"""Expanding zipped archives: exact round trips of lines written by the test."""

from __future__ import annotations

import os
import zipfile

import duckdb

from decadal.sources.archives import archive_lines


def _write_zip(path, members):
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for name, lines, ending in members:
            zf.writestr(name, "".join(line + ending for line in lines).encode("iso-8859-1"))


def test_members_lines_and_encoding(spark, tmp_path):
    folder = tmp_path / "zips"
    os.makedirs(folder / "2010")
    # made-up records; the ñ is stored as one ISO-8859-1 byte
    _write_zip(
        folder / "2010" / "xx2010_pl.zip",
        [
            ("xxgeo2010.pl", ["PLST XX 0000001 Añasco", "", "PLST XX 0000002 Short"], "\r\n"),
            ("xx000012010.pl", ["PLST,XX,000,01,0000001,5"], "\n"),
            ("readme.txt", ["not a record"], "\n"),
        ],
    )
    _write_zip(folder / "yy2000_pl.zip", [("yygeo.upl", ["uPLGEO YY"], "\n")])
    rows = sorted(tuple(r) for r in archive_lines(spark, str(folder)).collect())
    assert rows == [
        ("xx2010_pl.zip", "xx000012010.pl", 1, "PLST,XX,000,01,0000001,5"),
        ("xx2010_pl.zip", "xxgeo2010.pl", 1, "PLST XX 0000001 Añasco"),
        ("xx2010_pl.zip", "xxgeo2010.pl", 2, ""),
        ("xx2010_pl.zip", "xxgeo2010.pl", 3, "PLST XX 0000002 Short"),
        ("yy2000_pl.zip", "yygeo.upl", 1, "uPLGEO YY"),
    ]
    only_geo = archive_lines(spark, str(folder), member_pattern=r"geo(2010)?\.u?pl$", batch_lines=1)
    assert only_geo.count() == 4


def test_round_trip_of_raw_line_tables(spark, tiny_dir, tmp_path):
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT archive, member, list(line ORDER BY line_no) FROM (
              SELECT * FROM read_parquet('{tiny_dir}/geo_lines.parquet')
              UNION ALL SELECT * FROM read_parquet('{tiny_dir}/segment_lines.parquet'))
            GROUP BY archive, member"""
    ).fetchall()
    by_archive = {}
    for archive, member, lines in rows:
        by_archive.setdefault(archive, []).append((member, lines, "\r\n"))
    folder = tmp_path / "archives"
    os.makedirs(folder)
    for archive, members in by_archive.items():
        _write_zip(folder / archive, members)
    got = archive_lines(spark, str(folder), batch_lines=500)
    want = con.execute(
        f"""SELECT archive, member, row_number() OVER (PARTITION BY archive, member ORDER BY line_no) AS n, line FROM (
              SELECT * FROM read_parquet('{tiny_dir}/geo_lines.parquet')
              UNION ALL SELECT * FROM read_parquet('{tiny_dir}/segment_lines.parquet'))"""
    ).fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(want)
