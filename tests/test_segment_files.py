"""Converted segment-1 CSV files read back exactly as the ingested table."""

from __future__ import annotations

import csv
import os

import duckdb

from decadal.sources.segment_files import KEY_FIELDS, read_segment1_files
from decadal.sources.tables import SEGMENT1_MEASURES

COLUMNS = ["source_file", "period", *KEY_FIELDS, *SEGMENT1_MEASURES]


def test_round_trip_of_segment1(spark, tiny_dir, tmp_path):
    cols = ", ".join(COLUMNS)
    rows = duckdb.connect().execute(f"SELECT {cols} FROM read_parquet('{tiny_dir}/pl_segment1.parquet')").fetchall()
    root = tmp_path / "converted"
    files = {}
    for r in rows:
        files.setdefault(r[0], []).append(r[2:])
    for source_file, body in files.items():
        path = root / source_file
        os.makedirs(path.parent, exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as fh:
            out = csv.writer(fh)
            out.writerow([c.upper() for c in [*KEY_FIELDS, *SEGMENT1_MEASURES]])
            out.writerows(["" if v is None else v for v in r] for r in body)
    got = read_segment1_files(spark, str(root))
    assert got.where("loaded_at IS NULL").count() == 0
    assert sorted(map(tuple, got.select(*COLUMNS).collect()), key=repr) == sorted(rows, key=repr)


def test_narrow_read_prunes_columns(spark, tiny_dir, tmp_path):
    root = tmp_path / "converted" / "datasets" / "2010"
    os.makedirs(root)
    (root / "xx00001.csv").write_text("FILEID,STUSAB,CHARITER,CIFSN,LOGRECNO,P0010001\nPLST,XX,000,01,0000001,12\n")
    df = read_segment1_files(spark, str(tmp_path / "converted"), measures=["p0010001"])
    assert [tuple(r) for r in df.select("source_file", "period", "stusab", "p0010001").collect()] == [
        ("datasets/2010/xx00001.csv", 2010, "XX", 12)
    ]
