"""Zipped archives through ingest to snapshots and reports, on small archives made up for the tests."""

from __future__ import annotations

import io
import os
import shutil
import zipfile

import pytest

from decadal.plans.archive_questions import expand_archives, ingest_segment1
from decadal.plans.archive_reports import archive_reports_run, national_reconcile
from decadal.sources import archive_members


def zipped(members: dict[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def segment1(period: int, area: str, record: int, total: int, fields: int = 149) -> str:
    """A made-up segment-1 line whose every count is ``total``; a short one has fewer fields."""
    keys = ["PL", area, "000", "01", f"{record:07d}"]
    return ("|" if period == 2020 else ",").join([*keys, *[str(total)] * 144][:fields])


def header_2020(area: str, level: str, record: int, state: str, layout: list[str]) -> str:
    own = {"stusab": area, "sumlev": level, "logrecno": f"{record:07d}", "state": state}
    return "|".join(own.get(name, "") for name in layout)


@pytest.fixture
def base(spark, tiny_dir, tmp_path):
    """Build a folder of tables from ``(archive_id, archive, content)`` rows, and header lines if given."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("record_layouts", "area_codes", "measure_labels"):
        source = os.path.join(tiny_dir, f"{name}.parquet")
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, folder / f"{name}.parquet")

    def build(archives, headers=()):
        spark.createDataFrame(archives, "archive_id long, archive string, content binary").write.parquet(f"{folder}/raw_archives.parquet")
        rows = [("a.zip", member, i, line) for i, (member, line) in enumerate(headers)]
        spark.createDataFrame(rows, "archive string, member string, line_no long, line string").write.parquet(f"{folder}/header_lines.parquet")
        return str(folder)

    return build


def test_every_line_of_readable_archives_comes_out(spark, base, tmp_path, monkeypatch):
    monkeypatch.setattr(archive_members, "_BLOCK", 7)
    whole = zipped({"b/": b"", "b/x.pl": b"one\r\n\r\n two \x1c\x85\rthree\n\xf1", "x.txt": b"", "y": b"\n\n"})
    damaged = bytearray(zipped({"x.pl": b"some text " * 50}, zipfile.ZIP_STORED))
    damaged[60] ^= 1
    archives = [(1, "a.zip", whole), (2, "a.zip", whole), (3, "b.zip", whole[:-30]), (4, "c.zip", b""), (5, "d.zip", None)]
    archives += [(6, "e.zip", bytes(damaged)), (7, "f.zip", zipped({"z": b"last"}, zipfile.ZIP_STORED)), (8, "g.zip", zipped({}))]
    out = str(tmp_path / "out")
    found = sorted(map(tuple, expand_archives(spark, base(archives), out).collect()))
    lines = [("b/x.pl", i, line) for i, line in enumerate(["one", "", " two \x1c\x85", "three", "ñ"], 1)] + [("y", 1, ""), ("y", 2, "")]
    assert found == sorted([(i, "a.zip", *line) for i in (1, 2) for line in lines] + [(7, "f.zip", "z", 1, "last")])
    bad = spark.read.parquet(f"{out}/archives_quarantine").collect()
    assert sorted((r.archive_id, r.archive) for r in bad) == [(3, "b.zip"), (4, "c.zip"), (5, "d.zip"), (6, "e.zip")]
    assert all(r.reason for r in bad)


def test_line_ends_are_found_across_blocks(monkeypatch):
    text = b"".join(b"%d" % i + (b"\r\n", b"\n", b"\r")[i % 3] for i in range(3000))
    deflated = archive_members._members(zipped({"m": text}))[0][2]
    for block in (1, 2, 5, 1 << 20):
        monkeypatch.setattr(archive_members, "_BLOCK", block)
        assert [line for lines in archive_members.text_lines(deflated, "latin-1") for line in lines] == [str(i) for i in range(3000)]


def test_the_latest_delivery_of_a_record_wins(spark, base, tmp_path):
    first = "\r\n".join([segment1(2000, "AA", 1, 5), segment1(2000, "AA", 2, 6), "", "x" * 9, segment1(2000, "AA", 1, 5, fields=40)])
    again = "\n".join([segment1(2000, "AA", 1, 4), segment1(2000, "AA", 3, 7, fields=6)])
    national = segment1(2020, "NT", 1, 9) + "\n" + segment1(2020, "NT", 2, 9) + "|1"
    archives = [
        (9, "aa00001.upl.zip", zipped({"aa00001.upl": again.encode()})),
        (2, "aa00001.upl.zip", zipped({"aa00001.upl": first.encode()})),
        (3, "nt2020.npl.zip", zipped({"nt000012020.npl": national.encode(), "nt2020.txt": b"Packing list"})),
    ]
    out = str(tmp_path / "out")
    found = ingest_segment1(spark, base(archives), out)
    rows = found.select("period", "stusab", "logrecno", "p0010001", "p0010002", "p0020073").collect()
    assert sorted(map(tuple, rows)) == [
        (2000, "AA", "0000001", 4, 4, 4),
        (2000, "AA", "0000002", 6, 6, 6),
        (2000, "AA", "0000003", 7, None, None),
        (2020, "NT", "0000001", 9, 9, 9),
    ]
    bad = spark.read.parquet(f"{out}/segment1_quarantine").orderBy("archive_id", "line_no").collect()
    assert [(r.archive_id, r.line_no, r.reason) for r in bad] == [
        (2, 3, "blank line"),
        (2, 4, "no integer LOGRECNO"),
        (3, 2, "more fields than the layout"),
    ]


def area_archives(totals):
    """One archive for each period and area; ``totals`` are the counts of its records in order."""
    out = []
    for i, ((period, area), counts) in enumerate(totals.items()):
        ending = "upl" if period == 2000 else f"{period}.{'n' if area == 'NT' else ''}pl"
        name = f"{area.lower()}00001{'.' if period == 2000 else ''}{ending}"
        lines = "\n".join(segment1(period, area, n, total) for n, total in enumerate(counts, 1))
        out.append((i, f"{name}.zip", zipped({name: lines.encode()})))
    return out


def test_reports_are_drawn_from_stored_snapshots(spark, base, tmp_path):
    code, name, region, division = spark.read.parquet(base([]) + "/area_codes.parquet").select("area_code", "area_name", "region", "division").orderBy("area_code").first()
    totals = {(2000, code): [100, 60], (2010, code): [110], (2020, code): [130], (2010, "??"): [7], (2020, "NT"): [999]}
    folder = str(tmp_path / "tables")
    spark.createDataFrame(area_archives(totals), "archive_id long, archive string, content binary").write.mode("overwrite").parquet(f"{folder}/raw_archives.parquet")
    out = str(tmp_path / "out")
    expected = [("??", None, None, None, None, 7, None, None, None, None, None), (code, name, region, division, 100, 110, 130, 30.0, 145, 162, 178)]
    for _ in range(2):  # a second run replaces the first
        assert sorted(map(tuple, archive_reports_run(spark, folder, out).collect())) == expected
    assert spark.sql("SELECT p0010001 FROM snapshot_2010 WHERE stusab = '??'").first()[0] == 7
    total = spark.read.csv(f"{out}/reports/period_totals", header=True).collect()
    assert [tuple(row) for row in total] == [("100", "117", "130")]
    forecasts = spark.read.csv(f"{out}/reports/total_forecasts", header=True)
    assert {row.model for row in forecasts.collect()} == {"slope", "decay", "hybrid"}


def test_national_file_is_compared_with_the_areas(spark, base, tiny_dir, tmp_path):
    rows = spark.read.parquet(f"{tiny_dir}/record_layouts.parquet").where("layout_id = 'geo_2020'").orderBy("position").collect()
    layout = [row.field_name.strip("\ufeff\r").lower() for row in rows]
    # AA agrees, BB is 5 short, CC is missing from the national file; the nation has 40
    totals = {(2020, "AA"): [10, 3], (2020, "BB"): [15], (2020, "CC"): [2], (2020, "NT"): [40, 10, 20]}
    headers = [("AA", "040", 1, "01"), ("AA", "050", 2, "01"), ("BB", "040", 1, "02"), ("CC", "040", 1, "03"), ("BB", "040", 9, "02")]
    nation = [("NT", "010", 1, ""), ("NT", "040", 2, "01"), ("NT", "040", 3, "02")]
    lines = [("aageo2020.pl", header_2020(*row, layout)) for row in headers] + [("ntgeo2020.npl", header_2020(*row, layout)) for row in nation]
    found = national_reconcile(spark, base(area_archives(totals), lines), str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [
        (2020, "01", 10, 10, 0),
        (2020, "02", 15, 20, -5),
        (2020, "03", 2, None, None),
        (2020, "all", 27, 40, -13),
    ]
