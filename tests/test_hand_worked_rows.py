"""Questions on a few made-up records whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from decadal.plans import audit_questions, county_questions, geography_questions, measure_questions, panel_questions, segment_questions, tract_questions
from decadal.sources.geography import geo_layouts
from decadal.sources.tables import SEGMENT1_MEASURES

EARLY, LATE = dt.datetime(2022, 7, 1), dt.datetime(2022, 9, 1)

# period, area, record, loaded, total (p0010001)
SEGMENT1 = [
    (2000, "AA", "0000001", EARLY, 1000),
    (2010, "AA", "0000001", EARLY, 1300),
    (2020, "AA", "0000001", EARLY, 1500),
    (2020, "AA", "0000001", EARLY, 1500),  # loaded twice
    (2020, "AA", "0000001", LATE, 1600),  # corrected
    (2020, "AA", "0000002", EARLY, 900),
    (2020, "AA", "0000003", EARLY, 700),
    (2020, "AA", "0000009", EARLY, 5),  # has no header
    (2000, "BB", "0000001", EARLY, 500),
    (2010, "BB", "0000001", EARLY, 400),
    (2020, "BB", "0000001", EARLY, 450),
    (2000, "CC", "0000001", EARLY, 10),  # in one period only
]

# area, level, record, place, name, population, latitude, longitude
HEADERS = [
    ("AA", "040", 1, "", "Alpha", 1600, "", ""),
    ("AA", "160", 2, "00100", "Añil", 1000, "", ""),
    ("AA", "160", 3, "00200", "Brea", 100001, "", ""),
    ("AA", "160", 4, "00300", "Cala", 999, "", ""),
    ("AA", "750", 5, "", "", 30, "+10.0", "-20.0"),
    ("AA", "750", 6, "", "", 10, "+14.0", "-28.0"),
    ("BB", "040", 1, "", "Beta", 450, "", ""),
]


def named(layout, **values):
    return "|".join(str(values.get(name, "")) for name in layout)


@pytest.fixture(scope="module")
def base(spark, tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("hand")
    for name in ("record_layouts", "area_codes", "measure_labels"):
        source = os.path.join(tiny_dir, f"{name}.parquet")
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, folder / f"{name}.parquet")
    layouts = {}
    for row in spark.read.parquet(f"{tiny_dir}/record_layouts.parquet").where("period = 2020").orderBy("position").collect():
        layouts.setdefault(row.layout_id, []).append(row.field_name.strip("\ufeff\r").lower())

    rows = [(p, a, n, t, f"datasets/{p}/{a.lower()}00001.csv", v) for p, a, n, t, v in SEGMENT1]
    table = spark.createDataFrame(rows, "period int, stusab string, logrecno string, loaded_at timestamp_ntz, source_file string, p0010001 long")
    # half of everyone is in the first group, a quarter each in the next two
    shares = {"p0020002": 2, "p0020005": 4, "p0020006": 4}
    others = {m: F.floor(F.col("p0010001") / shares[m]) if m in shares else F.lit(0).cast("long") for m in SEGMENT1_MEASURES[1:]}
    keys = {k: F.lit("x") for k in ("fileid", "chariter", "cifsn")}
    table.withColumns(others | keys).write.parquet(f"{folder}/pl_segment1.parquet")

    geo = [
        named(layouts["geo_2020"], stusab=a, sumlev=s, logrecno=f"{n:07d}", place=p, name=name, pop100=pop, intptlat=lat, intptlon=lon)
        for a, s, n, p, name, pop, lat, lon in HEADERS
    ]
    lines = [("aa2020_pl.zip", "aageo2020.pl", i, line) for i, line in enumerate([*geo, geo[1], "  "], 1)]
    schema = "archive string, member string, line_no long, line string"
    spark.createDataFrame(lines, schema).write.parquet(f"{folder}/geo_lines.parquet")

    segment2 = dict(stusab="AA", logrecno="0000001", p0030001=1200, h0010001=80, h0010002=60, h0010003=20)
    segment3 = dict(stusab="AA", logrecno="0000001", p0050001=16, p0050002=10, p0050007=6)
    lines = [
        ("aa2020_pl.zip", "aa000022020.pl", 1, named(layouts["seg2_2020"], **segment2 | {"logrecno": "0000002", "p0030001": 7})),
        ("aa2020_pl.zip", "aa000022020.pl", 2, named(layouts["seg2_2020"], **segment2)),
        ("aa2020_pl.zip", "aa000032020.pl", 1, named(layouts["seg3_2020"], **segment3)),
    ]
    spark.createDataFrame(lines, schema).write.parquet(f"{folder}/segment_lines.parquet")
    return str(folder)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_records_are_reconciled_between_headers_and_counts(spark, base):
    rows = geography_questions.geo_segment_reconcile(spark, base).where("period = 2020")
    assert found(rows) == [
        (2020, "AA", "0000002", 1000, 900, "differs"),
        (2020, "AA", "0000003", 100001, 700, "differs"),
        (2020, "AA", "0000004", 999, None, "geo_only"),
        (2020, "AA", "0000005", 30, None, "geo_only"),
        (2020, "AA", "0000006", 10, None, "geo_only"),
        (2020, "AA", "0000009", None, 5, "segment_only"),
    ]


def test_members_are_audited(spark, base):
    assert found(audit_questions.raw_member_audit(spark, base)) == [
        ("geo", "aa2020_pl.zip", "aageo2020.pl", 9, 8, 1, 1, 1, 9),
        ("segment", "aa2020_pl.zip", "aa000022020.pl", 2, 2, 0, 0, 1, 2),
        ("segment", "aa2020_pl.zip", "aa000032020.pl", 1, 1, 0, 0, 1, 1),
    ]


def test_files_and_corrections_are_listed(spark, base):
    files = {row[0]: row for row in found(audit_questions.source_file_inventory(spark, base))}
    assert files["datasets/2020/aa00001.csv"] == ("datasets/2020/aa00001.csv", 2020, "aa", 6, 5, 4, 1, 1, 9, EARLY, LATE, 6)
    assert found(audit_questions.late_corrections(spark, base)) == [(2020, "AA", "0000001", 2, EARLY, LATE, 1500, 1600, 100)]


def test_places_fall_into_bands_and_ranks(spark, base):
    assert found(geography_questions.place_size_bands(spark, base)) == [
        (2020, "AA", "0000002", "Añil", 1000, "1000-100000"),
        (2020, "AA", "0000003", "Brea", 100001, "over 100000"),
    ]
    assert found(geography_questions.largest_places(spark, base)) == [
        (2020, "AA", 1, "0000003", "Brea", 100001),
        (2020, "AA", 2, "0000002", "Añil", 1000),
        (2020, "AA", 3, "0000004", "Cala", 999),
    ]


def test_the_centre_is_weighted_by_people(spark, base):
    assert found(geography_questions.population_center(spark, base)) == [(2020, "AA", 40, 11.0, -22.0)]


def test_changes_are_ranked_over_complete_areas(spark, base):
    assert found(panel_questions.top_period_change(spark, base)) == [(1, "AA", 1000, 300, 300, 600), (2, "BB", 500, -100, 50, -50)]


def test_diversity_of_a_half_and_two_quarters(spark, base):
    row = measure_questions.diversity_index(spark, base).where("period = 2020 AND stusab = 'AA'").first()
    assert tuple(row) == (2020, "AA", pytest.approx(0.625), "P0020002", pytest.approx(0.5))


def test_shares_of_adults_housing_and_group_quarters(spark, base):
    adults = segment_questions.adult_share(spark, base).where("period = 2020")
    assert found(adults) == [(2020, "AA", 1200, 1600, 0.75), (2020, "BB", None, 450, None)]
    assert found(segment_questions.housing_occupancy_2020(spark, base)) == [("AA", 80, 60, 20, 0.25)]
    assert found(segment_questions.group_quarters_2020(spark, base)) == [("AA", 16, 10, 6, 0.01)]


def test_counties_keep_their_code_through_all_periods(spark, base, tmp_path):
    layouts = spark.read.parquet(f"{base}/record_layouts.parquet").where("layout_id = 'geo_2020'").orderBy("position").collect()
    layout = [row.field_name.strip("\ufeff\r").lower() for row in layouts]
    shutil.copytree(base, tmp_path, dirs_exist_ok=True)
    rows = [("AA", "001", 1, 10, "aageo2020.pl"), ("AA", "001", 2, 5, "aageo2020.pl"), ("AA", "003", 3, 7, "aageo2020.pl"), ("NT", "001", 1, 99, "ntgeo2020.npl")]
    lines = [
        ("a.zip", member, i, named(layout, stusab=area, sumlev="050", county=county, logrecno=f"{n:07d}", name=f"County {n}", pop100=pop))
        for i, (area, county, n, pop, member) in enumerate(rows)
    ]
    spark.createDataFrame(lines, "archive string, member string, line_no long, line string").write.parquet(f"{tmp_path}/header_lines.parquet")
    growth = county_questions.county_growth(spark, str(tmp_path))
    none = (None, None, None)
    assert found(growth) == [("AA", "001", "County 1", None, None, 15, *none, 1), ("AA", "003", "County 3", None, None, 7, *none, 2)]


def test_earlier_blocks_count_to_the_nearest_tract(spark, base, tmp_path):
    layouts = geo_layouts(spark.read.parquet(f"{base}/record_layouts.parquet"))
    shutil.copytree(base, tmp_path, dirs_exist_ok=True)
    shutil.rmtree(tmp_path / "geo_lines.parquet")

    def line(period, **values):
        layout = layouts[period]
        if layout.separator:
            return named(layout.names, **values)
        return "".join(str(values.get(name, "")).ljust(width)[:width] for name, width in zip(layout.names, layout.widths))

    # period, area, level, record, population, latitude
    records = [
        (2020, "AA", "140", 1, 50, "+10.0"),
        (2020, "AA", "140", 2, "", "+11.0"),
        (2020, "AA", "140", 3, 9, "+12.0"),
        (2020, "AA", "050", 3, 1000, "+12.0000"),  # a longer line for the same record, which is no tract
        (2020, "AA", "140", 4, 8, ""),
        (2020, "", "140", 5, 7, "+10.0"),
        (2020, "BB", "140", 1, 6, "+10.0"),
        (2000, "AA", "101", 1, 3, "+10.4"),
        (2000, "AA", "101", 1, 3, "+10.4"),  # comes twice
        (2000, "AA", "101", 2, 4, "+10.4"),  # in the same spot
        (2000, "AA", "101", 3, "", "+10.4"),
        (2000, "AA", "050", 4, 100, "+10.4"),
        (2000, "", "101", 5, 2, "+10.0"),
        (2000, "CC", "101", 1, 1, "+10.0"),
        (2010, "BB", "750", 1, 5, "-60.0"),
    ]
    members = {2000: "aageo.upl", 2010: "aageo2010.pl", 2020: "aageo2020.pl"}
    lines = [
        ("a.zip", members[period], i, line(period, stusab=area, sumlev=level, logrecno=f"{n:07d}", pop100=people, intptlat=lat, intptlon="-020.0", tract=f"{n:06d}"))
        for i, (period, area, level, n, people, lat) in enumerate(records)
    ]
    spark.createDataFrame(lines, "archive string, member string, line_no long, line string").write.parquet(f"{tmp_path}/geo_lines.parquet")
    assert set(map(tuple, tract_questions.tract_history(spark, str(tmp_path)).collect())) == {
        ("AA", "0000001", "000001", 7, None, 50),
        ("AA", "0000002", "000002", 0, None, None),
        (None, "0000005", "000005", None, None, 7),
        ("BB", "0000001", "000001", None, 5, 6),
    }
