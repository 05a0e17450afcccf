"""Record resolution, panels, roll-ups, categories and sinks on rows built here.

The rows are made up for the tests: a few areas with repeated loads,
re-deliveries, records out of order, record numbers with and without leading
zeros, and areas missing a period or missing from the dimension.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from decadal.operators import growth
from decadal.operators.measures import category_period_table, measure_categories
from decadal.operators.panel import area_values, complete_panel, period_sums
from decadal.operators.records import summary_records
from decadal.operators.rollup import ZONE_RULES, hierarchy_rollup, zone_rule_table, zone_table
from decadal.sinks.reports import append_csv, export_named_csv, write_report

T1 = dt.datetime(2022, 7, 1, 10, 0, 0)
T2 = dt.datetime(2022, 9, 1, 10, 0, 0)
SEG1 = "period int, stusab string, logrecno string, loaded_at timestamp_ntz, p0010001 bigint"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SEG1)


def test_summary_record_is_lowest_number_latest_load(spark):
    rows = _rows(
        spark,
        [
            (2000, "AA", "0000007", T1, 5),
            (2000, "AA", "0000001", T1, 100),
            (2000, "AA", "0000001", T1, 100),  # the same load appended twice
            (2000, "AA", "1", T2, 120),  # re-delivered later, no leading zeros
            (2000, "AA", "0000002", T1, 50),
            (2000, "BB", "0000003", T1, 70),
            (2000, "BB", "x", T1, 999),  # not a record number
            (2010, "BB", "0000004", T1, None),  # summary record without a value
        ],
    )
    got = {(r["period"], r["stusab"]): r for r in summary_records(rows).collect()}
    assert got[(2000, "AA")]["p0010001"] == 120
    assert got[(2000, "AA")]["loaded_at"] == T2
    assert got[(2000, "BB")]["p0010001"] == 70
    assert got[(2010, "BB")]["p0010001"] is None
    assert len(got) == 3


def test_summary_records_ignore_partitioning(spark):
    rows = _rows(spark, [(p, a, f"{i:07d}", T1, 10 * i + p) for p in (2000, 2010) for a in ("AA", "BB") for i in range(1, 40)])
    a = sorted(map(tuple, summary_records(rows).collect()))
    b = sorted(map(tuple, summary_records(rows.repartition(7, "logrecno").orderBy(F.rand(1))).collect()))
    assert a == b


def test_panel_keeps_only_complete_areas_but_totals_count_all(spark):
    rows = _rows(
        spark,
        [(2000, "AA", "1", T1, 10), (2010, "AA", "1", T1, 20), (2020, "AA", "1", T1, 30),
         (2000, "BB", "1", T1, 5), (2020, "BB", "1", T1, 7),
         (2000, "CC", "1", T1, 1), (2010, "CC", "1", T1, None), (2020, "CC", "1", T1, 2)],
    )
    values = area_values(rows)
    assert [r["stusab"] for r in complete_panel(values).collect()] == ["AA"]
    assert tuple(period_sums(values).first()) == (16, 20, 39)


def test_backtest_sides_overlap_with_few_areas(spark):
    panel = spark.createDataFrame(
        [("AA", 10, 20, 30), ("BB", 10, 20, 25), ("CC", 10, 12, 20)],
        "stusab string, pop2000 bigint, pop2010 bigint, pop2020 bigint",
    )
    rows = growth.backtest_extremes(panel).collect()
    worst = [r["stusab"] for r in rows if r["side"] == "worst"]
    best = [r["stusab"] for r in rows if r["side"] == "best"]
    assert worst == ["CC", "BB", "AA"] and best == ["AA", "BB", "CC"]


def _areas(spark):
    return spark.createDataFrame(
        [("AA", "Alpha", "01", "Northern", "North One"),
         ("BB", "Beta", "02", "Eastern", "East One"),
         ("CC", "Añasco", "03", "Southern", "Gulf Coast"),
         ("DD", "Delta", "04", "Southern", "River Delta")],
        "area_code string, area_name string, fips string, region string, division string",
    )


def test_zone_without_members_is_a_row_of_nulls(spark):
    values = spark.createDataFrame(
        [(2000, "AA", 10), (2010, "AA", 11), (2020, "AA", 12), (2000, "CC", 5), (2020, "CC", None)],
        "period int, stusab string, value bigint",
    )
    z = {r["zone"]: r for r in zone_table(values, _areas(spark), zone_rule_table(spark)).collect()}
    assert set(z) == {r[0] for r in ZONE_RULES}
    assert (z["Northern"]["pop2000"], z["Northern"]["pop2020"]) == (10, 12)
    assert (z["Gulf"]["pop2000"], z["Gulf"]["pop2010"], z["Gulf"]["pop2020"]) == (5, None, None)
    assert (z["Western"]["pop2000"], z["Western"]["pop2010"], z["Western"]["pop2020"]) == (None, None, None)


def test_hierarchy_counts_unknown_areas_only_in_area_and_all(spark):
    values = spark.createDataFrame(
        [(2000, "AA", 10), (2000, "CC", 5), (2000, "DD", 7), (2000, "ZZ", 100)],
        "period int, stusab string, value bigint",
    )
    rows = hierarchy_rollup(values, _areas(spark)).collect()
    by = {(r["level"], r["region"], r["division"], r["stusab"]): (r["total"], r["areas"]) for r in rows}
    assert by[("all", None, None, None)] == (122, 4)
    assert by[("region", "Southern", None, None)] == (12, 2)
    assert by[("area", None, None, "ZZ")] == (100, 1)
    assert by[("division", "Southern", "Gulf Coast", None)] == (5, 1)
    assert sum(1 for k in by if k[0] == "region") == 2


def test_categories_overlap_but_never_double_count(spark):
    labels = spark.createDataFrame(
        [("P0020002", 2, "P2", 2, "  Hispanic or Latino"),
         ("P0020005", 2, "P2", 5, "    Alpine"),
         ("P0020011", 2, "P2", 11, "      Alpine; Coastal"),
         ("P0020012", 2, "P2", 12, "      Alpine; Alpine Native"),
         (None, 2, "P2", 1, "P2. HISPANIC OR LATINO [73]")],
        "item_code string, segment int, table_code string, seq bigint, label string",
    )
    measures = ["p0020002", "p0020005", "p0020011", "p0020012"]
    cats = sorted(map(tuple, measure_categories(labels, measures).collect()))
    assert cats == [("P0020002", "Hispanic"), ("P0020005", "Alpine"), ("P0020011", "Alpine"),
                    ("P0020011", "Coastal"), ("P0020012", "Alpine"), ("P0020012", "Native")]
    summary = spark.createDataFrame(
        [(2000, "AA", 1, 2, 3, 4), (2000, "BB", 10, 20, 30, 40), (2010, "AA", 100, 200, 300, 400)],
        "period int, stusab string, p0020002 bigint, p0020005 bigint, p0020011 bigint, p0020012 bigint",
    )
    t = {r["category"]: r for r in category_period_table(summary, labels, measures).collect()}
    assert (t["Alpine"]["pop2000"], t["Alpine"]["pop2010"], t["Alpine"]["pop2020"]) == (99, 900, None)
    assert t["Coastal"]["pop2000"] == 33 and t["Native"]["pop2010"] == 400 and t["Hispanic"]["pop2000"] == 11
    assert t["Prairie"]["pop2000"] is None


def test_reports_have_one_header_after_rerun(spark, tmp_path):
    df = spark.range(0, 100, numPartitions=4).withColumn("name", F.concat(F.lit("Añasco "), F.col("id")))
    path = str(tmp_path / "report")
    write_report(df, path)
    write_report(df, path)
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(path, parts[0]), encoding="utf-8").read().splitlines()
    assert text[0] == "id,name" and len(text) == 101 and "Añasco 5" in text[6]
    back = spark.read.csv(path, header=True)
    assert back.count() == 100


def test_append_then_reset(spark, tmp_path):
    df = spark.range(3)
    path = str(tmp_path / "appended")
    append_csv(df, path, reset=True)
    append_csv(df, path)
    assert spark.read.csv(path, header=True).count() == 6
    append_csv(df, path, reset=True)
    assert spark.read.csv(path, header=True).count() == 3


def test_export_named_csv_replaces_file(spark, tmp_path):
    folder = str(tmp_path / "exports")
    os.makedirs(folder)
    export_named_csv(spark, spark.range(5), folder, "ids")
    target = export_named_csv(spark, spark.range(7), folder, "ids")
    assert target.endswith("ids.csv")
    assert sorted(os.listdir(folder)) == ["ids.csv"] or all(not f.startswith("_staging") for f in os.listdir(folder) if f != "ids.csv")
    lines = open(os.path.join(folder, "ids.csv")).read().splitlines()
    assert lines[0] == "id" and len(lines) == 8


def test_hierarchy_check_reports_only_latest_versions(spark, tmp_path):
    from decadal.plans.measure_questions import measure_hierarchy_check
    from decadal.sources.tables import SEGMENT1_MEASURES

    def row(logrecno, loaded_at, bad):
        counts = {m: 0 for m in SEGMENT1_MEASURES}
        counts.update(p0010001=10, p0010003=10, p0020001=10, p0020002=4, p0020003=6, p0020005=6)
        if bad:
            counts["p0010003"] = 9  # a keying error: the leaves no longer add up to the total
        return ("datasets/2010/xx00001.csv", 2010, "PLST", "XX", "000", "01", logrecno, loaded_at,
                *[counts[m] for m in SEGMENT1_MEASURES])

    schema = ", ".join(
        ["source_file string", "period int", "fileid string", "stusab string", "chariter string", "cifsn string",
         "logrecno string", "loaded_at timestamp_ntz", *(f"{m} bigint" for m in SEGMENT1_MEASURES)]
    )
    # made-up records: 1 was wrong, then corrected; 2 is wrong in its latest version
    rows = [row("0000001", T1, True), row("0000001", T2, False), row("0000002", T1, False), row("0000002", T2, True)]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, schema).write.parquet(str(folder / "pl_segment1.parquet"))
    got = [tuple(r) for r in measure_hierarchy_check(spark, str(folder)).collect()]
    assert got == [(2010, "XX", "0000002", "p1_total", 10, 9)]
