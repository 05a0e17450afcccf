"""Jobs that write report folders: one header per report, reruns replace."""

from __future__ import annotations

import os

from oracle import rows_equal
from pyspark.sql import functions as F

from decadal.plans import panel_questions, report_runs, rollup_questions
from decadal.plans.export_questions import report_exports
from decadal.sinks import reports


def _parts(folder):
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-"))


def test_population_reports_match_the_questions(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "answers")
    inventory = {r["question"]: r for r in report_runs.population_questions_run(spark, tiny_dir, out).collect()}
    assert {"period_totals", "growth_ranking", "zone_growth", "category_totals"} <= set(inventory)
    assert inventory["growth_ranking"]["rows"] == panel_questions.growth_ranking(spark, tiny_dir).count()
    zones = spark.read.csv(os.path.join(out, "zone_totals"), header=True, inferSchema=True)
    ok, msg = rows_equal(zones.collect(), rollup_questions.zone_totals(spark, tiny_dir).collect())
    assert ok, msg
    report_runs.population_questions_run(spark, tiny_dir, out).collect()
    assert len(_parts(os.path.join(out, "period_totals"))) == 1


def test_exports_give_back_awkward_texts(spark, tmp_path):
    # texts made up for the test
    texts = [None, "", "  ", " a ", 'q"uo"te', '"', "\\", 'a\\"b', "a,b", "l1\nl2", "l1\r\nl2", "ñ", "null", "period"]
    rows = [(i % 2, text, i if i % 3 else None) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "period int, label string, value long")
    for _ in range(2):
        named = reports.export_named_csv(spark, table, str(tmp_path), "counts")
        reports.write_json(table, str(tmp_path / "json"))
        reports.write_csv_in_turn(spark, [table.where(f"period = {p}") for p in (0, 1)], str(tmp_path / "turns"), table.schema)
    for found in (
        reports.read_csv(spark, named, table.schema),
        spark.read.schema(table.schema).json(str(tmp_path / "json")),
        reports.read_csv_in_turn(spark, str(tmp_path / "turns"), table.schema),
    ):
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(rows, key=repr)
    headers = [open(part, encoding="utf-8").read().count("period,label,value") for part in _parts(tmp_path / "turns")]
    assert sorted(headers) == [0, 1]


def test_a_report_without_parts_replaces_the_one_before(spark, tmp_path):
    table = spark.createDataFrame([(1, "old")], "period int, label string")
    path = str(tmp_path / "turns")
    reports.write_csv_in_turn(spark, [table], path, table.schema)
    assert reports.read_csv_in_turn(spark, path, table.schema).count() == 1
    reports.write_csv_in_turn(spark, [], path, table.schema)
    assert reports.read_csv_in_turn(spark, path, table.schema).count() == 0
    assert [open(part, encoding="utf-8").read() for part in _parts(path)] == ["period,label\n"]


def test_exports_of_an_empty_table_are_empty(spark, tiny_dir, tmp_path):
    for name in ("pl_segment1", "area_codes", "measure_labels"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").where(F.lit(name != "pl_segment1")).write.parquet(f"{tmp_path}/{name}.parquet")
    assert report_exports(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
