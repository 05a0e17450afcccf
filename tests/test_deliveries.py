"""New deliveries within one session: replaced tables, new periods, long record numbers, unknown members."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from decadal.functions.columns import member_period, rounded_quotient, seven_digits
from decadal.plans import ingest_questions, panel_questions, snapshot_build, stream_questions
from decadal.sources.tables import SEGMENT1_MEASURES


def _write_segment1(spark, base, totals, parts=1):
    """Summary records made up for the test: ``{(period, area): total}``."""
    when = datetime.datetime(2022, 8, 1)
    rows = [(p, a, "0000001", when, "x", v) for (p, a), v in totals.items()]
    schema = "period int, stusab string, logrecno string, loaded_at timestamp_ntz, source_file string, p0010001 bigint"
    df = spark.createDataFrame(rows, schema)
    others = {m: F.lit(0).cast("bigint") for m in SEGMENT1_MEASURES if m != "p0010001"}
    df.withColumns(others).repartition(parts).write.mode("overwrite").parquet(f"{base}/pl_segment1.parquet")


FIRST = {(2000, "AA"): 10, (2010, "AA"): 20, (2020, "AA"): 30}
SECOND = {**FIRST, (2000, "BB"): 1, (2010, "BB"): 2, (2020, "BB"): 3}


def test_totals_follow_a_replaced_table(spark, tmp_path):
    for totals, want in ((FIRST, (10, 20, 30)), (SECOND, (11, 22, 33))):
        _write_segment1(spark, tmp_path, totals, parts=3)
        assert tuple(panel_questions.period_totals(spark, str(tmp_path)).first())[:3] == want
        spark.catalog.refreshByPath(str(tmp_path))


def test_running_totals_read_folder_tables_and_replaced_ones(spark, tmp_path):
    for totals, want in ((FIRST, {10, 20, 30}), (SECOND, {11, 22, 33})):
        _write_segment1(spark, tmp_path, totals, parts=3)
        assert set(stream_questions.running_period_totals_stream(spark, str(tmp_path)).first()) == want


def test_snapshot_keeps_new_periods(spark, tmp_path):
    _write_segment1(spark, tmp_path, {**FIRST, (2030, "AA"): 40})
    areas = [("AA", "Alpha", "01", "North", "Upper")]
    spark.createDataFrame(areas, "area_code string, area_name string, fips string, region string, division string").write.parquet(
        f"{tmp_path}/area_codes.parquet"
    )
    rows = snapshot_build.snapshot_table(spark, str(tmp_path)).select("period", "p0010001").collect()
    assert {tuple(r) for r in rows} == {(2000, 10), (2010, 20), (2020, 30), (2030, 40)}


def test_columns_keep_long_numbers_national_members_and_plain_zero(spark):
    row = spark.range(1).select(
        seven_digits(F.lit(12345678)).alias("long"),
        seven_digits(F.lit(12)).alias("short"),
        member_period(F.lit("nt000012020.npl")).alias("national"),
        rounded_quotient(F.lit(-1), F.lit(10_000)).alias("zero"),
    ).first()
    assert (row.long, row.short, row.national) == ("12345678", "0000012", 2020)
    assert str(row.zero) == "0.0"


def test_lines_of_unknown_members_are_quarantined(spark, sf_dir, tmp_path):
    source = tmp_path / "in"
    for name in ("record_layouts", "geo_lines", "segment_lines"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").limit(2000 if name != "record_layouts" else 10**6).write.parquet(f"{source}/{name}.parquet")
    unknown = spark.createDataFrame([("zz.zip", "notes.txt", 1, "no record")], "archive string, member string, line_no bigint, line string")
    unknown.write.mode("append").parquet(f"{source}/geo_lines.parquet")
    rows = ingest_questions.ingest_all_files(spark, str(source), str(tmp_path / "out")).collect()
    lost = {r.layout_id: r for r in rows}["unrecognised"]
    assert lost.quarantined == 1
    assert spark.read.parquet(lost.path).first().member == "notes.txt"


def test_streams_start_anew_when_a_later_file_was_replaced(spark, tmp_path):
    first, second = tmp_path / "one", tmp_path / "two"
    for folder, totals in ((first, {(2000, "AA"): 10}), (second, {(2000, "BB"): 5})):
        _write_segment1(spark, folder, totals)
    stream = tmp_path / "in" / "pl_segment1.parquet"
    stream.mkdir(parents=True)

    def deliver(source, name):
        part = next((source / "pl_segment1.parquet").glob("part-*"))
        (stream / name).write_bytes(part.read_bytes())

    def total():
        return stream_questions.running_period_totals_stream(spark, str(tmp_path / "in")).first().pop2000

    deliver(first, "a.parquet")
    assert total() == 10
    deliver(second, "b.parquet")
    assert total() == 15
    _write_segment1(spark, second, {(2000, "BB"): 7})
    deliver(second, "b.parquet")
    assert total() == 17 and total() == 17
    _write_segment1(spark, second, {(2000, "CC"): 1})
    deliver(second, "b.parquet")
    assert total() == 11
