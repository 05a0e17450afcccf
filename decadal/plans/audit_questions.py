"""Audits of raw and ingested inputs: archive members, layouts, segment-1 files
and re-delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.functions.columns import seven_digits
from decadal.operators.records import with_record_number
from decadal.plans.reference_sql import int_sql
from decadal.sources.tables import read_table


def member_audit(lines: DataFrame, source: str) -> DataFrame:
    """Line counts of each ``(archive, member)``: repeats, blanks and line-number range.

    Lines are first grouped by their text within the member, which spreads a
    large member over many tasks by the hash of its lines and removes repeats
    on the map side; the per-member totals are then combined from those groups.
    """
    per_text = lines.groupBy("archive", "member", "line").agg(
        F.count("*").alias("n"), F.min("line_no").alias("lo"), F.max("line_no").alias("hi")
    )
    blank = F.regexp_replace("line", " ", "") == ""
    return per_text.groupBy("archive", "member").agg(
        F.lit(source).alias("source"),
        F.sum("n").alias("lines"),
        F.count("*").alias("distinct_lines"),
        (F.sum("n") - F.count("*")).alias("repeated_lines"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_lines"),
        F.min("lo").alias("min_line_no"),
        F.max("hi").alias("max_line_no"),
    )


def raw_member_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit every raw archive member before ingest."""
    cols = ["source", "archive", "member", "lines", "distinct_lines", "repeated_lines", "blank_lines",
            "min_line_no", "max_line_no"]
    geo = member_audit(read_table(spark, base_dir, "geo_lines"), "geo").select(*cols)
    seg = member_audit(read_table(spark, base_dir, "segment_lines"), "segment").select(*cols)
    return geo.unionByName(seg)


RAW_MEMBER_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{src}' AS source, archive, member, count(*) AS lines, count(DISTINCT line) AS distinct_lines,
       count(*) - count(DISTINCT line) AS repeated_lines,
       count(*) FILTER (WHERE replace(line, ' ', '') = '') AS blank_lines,
       min(line_no) AS min_line_no, max(line_no) AS max_line_no
FROM {tbl} GROUP BY archive, member"""
    for src, tbl in (("geo", "geo_lines"), ("segment", "segment_lines"))
)


def layout_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every file layout: field count, record width and stray marks in names."""
    lay = read_table(spark, base_dir, "record_layouts")
    width = F.col("width_text").try_cast("double")
    return lay.groupBy("layout_id").agg(
        F.any_value("dialect").alias("dialect"),
        F.any_value("period").alias("period"),
        F.any_value("segment").alias("segment"),
        F.count("*").alias("fields"),
        F.when(F.count(width) == F.count("*"), F.sum(width)).cast("bigint").alias("record_width"),
        F.regexp_replace(F.min_by("field_name", "position"), "^\ufeff", "").alias("first_field"),
        F.max(F.col("field_name").startswith("\ufeff")).alias("has_bom"),
        F.max(F.col("field_name").endswith("\r")).alias("has_cr"),
    )


LAYOUT_SUMMARY_SQL = """SELECT layout_id, any_value(dialect) AS dialect, any_value(period) AS period,
       any_value(segment) AS segment, count(*) AS fields,
       CASE WHEN count(TRY_CAST(width_text AS DOUBLE)) = count(*) THEN sum(TRY_CAST(width_text AS DOUBLE))::BIGINT END
         AS record_width,
       regexp_replace(arg_min(field_name, position), '^' || chr(65279), '') AS first_field,
       bool_or(starts_with(field_name, chr(65279))) AS has_bom,
       bool_or(ends_with(field_name, chr(13))) AS has_cr
FROM record_layouts GROUP BY layout_id"""


def source_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit each ingested segment-1 file: rows, records, repeats, corrections, ranges.

    Rows are partitioned once by ``(source_file, record number)``; distinct rows
    (rows agreeing in period, area, record and load time are copies) and
    per-record counts are then taken without another shuffle, and the per-file
    totals are combined on the map side, so one file holding a third of all
    rows is spread over many tasks.
    """
    pl = with_record_number(read_table(spark, base_dir, "pl_segment1"))
    path_period = F.regexp_extract("source_file", r"datasets/([0-9]{4})/", 1).try_cast("int")
    path_stusab = F.regexp_extract("source_file", r"/([^/]*)00001\.csv$", 1)
    pl = pl.select(
        "source_file", "lrn", "period", "stusab", "logrecno", "loaded_at",
        (~F.col("period").eqNullSafe(path_period) | ~F.col("stusab").eqNullSafe(path_stusab)).alias("mismatch"),
    ).repartition("source_file", "lrn")
    rows = pl.groupBy("source_file", "lrn", "period", "stusab", "logrecno", "loaded_at").agg(
        F.count("*").alias("n"), F.max("mismatch").alias("mismatch")
    )
    records = rows.groupBy("source_file", "lrn").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("versions"),
        F.sum(F.when(F.col("mismatch"), F.col("n")).otherwise(0)).alias("mismatched"),
        F.min("loaded_at").alias("first"),
        F.max("loaded_at").alias("last"),
    )
    return records.groupBy("source_file").agg(
        F.any_value(path_period).alias("path_period"),
        F.any_value(path_stusab).alias("path_stusab"),
        F.sum("rows").alias("rows"),
        F.sum("versions").alias("distinct_rows"),
        F.count("lrn").alias("records"),
        F.count(F.when(F.col("lrn").isNotNull() & (F.col("versions") > 1), 1)).alias("corrected_records"),
        F.min("lrn").alias("min_logrecno"),
        F.max("lrn").alias("max_logrecno"),
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
        F.sum("mismatched").alias("mismatched_rows"),
    )


SOURCE_FILE_INVENTORY_SQL = f"""WITH r AS (SELECT *, {int_sql('logrecno')} AS lrn FROM pl_segment1),
d AS (SELECT DISTINCT * FROM r),
per_rec AS (SELECT source_file, lrn, count(*) AS versions FROM d GROUP BY source_file, lrn)
SELECT r.source_file,
       TRY_CAST(nullif(regexp_extract(r.source_file, 'datasets/([0-9]{{4}})/', 1), '') AS INTEGER) AS path_period,
       regexp_extract(r.source_file, '/([^/]*)00001\\.csv$', 1) AS path_stusab,
       count(*) AS rows,
       (SELECT count(*) FROM d WHERE d.source_file = r.source_file) AS distinct_rows,
       count(DISTINCT r.lrn) AS records,
       (SELECT count(*) FROM per_rec p WHERE p.source_file = r.source_file AND p.lrn IS NOT NULL AND p.versions > 1)
         AS corrected_records,
       min(r.lrn) AS min_logrecno, max(r.lrn) AS max_logrecno,
       min(r.loaded_at) AS first_loaded_at, max(r.loaded_at) AS last_loaded_at,
       count(*) FILTER (WHERE r.period IS DISTINCT FROM
                               TRY_CAST(nullif(regexp_extract(r.source_file, 'datasets/([0-9]{{4}})/', 1), '') AS INTEGER)
                           OR r.stusab IS DISTINCT FROM regexp_extract(r.source_file, '/([^/]*)00001\\.csv$', 1))
         AS mismatched_rows
FROM r GROUP BY r.source_file"""


def late_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records re-delivered with different counts, and how their total changed.

    One shuffle by record: distinct versions and the per-record summary are both
    computed within that partitioning.
    """
    pl = with_record_number(read_table(spark, base_dir, "pl_segment1")).where(F.col("lrn").isNotNull())
    pl = pl.select("period", "stusab", "lrn", "logrecno", "loaded_at", "p0010001").repartition(
        "period", "stusab", "lrn"
    )
    versions = pl.groupBy("period", "stusab", "lrn", "logrecno", "loaded_at").agg(
        F.max("p0010001").alias("p0010001")
    )
    rec = versions.groupBy("period", "stusab", "lrn").agg(
        F.count("*").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("p0010001", "loaded_at").alias("first_p0010001"),
        F.max_by("p0010001", "loaded_at").alias("last_p0010001"),
    )
    return rec.where(F.col("versions") > 1).select(
        "period",
        "stusab",
        seven_digits("lrn").alias("logrecno"),
        "versions",
        "first_loaded_at",
        "last_loaded_at",
        "first_p0010001",
        "last_p0010001",
        (F.col("last_p0010001") - F.col("first_p0010001")).alias("change"),
    )


LATE_CORRECTIONS_SQL = f"""WITH r AS (SELECT *, {int_sql('logrecno')} AS lrn FROM pl_segment1),
d AS (SELECT DISTINCT period, stusab, lrn, logrecno, loaded_at, p0010001 FROM r WHERE lrn IS NOT NULL)
SELECT period, stusab, lpad(lrn::VARCHAR, 7, '0') AS logrecno, count(*) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       arg_min_null(p0010001, loaded_at) AS first_p0010001, arg_max_null(p0010001, loaded_at) AS last_p0010001,
       arg_max_null(p0010001, loaded_at) - arg_min_null(p0010001, loaded_at) AS change
FROM d GROUP BY period, stusab, lrn HAVING count(*) > 1"""
