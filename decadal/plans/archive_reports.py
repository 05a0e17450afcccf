"""From zipped archives to reports: ingest, snapshots, and the answers drawn from them.

Each step stores its result in the shared folder and the next one reads it from
there: typed records, converted files by period and area, one snapshot of all areas
per period, and the reports. A run replaces what an earlier one stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.config import output_dir
from decadal.functions.columns import pct_change
from decadal.operators.forecast import forecast_one
from decadal.plans.archive_questions import ingest_segment1
from decadal.plans.county_questions import headers
from decadal.plans.report_runs import answers_from, write_answers
from decadal.plans.snapshot_build import snapshot_frame
from decadal.sinks.reports import write_table
from decadal.sources.segment_files import read_segment1_files, write_segment1_files
from decadal.sources.snapshots import name_snapshots
from decadal.sources.tables import read_table

# Areas of the national file, which repeats every area and isn't one itself.
NATIONAL = "NT"
AREA_LEVEL, NATION_LEVEL = "040", "010"

# Asked of the named snapshots: every area with a value in any period.
AREA_VALUES_QUERY = """
SELECT stusab,
       coalesce(a.area_name, b.area_name, c.area_name) AS area_name,
       coalesce(a.region, b.region, c.region) AS region,
       coalesce(a.division, b.division, c.division) AS division,
       a.p0010001 AS pop2000, b.p0010001 AS pop2010, c.p0010001 AS pop2020
FROM snapshot_2000 a FULL JOIN snapshot_2010 b USING (stusab) FULL JOIN snapshot_2020 c USING (stusab)
WHERE coalesce(a.p0010001, b.p0010001, c.p0010001) IS NOT NULL"""


def store_snapshots(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Take the archives through ingest to one stored snapshot of all areas per period, and name the snapshots for SQL."""
    records = ingest_segment1(spark, base_dir, root).where(F.col("stusab") != NATIONAL)
    write_segment1_files(records, root)
    segment1 = read_segment1_files(spark, f"{root}/datasets", file_glob="*.csv")
    snapshots = snapshot_frame(segment1, read_table(spark, base_dir, "area_codes"))
    write_table(snapshots, f"{root}/snapshots", "period")
    name_snapshots(spark, f"{root}/snapshots", snapshots.schema)
    return spark.table("snapshots")


def archive_reports_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer all population questions from the zipped archives, and return each area's values, growth and forecasts.

    Writes a report for each question, and the forecasts of all three models for
    the areas and for their total, below ``reports``. The returned forecasts add
    the mean of the last two changes at each step.
    """
    root = out_dir or output_dir(spark, base_dir, "archives")
    snapshots = store_snapshots(spark, base_dir, root)
    answers = answers_from(snapshots, read_table(spark, base_dir, "area_codes"), read_table(spark, base_dir, "measure_labels"))
    write_answers(answers, f"{root}/reports")
    areas = spark.sql(AREA_VALUES_QUERY).withColumn("growth", pct_change("pop2000", "pop2020"))
    columns = ["stusab", "area_name", "region", "division", "pop2000", "pop2010", "pop2020", "growth", "pop2030", "pop2040", "pop2050"]
    return forecast_one(areas, "slope").select(*columns)


def national_reconcile(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare every area's total with what the national file says of it, and their sum with the nation's.

    Counts come from the archives and levels from the geographic headers; a
    record must be in both. One pass adds each area's record to its own row and
    to the period's row ``all``.
    """
    counts = ingest_segment1(spark, base_dir, out_dir).select("period", "stusab", F.col("logrecno").cast("bigint").alias("lrn"), "p0010001")
    levels = headers(spark, base_dir, "header_lines", ["sumlev", "state"], national=True).select("period", "stusab", "lrn", "sumlev", "state")
    national = F.col("stusab") == NATIONAL
    area = (F.col("sumlev") == AREA_LEVEL) & F.col("state").isNotNull()
    nation = (F.col("sumlev") == NATION_LEVEL) & national
    matched = counts.join(levels.where(area | nation), ["period", "stusab", "lrn"])
    rows = matched.select(
        "period",
        F.explode(F.array(F.when(area, F.col("state")), F.lit("all"))).alias("row"),
        F.when(area & ~national, F.col("p0010001")).alias("own"),
        F.when(area & national, F.col("p0010001")).alias("of_area"),
        F.when(nation, F.when(~area, F.col("p0010001"))).alias("of_nation"),
    )
    sums = rows.where(F.col("row").isNotNull()).groupBy("period", F.col("row").alias("state")).agg(
        F.sum("own").alias("own_total"),
        F.when(F.col("state") == "all", F.sum("of_nation")).otherwise(F.sum("of_area")).alias("national_total"),
    )
    return sums.withColumn("difference", F.col("own_total") - F.col("national_total"))
