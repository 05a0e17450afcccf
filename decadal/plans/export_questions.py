"""Exports of the labelled area counts in the formats that other tools read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.config import output_dir
from decadal.plans.measure_questions import SNAPSHOT_LONG_SQL, snapshot_long
from decadal.sinks.reports import export_named_csv, read_csv, read_csv_in_turn, write_csv_in_turn, write_json


def report_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled area counts in three formats, and return what each gives back.

    ``area_counts.csv`` is one file with a header, ``json`` a folder of JSON
    Lines, and ``csv_append`` a CSV report that gets the periods one after
    another. The counts have a row per period, area and measure, however many
    records were delivered. A second run replaces the first.
    """
    folder = out_dir or output_dir(spark, base_dir, "exports")
    report = snapshot_long(spark, base_dir).checkpoint()
    periods = [row.period for row in report.select("period").distinct().orderBy("period").collect()]
    named = export_named_csv(spark, report, folder, "area_counts")
    write_json(report, f"{folder}/json")
    parts = [report.where(F.col("period").eqNullSafe(p)) for p in periods]
    write_csv_in_turn(spark, parts, f"{folder}/csv_append", report.schema)
    read_back = {
        "csv": read_csv(spark, named, report.schema),
        "json": spark.read.schema(report.schema).json(f"{folder}/json"),
        "csv_append": read_csv_in_turn(spark, f"{folder}/csv_append", report.schema),
    }
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("format"), "*") for name, rows in read_back.items()])


REPORT_EXPORTS_SQL = f"""
SELECT f.format, r.* FROM (VALUES ('csv'), ('json'), ('csv_append')) f(format) CROSS JOIN ({SNAPSHOT_LONG_SQL}) r"""
