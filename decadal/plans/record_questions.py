"""One integer for every geographic record, for other tables to refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.operators.numbering import with_index
from decadal.operators.records import RECORD, with_record_number
from decadal.plans.reference_sql import RECORD_NUMBER_SQL
from decadal.sources.tables import read_table


def record_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number all records from 0 in the order of period, area and record number.

    A record counts once, however often it was delivered, so corrections and
    repeated loads don't change any number.
    """
    rows = with_record_number(read_table(spark, base_dir, "pl_segment1").select("period", "stusab", "logrecno"))
    records = rows.where(F.col("lrn").isNotNull()).select(*RECORD).distinct()
    return with_index(records, ["period", "stusab"], "lrn", "record_id").select(
        "period", "stusab", F.col("lrn").alias("logrecno"), "record_id"
    )


RECORD_INDEX_SQL = f"""
SELECT period, stusab, lrn AS logrecno, row_number() OVER (ORDER BY period, stusab, lrn) - 1 AS record_id
FROM (SELECT DISTINCT period, stusab, {RECORD_NUMBER_SQL} AS lrn FROM pl_segment1) WHERE lrn IS NOT NULL"""
