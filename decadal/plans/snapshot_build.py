"""Build and store one area-level snapshot per period.

Each row is an area's summary record for a period, with every segment-1
measure, enriched with the area's name, code, region and division. Areas of
the dimension without records in a period are kept with null measures, and
areas with records but missing from the dimension keep their own code, so no
area is lost on either side. The snapshot is written partitioned by period
(later reads prune whole decades) and replaced on every run; the function
returns the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.config import PERIODS, output_dir
from decadal.operators.records import summary_records
from decadal.plans.reference_sql import SUMMARY_CTE_SQL
from decadal.sinks.reports import write_table
from decadal.sources.tables import SEGMENT1_MEASURES, read_table

SNAPSHOT_COLUMNS = [
    "period",
    "stusab",
    "area_name",
    "fips",
    "region",
    "division",
    "logrecno",
    "loaded_at",
    *SEGMENT1_MEASURES,
]


def snapshot_frame(segment1: DataFrame, areas: DataFrame) -> DataFrame:
    """The snapshot rows of every period with records, and of the panel's periods, before writing."""
    summary = summary_records(segment1, SEGMENT1_MEASURES)
    delivered = segment1.where(F.col("period").isNotNull()).select("period").distinct().collect()
    periods = sorted({*PERIODS, *(row.period for row in delivered)})
    # one dimension row per period, by exploding a literal list: no join needed
    dim = areas.select(
        F.explode(F.array(*[F.lit(p) for p in periods])).alias("period"),
        F.col("area_code").alias("stusab"),
        "area_name",
        "fips",
        "region",
        "division",
    )
    return dim.join(summary, ["period", "stusab"], "full").select(*SNAPSHOT_COLUMNS)


def snapshot_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-period snapshot table and return it as stored."""
    path = f"{out_dir or output_dir(spark, base_dir, 'tables')}/snapshots"
    snap = snapshot_frame(read_table(spark, base_dir, "pl_segment1"), read_table(spark, base_dir, "area_codes"))
    write_table(snap, path, "period")
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


SNAPSHOT_TABLE_SQL = f"""WITH {SUMMARY_CTE_SQL},
dim AS (SELECT p.period, a.* FROM area_codes a, (VALUES {", ".join(f"({p})" for p in PERIODS)}) p(period))
SELECT coalesce(d.period, s.period) AS period, coalesce(d.area_code, s.stusab) AS stusab,
       d.area_name, d.fips, d.region, d.division, s.logrecno, s.loaded_at,
       {", ".join(f"s.{m}" for m in SEGMENT1_MEASURES)}
FROM dim d FULL OUTER JOIN (SELECT * FROM summary WHERE period IN ({", ".join(str(p) for p in PERIODS)})) s
  ON d.period = s.period AND d.area_code = s.stusab"""
