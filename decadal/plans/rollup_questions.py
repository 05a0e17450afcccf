"""Questions that place areas in the geographic hierarchy: zones, divisions,
regions, the aligned panel and coverage of the area dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.config import PERIODS
from decadal.functions.columns import pct_change
from decadal.operators.growth import linear_backtest, ranked, top
from decadal.operators.panel import complete_panel
from decadal.operators.rollup import (
    division_table,
    hierarchy_rollup as rollup_levels,
    with_decade_growth,
    zone_rule_table,
    zone_table,
)
from decadal.plans.panel_questions import values
from decadal.plans.reference_sql import SUMMARY_CTE_SQL, pct_sql
from decadal.sources.tables import read_table


def _areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "area_codes")


def zone_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population of the five zones per period; a zone without values is a row of nulls."""
    return zone_table(values(spark, base_dir), _areas(spark, base_dir), zone_rule_table(spark)).select(
        "zone", "pop2000", "pop2010", "pop2020"
    )


ZONE_SUMS_CTE_SQL = """
zones(zone, level, member) AS (VALUES
  ('Northern', 'region', 'Northern'), ('Eastern', 'region', 'Eastern'), ('Western', 'region', 'Western'),
  ('Gulf', 'division', 'Gulf Coast'), ('Inland South', 'division', 'River Delta'),
  ('Inland South', 'division', 'Southern Upland')),
zone_members AS (
  SELECT DISTINCT z.zone, a.area_code AS stusab FROM zones z JOIN area_codes a
    ON (z.level = 'region' AND a.region = z.member) OR (z.level = 'division' AND a.division = z.member)),
zone_sums AS (
  SELECT z.zone,
         sum(CASE WHEN v.period = 2000 THEN v.value END)::BIGINT AS pop2000,
         sum(CASE WHEN v.period = 2010 THEN v.value END)::BIGINT AS pop2010,
         sum(CASE WHEN v.period = 2020 THEN v.value END)::BIGINT AS pop2020
  FROM (SELECT DISTINCT zone FROM zones) z
  LEFT JOIN zone_members m ON m.zone = z.zone
  LEFT JOIN vals v ON v.stusab = m.stusab
  GROUP BY z.zone)"""

ZONE_TOTALS_SQL = f"""WITH {SUMMARY_CTE_SQL}, {ZONE_SUMS_CTE_SQL}
SELECT zone, pop2000, pop2010, pop2020 FROM zone_sums"""


def zone_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone growth per decade and overall, fastest recent growth first."""
    z = with_decade_growth(
        zone_table(values(spark, base_dir), _areas(spark, base_dir), zone_rule_table(spark))
    )
    return ranked(z, F.col("pop2010_2020").desc_nulls_last(), F.col("zone").asc()).select(
        "zone", "pop2000", "pop2010", "pop2000_2010", "pop2020", "pop2010_2020", "pop2000_2020", "rank"
    )


ZONE_GROWTH_SQL = f"""WITH {SUMMARY_CTE_SQL}, {ZONE_SUMS_CTE_SQL},
g AS (SELECT zone, pop2000, pop2010, {pct_sql('pop2000', 'pop2010')} AS pop2000_2010, pop2020,
             {pct_sql('pop2010', 'pop2020')} AS pop2010_2020, {pct_sql('pop2000', 'pop2020')} AS pop2000_2020
      FROM zone_sums)
SELECT *, row_number() OVER (ORDER BY pop2010_2020 DESC NULLS LAST, zone)::INTEGER AS rank FROM g"""


def division_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division of the dimension: population per period and growth."""
    d = with_decade_growth(division_table(values(spark, base_dir), _areas(spark, base_dir)))
    return d.select(
        "region", "division", "pop2000", "pop2010", "pop2020", "pop2000_2010", "pop2010_2020", "pop2000_2020"
    )


DIVISION_GROWTH_SQL = f"""WITH {SUMMARY_CTE_SQL},
d AS (
  SELECT a.region, a.division,
         sum(CASE WHEN v.period = 2000 THEN v.value END)::BIGINT AS pop2000,
         sum(CASE WHEN v.period = 2010 THEN v.value END)::BIGINT AS pop2010,
         sum(CASE WHEN v.period = 2020 THEN v.value END)::BIGINT AS pop2020
  FROM area_codes a LEFT JOIN vals v ON v.stusab = a.area_code
  GROUP BY a.region, a.division)
SELECT region, division, pop2000, pop2010, pop2020, {pct_sql('pop2000', 'pop2010')} AS pop2000_2010,
       {pct_sql('pop2010', 'pop2020')} AS pop2010_2020, {pct_sql('pop2000', 'pop2020')} AS pop2000_2020
FROM d"""


def hierarchy_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per period at area, division, region and overall level."""
    return rollup_levels(values(spark, base_dir), _areas(spark, base_dir))


HIERARCHY_ROLLUP_SQL = f"""WITH {SUMMARY_CTE_SQL},
v AS (SELECT v.period, v.stusab, v.value, a.region, a.division
      FROM vals v LEFT JOIN area_codes a ON a.area_code = v.stusab WHERE v.value IS NOT NULL)
SELECT period, 'area' AS level, region, division, stusab, sum(value)::BIGINT AS total, count(*) AS areas
  FROM v GROUP BY period, region, division, stusab
UNION ALL
SELECT period, 'division', region, division, NULL, sum(value)::BIGINT, count(*)
  FROM v WHERE region IS NOT NULL GROUP BY period, region, division
UNION ALL
SELECT period, 'region', region, NULL, NULL, sum(value)::BIGINT, count(*)
  FROM v WHERE region IS NOT NULL GROUP BY period, region
UNION ALL
SELECT period, 'all', NULL, NULL, NULL, sum(value)::BIGINT, count(*) FROM v GROUP BY period"""


def aligned_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per complete area, with its region and division."""
    areas = _areas(spark, base_dir).select(F.col("area_code").alias("stusab"), "region", "division")
    return (
        complete_panel(values(spark, base_dir))
        .join(areas, "stusab", "left")
        .select("stusab", "region", "division", "pop2000", "pop2010", "pop2020")
    )


ALIGNED_PANEL_SQL = f"""WITH {SUMMARY_CTE_SQL}
SELECT p.stusab, a.region, a.division, p.pop2000, p.pop2010, p.pop2020
FROM panel p LEFT JOIN area_codes a ON a.area_code = p.stusab"""


def area_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which areas have a usable value per period, and which codes the dimension lacks."""
    v = values(spark, base_dir)
    flags = v.groupBy("stusab").agg(
        *[F.max(F.when(F.col("period") == p, F.col("value").isNotNull())).alias(f"has{p}") for p in PERIODS]
    )
    dim = _areas(spark, base_dir).select(F.col("area_code").alias("stusab"), F.lit(True).alias("in_dimension"))
    out = dim.join(flags, "stusab", "full")
    has = [F.coalesce(F.col(f"has{p}"), F.lit(False)).alias(f"has{p}") for p in PERIODS]
    out = out.select("stusab", F.coalesce("in_dimension", F.lit(False)).alias("in_dimension"), *has)
    complete = F.col("has2000") & F.col("has2010") & F.col("has2020")
    return out.withColumn("complete", complete)


AREA_COVERAGE_SQL = f"""WITH {SUMMARY_CTE_SQL},
codes AS (SELECT area_code AS stusab FROM area_codes UNION SELECT stusab FROM pl_segment1),
f AS (SELECT stusab,
             bool_or(period = 2000 AND value IS NOT NULL) AS has2000,
             bool_or(period = 2010 AND value IS NOT NULL) AS has2010,
             bool_or(period = 2020 AND value IS NOT NULL) AS has2020
      FROM vals GROUP BY stusab)
SELECT c.stusab, c.stusab IN (SELECT area_code FROM area_codes) AS in_dimension,
       coalesce(f.has2000, false) AS has2000, coalesce(f.has2010, false) AS has2010,
       coalesce(f.has2020, false) AS has2020,
       coalesce(f.has2000, false) AND coalesce(f.has2010, false) AND coalesce(f.has2020, false) AS complete
FROM codes c LEFT JOIN f USING (stusab)"""


def backtest_error_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and worst linear back-test error within each region."""
    areas = _areas(spark, base_dir).select(F.col("area_code").alias("stusab"), "region")
    bt = linear_backtest(complete_panel(values(spark, base_dir))).join(areas, "stusab")
    return bt.groupBy("region").agg(
        F.count("*").alias("areas"),
        F.avg("difference").alias("mean_difference"),
        F.max("difference").alias("max_difference"),
        F.min_by("stusab", F.struct((-F.col("difference")).alias("d"), F.col("stusab").alias("s"))).alias("worst_stusab"),
    )


BACKTEST_ERROR_BY_REGION_SQL = f"""WITH {SUMMARY_CTE_SQL},
lb AS (SELECT p.stusab, a.region, abs(2 * pop2010 - pop2000 - pop2020)::DOUBLE / pop2020::DOUBLE * 100.0 AS difference
       FROM panel p JOIN area_codes a ON a.area_code = p.stusab WHERE pop2020 <> 0)
SELECT region, count(*) AS areas, avg(difference) AS mean_difference, max(difference) AS max_difference,
       arg_min(stusab, (-difference, stusab)) AS worst_stusab
FROM lb GROUP BY region"""


def top_growth_per_region(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Within each region, the ``k`` fastest-growing areas over the whole span."""
    areas = _areas(spark, base_dir).select(F.col("area_code").alias("stusab"), "region")
    g = (
        complete_panel(values(spark, base_dir))
        .join(areas, "stusab")
        .select("region", "stusab", pct_change("pop2000", "pop2020").alias("growth"))
        .where(F.col("growth").isNotNull())
    )
    return top(g, k, F.col("growth").desc(), F.col("stusab").asc(), partition=["region"]).select(
        "region", "rank", "stusab", "growth"
    )


TOP_GROWTH_PER_REGION_SQL = f"""WITH {SUMMARY_CTE_SQL},
g AS (SELECT a.region, p.stusab, {pct_sql('pop2000', 'pop2020')} AS growth
      FROM panel p JOIN area_codes a ON a.area_code = p.stusab),
r AS (SELECT region, row_number() OVER (PARTITION BY region ORDER BY growth DESC, stusab)::INTEGER AS rank,
             stusab, growth FROM g WHERE growth IS NOT NULL)
SELECT * FROM r WHERE rank <= 3"""
