"""Questions over geographic header records: summary levels, places, blocks,
population centres and reconciliation with segment 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.functions.columns import seven_digits
from decadal.operators.geo import (
    largest_per_area,
    size_band,
)
from decadal.operators.records import latest_records
from decadal.plans.reference_sql import geo_cte_sql, int_sql
from decadal.sources.geography import BLOCK_LEVELS, PLACE_LEVEL, geography_records
from decadal.sources.tables import read_table


def _geo(spark: SparkSession, base_dir: str, fields, periods=None) -> DataFrame:
    return geography_records(
        read_table(spark, base_dir, "geo_lines"), read_table(spark, base_dir, "record_layouts"), fields, periods
    )


def summary_level_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and summed population per area, period and summary level."""
    g = _geo(spark, base_dir, ["sumlev", "pop100"])
    return g.groupBy("period", "stusab", "sumlev").agg(
        F.count("*").alias("records"), F.sum("pop100").alias("pop100")
    )


def block_size_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of blocks per area, period and population band."""
    g = _geo(spark, base_dir, ["sumlev", "pop100"]).where(F.col("sumlev").isin(*BLOCK_LEVELS))
    bands = [(0, 0, "0"), (1, 9, "1-9"), (10, 99, "10-99"), (100, 999, "100-999"), (1000, None, "1000+")]
    return g.withColumn("band", size_band("pop100", bands)).groupBy("period", "stusab", "band").agg(
        F.count("*").alias("blocks")
    )


def approx_median_block_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median block population per area and period.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so even an area holding a third of all blocks is summarised
    without gathering its rows; rank error is at most ``n / 10000``.
    """
    g = _geo(spark, base_dir, ["sumlev", "pop100"]).where(F.col("sumlev").isin(*BLOCK_LEVELS))
    return g.groupBy("period", "stusab").agg(
        F.count("*").alias("blocks"),
        F.percentile_approx("pop100", 0.5, 10000).alias("median_pop"),
    )


def approx_distinct_place_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct place names per period (HyperLogLog++, 1 % error)."""
    g = _geo(spark, base_dir, ["sumlev", "name", "pop100"]).where(F.col("sumlev") == PLACE_LEVEL)
    return g.groupBy("period").agg(
        F.approx_count_distinct("name", 0.01).cast("double").alias("distinct_names"),
        F.count("*").alias("places"),
    )


def approx_place_size_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of place population per period."""
    g = _geo(spark, base_dir, ["sumlev", "pop100"]).where(F.col("sumlev") == PLACE_LEVEL)
    q = g.groupBy("period").agg(
        F.count("*").alias("places"),
        F.percentile_approx("pop100", [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return q.select("period", "places", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def largest_places(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most populous places of each area in each period."""
    g = _geo(spark, base_dir, ["sumlev", "name", "pop100", "logrecno"]).where(F.col("sumlev") == PLACE_LEVEL)
    top = largest_per_area(g, k, ["period", "stusab"], F.col("pop100").desc(), F.col("lrn").asc())
    return top.select("period", "stusab", "rank", seven_digits("lrn").alias("logrecno"), "name", "pop100")


def place_size_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of the first and last period with 1,000-100,000 people, or more."""
    g = _geo(spark, base_dir, ["sumlev", "name", "pop100", "logrecno"], periods=(2000, 2020))
    g = g.where(F.col("sumlev") == PLACE_LEVEL)
    band = (
        F.when(F.col("pop100").between(1000, 100000), "1000-100000").when(F.col("pop100") > 100000, "over 100000")
    )
    return (
        g.withColumn("band", band)
        .where(F.col("band").isNotNull())
        .select("period", "stusab", seven_digits("lrn").alias("logrecno"), "name", "pop100", "band")
    )


def population_center(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population-weighted centre of each area per period, from block internal points."""
    g = _geo(spark, base_dir, ["sumlev", "pop100", "intptlat", "intptlon"])
    g = g.where(F.col("sumlev").isin(*BLOCK_LEVELS) & F.col("intptlat").isNotNull() & F.col("intptlon").isNotNull())
    g = g.where(~F.isnan("intptlat") & ~F.isnan("intptlon"))
    s = g.groupBy("period", "stusab").agg(
        F.sum("pop100").alias("block_pop"),
        F.sum(F.col("pop100") * F.col("intptlat")).alias("wlat"),
        F.sum(F.col("pop100") * F.col("intptlon")).alias("wlon"),
    )
    return s.select(
        "period",
        "stusab",
        "block_pop",
        F.when(F.col("block_pop") != 0, F.col("wlat") / F.col("block_pop")).alias("center_lat"),
        F.when(F.col("block_pop") != 0, F.col("wlon") / F.col("block_pop")).alias("center_lon"),
    )


def geo_segment_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose geographic population differs from segment 1, or exist on one side only.

    Both sides are resolved per record and hash-partitioned on the same key
    ``(period, stusab, record number)``, so the full outer join reuses that
    partitioning instead of shuffling again.
    """
    geo = _geo(spark, base_dir, ["pop100"]).select("period", "stusab", "lrn", "pop100")
    seg = latest_records(read_table(spark, base_dir, "pl_segment1"), ["p0010001"]).select(
        "period", "stusab", "lrn", "p0010001"
    )
    j = geo.withColumn("_g", F.lit(True)).join(seg.withColumn("_s", F.lit(True)), ["period", "stusab", "lrn"], "full")
    status = (
        F.when(F.col("_g") & F.col("_s"), F.when(~F.col("pop100").eqNullSafe(F.col("p0010001")), "differs"))
        .when(F.col("_g"), "geo_only")
        .otherwise("segment_only")
    )
    return (
        j.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("period", "stusab", seven_digits("lrn").alias("logrecno"), "pop100", "p0010001", "status")
    )


SUMMARY_LEVEL_TOTALS_SQL = f"""WITH {geo_cte_sql({"sumlev": "string"})}
SELECT period, stusab, sumlev, count(*) AS records, sum(pop100)::BIGINT AS pop100 FROM geo GROUP BY ALL"""

BLOCK_SIZE_BANDS_SQL = f"""WITH {geo_cte_sql({"sumlev": "string"})}
SELECT period, stusab,
       CASE WHEN pop100 = 0 THEN '0' WHEN pop100 BETWEEN 1 AND 9 THEN '1-9' WHEN pop100 BETWEEN 10 AND 99 THEN '10-99'
            WHEN pop100 BETWEEN 100 AND 999 THEN '100-999' WHEN pop100 >= 1000 THEN '1000+' END AS band,
       count(*) AS blocks
FROM geo WHERE sumlev IN ('101', '750') GROUP BY ALL"""

LARGEST_PLACES_SQL = f"""WITH {geo_cte_sql({"sumlev": "string", "name": "string"})},
r AS (SELECT period, stusab, row_number() OVER (PARTITION BY period, stusab ORDER BY pop100 DESC, lrn)::INTEGER AS rank,
             lpad(lrn::VARCHAR, 7, '0') AS logrecno, name, pop100
      FROM geo WHERE sumlev = '160')
SELECT * FROM r WHERE rank <= 5"""

PLACE_SIZE_BANDS_SQL = f"""WITH {geo_cte_sql({"sumlev": "string", "name": "string"})}
SELECT period, stusab, lpad(lrn::VARCHAR, 7, '0') AS logrecno, name, pop100,
       CASE WHEN pop100 BETWEEN 1000 AND 100000 THEN '1000-100000' ELSE 'over 100000' END AS band
FROM geo WHERE sumlev = '160' AND period IN (2000, 2020) AND pop100 >= 1000"""

POPULATION_CENTER_SQL = f"""WITH {geo_cte_sql({"sumlev": "string", "intptlat": "double", "intptlon": "double"})}
SELECT period, stusab, sum(pop100)::BIGINT AS block_pop,
       CASE WHEN sum(pop100) <> 0 THEN sum(pop100 * intptlat) / sum(pop100) END AS center_lat,
       CASE WHEN sum(pop100) <> 0 THEN sum(pop100 * intptlon) / sum(pop100) END AS center_lon
FROM geo WHERE sumlev IN ('101', '750') AND intptlat IS NOT NULL AND intptlon IS NOT NULL GROUP BY ALL"""

GEO_SEGMENT_RECONCILE_SQL = f"""WITH {geo_cte_sql({})},
seg AS (
  SELECT period, stusab, {int_sql('logrecno')} AS lrn, p0010001 FROM pl_segment1
  WHERE {int_sql('logrecno')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY period, stusab, {int_sql('logrecno')} ORDER BY loaded_at DESC) = 1),
j AS (
  SELECT coalesce(g.period, s.period) AS period, coalesce(g.stusab, s.stusab) AS stusab,
         coalesce(g.lrn, s.lrn) AS lrn, g.pop100, s.p0010001,
         CASE WHEN g.lrn IS NOT NULL AND s.lrn IS NOT NULL THEN
                CASE WHEN g.pop100 IS DISTINCT FROM s.p0010001 THEN 'differs' END
              WHEN g.lrn IS NOT NULL THEN 'geo_only' ELSE 'segment_only' END AS status
  FROM geo g FULL OUTER JOIN seg s ON g.period = s.period AND g.stusab = s.stusab AND g.lrn = s.lrn)
SELECT period, stusab, lpad(lrn::VARCHAR, 7, '0') AS logrecno, pop100, p0010001, status
FROM j WHERE status IS NOT NULL"""
