"""Neighbourhoods compared over time, although their boundaries and codes changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.operators.joins import bounded_broadcast
from decadal.operators.nearest import nearest_places, on_globe
from decadal.plans.reference_sql import int_sql, lines_cte_sql
from decadal.sources.geography import BLOCK_LEVELS, parse_geography
from decadal.sources.raw_lines import best_lines, quarantine_reason
from decadal.sources.tables import read_table

TRACT_LEVEL = "140"
EARLIER = (2000, 2010)
LATEST = 2020


def tract_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Populations of 2000 and 2010 on the tracts of 2020.

    Every earlier block counts to the tract of its area whose internal point is
    nearest to its own. A period's sum is 0 for a tract that no block came to,
    and null where the whole area has no located blocks in that period.
    """
    lines = read_table(spark, base_dir, "geo_lines").where(~F.col("member").endswith(".npl"))
    fields = ["sumlev", "tract", "pop100", "intptlat", "intptlon"]
    parsed = parse_geography(lines, read_table(spark, base_dir, "record_layouts"), fields, [*EARLIER, LATEST])
    is_tract = (F.col("period") == LATEST) & (F.col("sumlev") == TRACT_LEVEL)
    is_block = F.col("period").isin(*EARLIER) & F.col("sumlev").isin(*BLOCK_LEVELS) & F.col("pop100").isNotNull()
    # other records stay, since they may replace one of these, but without a place on the globe
    needed = {
        "lat": F.when(is_tract | is_block, F.col("intptlat")),
        "lon": F.when(is_tract | is_block, F.col("intptlon")),
        "pop100": F.when(is_tract | is_block, F.col("pop100")),
        "logrecno": F.when(is_tract, F.col("logrecno")),
        "tract": F.when(is_tract, F.col("tract")),
    }
    records = on_globe(best_lines(parsed.where(quarantine_reason(parsed, True).isNull()).withColumns(needed)))
    records = records.select("period", "stusab", "lrn", "logrecno", "tract", "pop100", "lat", "lon").checkpoint()

    tracts = records.where(F.col("period") == LATEST)
    sums = {f"pop{period}": F.when(F.col("period") == period, F.col("pop100")) for period in EARLIER}
    blocks = records.where(F.col("period") != LATEST).select("stusab", "lat", "lon", *[value.alias(name) for name, value in sums.items()])
    nearest = nearest_places(blocks, tracts.select("stusab", "lat", "lon", "lrn"), sums=list(sums))
    counted = nearest.groupBy("stusab", "lrn").agg(*[F.sum(name).alias(name) for name in sums])
    # a row for each area
    covered = blocks.groupBy("stusab").agg(*[F.when(F.count(name) > 0, 0).alias(f"least_{name}") for name in sums])
    history = tracts.join(counted, ["stusab", "lrn"], "left").join(bounded_broadcast(covered), "stusab", "left")
    return history.select(
        "stusab",
        "logrecno",
        "tract",
        *[F.coalesce(name, f"least_{name}").cast("bigint").alias(name) for name in sums],
        F.col("pop100").alias(f"pop{LATEST}"),
    )


TRACT_HISTORY_SQL = f"""
WITH {lines_cte_sql("geo_lines", 0, dict(stusab="string", logrecno="string", sumlev="string", tract="string", pop100="bigint", intptlat="double", intptlon="double"))},
records AS (
  SELECT *, {int_sql("logrecno")} AS lrn, radians(intptlat) AS lat, radians(intptlon) AS lon FROM parsed
  WHERE {int_sql("logrecno")} IS NOT NULL AND member NOT LIKE '%.npl'
    AND (period <> 2020 OR len(string_split(line, '|')) <= (SELECT count(*) FROM lay_parsed WHERE period = 2020))
  QUALIFY row_number() OVER (PARTITION BY period, stusab, {int_sql("logrecno")} ORDER BY length(line) DESC, line_no DESC) = 1),
placed AS (SELECT * FROM records WHERE lat IS NOT NULL AND lon IS NOT NULL),
tracts AS (SELECT * FROM placed WHERE period = 2020 AND sumlev = '140'),
blocks AS (SELECT * FROM placed WHERE period < 2020 AND sumlev IN ('101', '750') AND pop100 IS NOT NULL),
nearest AS (
  SELECT b.stusab, b.period, b.pop100, t.lrn FROM blocks b JOIN tracts t USING (stusab)
  QUALIFY row_number() OVER (PARTITION BY b.period, b.stusab, b.lrn ORDER BY round(2 * 6371000 * asin(least(1, sqrt(
    sin((t.lat - b.lat) / 2) ** 2 + cos(t.lat) * cos(b.lat) * sin((t.lon - b.lon) / 2) ** 2)))), t.lrn) = 1),
sums AS (
  SELECT stusab, lrn, sum(pop100) FILTER (period = 2000) AS a, sum(pop100) FILTER (period = 2010) AS b FROM nearest GROUP BY ALL),
areas AS (SELECT stusab, bool_or(period = 2000) AS has_a, bool_or(period = 2010) AS has_b FROM blocks GROUP BY stusab)
SELECT t.stusab, t.logrecno, t.tract,
       CAST(CASE WHEN has_a THEN coalesce(a, 0) END AS BIGINT) AS pop2000,
       CAST(CASE WHEN has_b THEN coalesce(b, 0) END AS BIGINT) AS pop2010, t.pop100 AS pop2020
FROM tracts t LEFT JOIN sums USING (stusab, lrn) LEFT JOIN areas USING (stusab)"""
