"""Questions below the level of areas: how counties grow, and how groups are spread over tracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.config import PERIODS, shared_dir
from decadal.functions.columns import pct_change
from decadal.operators.growth import ranked
from decadal.operators.joins import bounded_broadcast
from decadal.operators.records import latest_records
from decadal.plans.reference_sql import int_sql, lines_cte_sql, pct_sql
from decadal.sources.geography import parse_geography
from decadal.sources.raw_lines import best_lines, quarantine_reason
from decadal.sources.tables import read_table

COUNTY_LEVEL = "050"
TRACT_LEVEL = "140"
TOTAL = "p0020001"
# Hispanic or Latino, then the six single groups of everyone else.
GROUPS = ("p0020002", *(f"p002{i:04d}" for i in range(5, 11)))


def headers(spark: SparkSession, base_dir: str, table: str, fields: Sequence[str], national: bool = False) -> DataFrame:
    """One header per record of ``table``, without the lines that an ingest would quarantine.

    Members that only the ``national`` file has are left out unless asked for.
    """
    lines = read_table(spark, base_dir, table)
    if not national:
        lines = lines.where(~F.col("member").endswith(".npl"))
    parsed = parse_geography(lines, read_table(spark, base_dir, "record_layouts"), fields)
    return best_lines(parsed.where(quarantine_reason(parsed, True).isNull()))


def county_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each county's population and growth between periods, ranked within its area.

    A county keeps its code for good but may change its name; the latest one is shown.
    """
    records = headers(spark, base_dir, "header_lines", ["sumlev", "county", "name", "pop100"])
    counties = records.where((F.col("sumlev") == COUNTY_LEVEL) & F.col("county").isNotNull())
    sums = counties.groupBy("stusab", "county").agg(
        F.max_by("name", F.struct("period", -F.col("lrn"))).alias("name"),
        *[F.sum(F.when(F.col("period") == p, F.col("pop100"))).alias(f"pop{p}") for p in PERIODS],
    )
    spans = [(2000, 2010), (2010, 2020), (2000, 2020)]
    growth = sums.select("*", *[pct_change(f"pop{a}", f"pop{b}").alias(f"growth_{a}_{b}") for a, b in spans])
    return ranked(growth, F.col("growth_2000_2020").desc_nulls_last(), F.col("county").asc(), partition=["stusab"])


def tract_segregation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unevenly each population group is spread over an area's tracts, per period.

    Dissimilarity is the share of the group that would have to move to another
    tract to be spread like everyone else: 0 is even, 1 is fully apart. It needs
    the area's totals first, so the tracts' counts are kept in the checkpoint
    folder and read twice; the totals have one row per period, area and group.
    """
    shared_dir(spark)
    tracts = headers(spark, base_dir, "geo_lines", ["sumlev"]).where(F.col("sumlev") == TRACT_LEVEL)
    counts = latest_records(read_table(spark, base_dir, "pl_segment1"), [TOTAL, *GROUPS])
    counts = counts.join(tracts.select("period", "stusab", "lrn"), ["period", "stusab", "lrn"])
    long = counts.unpivot(["period", "stusab", TOTAL], list(GROUPS), "item_code", "members")
    long = long.select("period", "stusab", F.upper("item_code").alias("item_code"), "members", (F.col(TOTAL) - F.col("members")).alias("others"))
    long = long.where(F.col("others").isNotNull()).checkpoint()

    key = ["period", "stusab", "item_code"]
    totals = long.groupBy(*key).agg(F.sum("members").alias("group_total"), F.sum("others").alias("other_total"))
    apart = F.abs(F.try_divide("members", "group_total") - F.try_divide("others", "other_total"))
    return (
        long.join(bounded_broadcast(totals), key)
        .groupBy(*key, "group_total")
        .agg(F.count("*").alias("tracts"), (F.sum(apart) / 2).alias("dissimilarity"))
        .select(*key, "tracts", "group_total", "dissimilarity")
    )


def _headers_cte_sql(table: str, fields: dict[str, str]) -> str:
    """``headers``: the record headers of ``table``, the longest and then latest line of each."""
    cut = {"stusab": "string", "logrecno": "string", **fields}
    return lines_cte_sql(table, 0, cut, "cut") + f""",
headers AS (
  SELECT *, {int_sql('logrecno')} AS lrn FROM cut
  WHERE {int_sql('logrecno')} IS NOT NULL
    AND (period < 2020 OR len(string_split(line, '|')) <= (SELECT count(*) FROM lay_cut WHERE period = 2020))
  QUALIFY row_number() OVER (PARTITION BY period, stusab, {int_sql('logrecno')} ORDER BY length(line) DESC, line_no DESC) = 1)"""


COUNTY_GROWTH_SQL = f"""WITH {_headers_cte_sql("header_lines", {"sumlev": "string", "county": "string", "name": "string", "pop100": "bigint"})},
counties AS (SELECT * FROM headers WHERE sumlev = '050' AND county IS NOT NULL),
names AS (SELECT stusab, county, name FROM counties
          QUALIFY row_number() OVER (PARTITION BY stusab, county ORDER BY period DESC, lrn) = 1),
sums AS (SELECT stusab, county, sum(pop100) FILTER (period = 2000)::BIGINT AS a, sum(pop100) FILTER (period = 2010)::BIGINT AS b,
                sum(pop100) FILTER (period = 2020)::BIGINT AS c FROM counties GROUP BY ALL),
grown AS (SELECT sums.stusab, sums.county, name, a, b, c, {pct_sql("a", "b")} AS ab, {pct_sql("b", "c")} AS bc, {pct_sql("a", "c")} AS ac
          FROM sums JOIN names ON sums.stusab IS NOT DISTINCT FROM names.stusab AND sums.county = names.county)
SELECT *, row_number() OVER (PARTITION BY stusab ORDER BY ac DESC NULLS LAST, county)::INTEGER AS rank FROM grown"""

TRACT_SEGREGATION_SQL = f"""WITH {_headers_cte_sql("geo_lines", {"sumlev": "string"})},
seg AS (SELECT *, {int_sql('logrecno')} AS lrn FROM pl_segment1
        QUALIFY row_number() OVER (PARTITION BY period, stusab, {int_sql('logrecno')} ORDER BY loaded_at DESC) = 1),
cells AS (
  SELECT s.period, s.stusab, unnest([{", ".join(f"'{g.upper()}'" for g in GROUPS)}]) AS item_code,
         unnest([{", ".join(f"s.{g}" for g in GROUPS)}]) AS g, s.{TOTAL} AS total
  FROM seg s JOIN headers h ON s.period = h.period AND s.stusab = h.stusab AND s.lrn = h.lrn WHERE h.sumlev = '140'),
sums AS (SELECT period, stusab, item_code, sum(g) AS gs, sum(total - g) AS rs FROM cells WHERE total - g IS NOT NULL GROUP BY ALL)
SELECT c.period, c.stusab, c.item_code, count(*) AS tracts, any_value(gs)::BIGINT AS group_total,
       CASE WHEN any_value(gs) <> 0 AND any_value(rs) <> 0 THEN sum(abs(g / gs - (total - g) / rs)) / 2 END AS dissimilarity
FROM cells c JOIN sums USING (period, stusab, item_code) WHERE total - g IS NOT NULL GROUP BY ALL"""
