"""Questions joining segment 2 (adults, housing) and segment 3 (group quarters)
to the segment-1 population of each area's summary record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.functions.columns import ratio
from decadal.operators.records import summary_records
from decadal.plans.reference_sql import SUMMARY_CTE_SQL, int_sql, lines_cte_sql
from decadal.sources.raw_lines import summary_lines
from decadal.sources.segments import parse_segment
from decadal.sources.tables import read_table


def _segment_summary(spark: SparkSession, base_dir: str, segment: int, fields, periods=None) -> DataFrame:
    parsed = parse_segment(
        read_table(spark, base_dir, "segment_lines"),
        read_table(spark, base_dir, "record_layouts"),
        segment,
        fields,
        periods,
    )
    return summary_lines(parsed)


def _population(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary_records(read_table(spark, base_dir, "pl_segment1"), ["p0010001"]).select(
        "period", "stusab", F.col("p0010001").alias("total")
    )


def adult_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each area's population aged 18 and over, per period."""
    adults = _segment_summary(spark, base_dir, 2, ["p0030001"]).select(
        "period", "stusab", F.col("p0030001").alias("adults")
    )
    j = adults.join(_population(spark, base_dir), ["period", "stusab"], "full")
    return j.select("period", "stusab", "adults", "total", ratio("adults", "total").alias("share"))


def _seg_summary_sql(segment: int, fields: dict[str, str], periods: str | None = None) -> str:
    f = {"stusab": "string", "logrecno": "string", **fields}
    where = f"AND period IN ({periods})" if periods else ""
    members = f"(SELECT * FROM segment_lines WHERE regexp_matches(member, '0000{segment}([0-9]{{4}})?\\.u?pl$'))"
    return lines_cte_sql(members, segment, f, "seg_parsed") + f""",
seg_valid AS (SELECT *, {int_sql('logrecno')} AS lrn FROM seg_parsed WHERE {int_sql('logrecno')} IS NOT NULL {where}),
seg_first AS (SELECT period, stusab, min(lrn) AS lrn FROM seg_valid GROUP BY period, stusab),
seg_summary AS (
  SELECT v.* FROM seg_valid v JOIN seg_first f USING (period, stusab, lrn)
  QUALIFY row_number() OVER (PARTITION BY v.period, v.stusab ORDER BY length(v.line) DESC, v.line_no DESC) = 1)"""


ADULT_SHARE_SQL = f"""WITH {SUMMARY_CTE_SQL}, {_seg_summary_sql(2, {"p0030001": "bigint"})}
SELECT coalesce(a.period, v.period) AS period, coalesce(a.stusab, v.stusab) AS stusab,
       a.p0030001 AS adults, v.value AS total,
       CASE WHEN v.value <> 0 THEN a.p0030001::DOUBLE / v.value::DOUBLE END AS share
FROM seg_summary a FULL OUTER JOIN vals v ON a.period = v.period AND a.stusab = v.stusab"""


def housing_occupancy_2020(spark: SparkSession, base_dir: str) -> DataFrame:
    """Housing units, occupied and vacant units and vacancy rate per area in 2020."""
    h = _segment_summary(spark, base_dir, 2, ["h0010001", "h0010002", "h0010003"], periods=(2020,))
    return h.select(
        "stusab",
        F.col("h0010001").alias("housing_units"),
        F.col("h0010002").alias("occupied"),
        F.col("h0010003").alias("vacant"),
        ratio("h0010003", "h0010001").alias("vacancy_rate"),
    )


HOUSING_OCCUPANCY_2020_SQL = f"""WITH {_seg_summary_sql(2, {"h0010001": "bigint", "h0010002": "bigint", "h0010003": "bigint"}, "2020")}
SELECT stusab, h0010001 AS housing_units, h0010002 AS occupied, h0010003 AS vacant,
       CASE WHEN h0010001 <> 0 THEN h0010003::DOUBLE / h0010001::DOUBLE END AS vacancy_rate
FROM seg_summary"""


def group_quarters_2020(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population in group quarters per area in 2020 and its share of the population."""
    gq = _segment_summary(spark, base_dir, 3, ["p0050001", "p0050002", "p0050007"], periods=(2020,))
    pop = _population(spark, base_dir).where(F.col("period") == 2020).drop("period")
    return gq.join(pop, "stusab", "left").select(
        "stusab",
        F.col("p0050001").alias("gq_total"),
        F.col("p0050002").alias("institutional"),
        F.col("p0050007").alias("noninstitutional"),
        ratio("p0050001", "total").alias("share"),
    )


GROUP_QUARTERS_2020_SQL = f"""WITH {SUMMARY_CTE_SQL},
{_seg_summary_sql(3, {"p0050001": "bigint", "p0050002": "bigint", "p0050007": "bigint"}, "2020")}
SELECT g.stusab, g.p0050001 AS gq_total, g.p0050002 AS institutional, g.p0050007 AS noninstitutional,
       CASE WHEN v.value <> 0 THEN g.p0050001::DOUBLE / v.value::DOUBLE END AS share
FROM seg_summary g LEFT JOIN vals v ON v.period = 2020 AND v.stusab = g.stusab"""
