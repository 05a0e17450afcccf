"""Seats that areas hold in a house whose size is fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.functions.columns import ratio
from decadal.operators.apportionment import HOUSE_SEATS, apportioned
from decadal.operators.panel import area_values
from decadal.plans.reference_sql import SUMMARY_CTE_SQL
from decadal.sources.tables import read_table


def seat_apportionment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apportion 435 seats among the areas by population in each period, with the change over ten years."""
    values = area_values(read_table(spark, base_dir, "pl_segment1")).select("period", "stusab", "value")
    # a row for each period and area, computed once for both sides of the join
    seats = apportioned(values.where(F.col("value") > 0)).checkpoint()
    before = seats.select((F.col("period") + F.lit(10)).alias("period"), "stusab", F.col("seats").alias("_before"))
    return seats.join(before, ["period", "stusab"], "left").select(
        "period",
        "stusab",
        "value",
        "seats",
        ratio("value", "seats").alias("people_per_seat"),
        (F.col("seats") - F.col("_before")).alias("change"),
    )


# Squares are compared as whole numbers, scaled so far that different fractions stay different.
SEAT_APPORTIONMENT_SQL = f"""WITH {SUMMARY_CTE_SQL},
part AS (SELECT period, stusab, value, row_number() OVER (PARTITION BY period ORDER BY value DESC, stusab) AS place,
                count(*) OVER (PARTITION BY period) AS areas FROM vals WHERE value > 0),
claims AS (SELECT p.*, n FROM part p, range(1, {HOUSE_SEATS}) r(n)),
won AS (SELECT period, stusab, count(*) AS further FROM (
          SELECT *, row_number() OVER (PARTITION BY period ORDER BY
              (value::HUGEINT * value * 100000000000) // (n * (n + 1)) DESC, stusab, n) AS rank FROM claims)
        WHERE rank <= {HOUSE_SEATS} - areas GROUP BY ALL),
seats AS (SELECT p.period, p.stusab, value, (CASE WHEN place <= {HOUSE_SEATS} THEN 1 ELSE 0 END + coalesce(further, 0))::INTEGER AS seats
          FROM part p LEFT JOIN won w ON p.period = w.period AND p.stusab = w.stusab)
SELECT s.period, s.stusab, s.value, s.seats, s.value / nullif(s.seats, 0)::DOUBLE AS people_per_seat, s.seats - b.seats AS change
FROM seats s LEFT JOIN seats b ON b.period = s.period - 10 AND b.stusab = s.stusab"""
