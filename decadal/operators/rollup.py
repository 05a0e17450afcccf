"""Roll area values up the geographic hierarchy and into zones.

The inputs are the long panel (one row per area and period) and the area
dimension, both small by construction: the panel has been aggregated from the
delivered rows already.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.config import PERIODS
from decadal.functions.columns import pct_change
from decadal.operators.panel import wide_values

# Zones mix hierarchy levels: (zone, level, member). Three zones are whole
# regions; 'Gulf' is one division and 'Inland South' is two divisions.
ZONE_RULES = (
    ("Northern", "region", "Northern"),
    ("Eastern", "region", "Eastern"),
    ("Western", "region", "Western"),
    ("Gulf", "division", "Gulf Coast"),
    ("Inland South", "division", "River Delta"),
    ("Inland South", "division", "Southern Upland"),
)


def zone_rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = ZONE_RULES) -> DataFrame:
    """The zone rules as a DataFrame ``zone, level, member``."""
    return spark.createDataFrame(list(rules), "zone string, level string, member string")


def area_levels(areas: DataFrame) -> DataFrame:
    """``stusab, level, member``: each area's region and division as rows."""
    return areas.select(
        F.col("area_code").alias("stusab"),
        F.explode(
            F.array(
                F.struct(F.lit("region").alias("level"), F.col("region").alias("member")),
                F.struct(F.lit("division").alias("level"), F.col("division").alias("member")),
            )
        ).alias("m"),
    ).select("stusab", "m.level", "m.member")


def zone_values(values: DataFrame, areas: DataFrame, rules: DataFrame) -> DataFrame:
    """``zone, period, value``: the sum of member areas' non-null values.

    Membership is an equi-join on ``(level, member)``; the rule table is a few
    rows written in code, so it is always broadcast.
    """
    members = area_levels(areas).join(F.broadcast(rules), ["level", "member"]).select("zone", "stusab")
    return (
        values.where(F.col("value").isNotNull())
        .join(members, "stusab")
        .groupBy("zone", "period")
        .agg(F.sum("value").alias("value"))
    )


def zone_table(
    values: DataFrame, areas: DataFrame, rules: DataFrame, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """One row per zone of ``rules``: ``zone, pop<p>...``; null where no member has a value."""
    zones = rules.select("zone").distinct()
    wide = wide_values(zone_values(values, areas, rules), periods, key="zone")
    return zones.join(wide, "zone", "left")


def with_decade_growth(df: DataFrame) -> DataFrame:
    """Add ``pop2000_2010``, ``pop2010_2020`` and ``pop2000_2020``."""
    return df.withColumns(
        {
            "pop2000_2010": pct_change("pop2000", "pop2010"),
            "pop2010_2020": pct_change("pop2010", "pop2020"),
            "pop2000_2020": pct_change("pop2000", "pop2020"),
        }
    )


def division_table(values: DataFrame, areas: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """One row per division of ``areas``: ``region, division, pop<p>...``."""
    divisions = areas.select("region", "division").distinct()
    sums = (
        values.where(F.col("value").isNotNull())
        .join(areas.select(F.col("area_code").alias("stusab"), "division"), "stusab")
        .groupBy("division", "period")
        .agg(F.sum("value").alias("value"))
    )
    return divisions.join(wide_values(sums, periods, key="division"), "division", "left")


def hierarchy_rollup(values: DataFrame, areas: DataFrame) -> DataFrame:
    """Totals per period at area, division, region and overall level.

    One ``ROLLUP (region, division, stusab)`` per period. Areas missing from the
    dimension have no region, so their division and region rows are dropped;
    they still count in their own 'area' row and in 'all'.
    """
    v = values.where(F.col("value").isNotNull()).join(
        areas.select(F.col("area_code").alias("stusab"), "region", "division"), "stusab", "left"
    )
    g = (
        v.rollup("period", "region", "division", "stusab")
        .agg(F.sum("value").alias("total"), F.count("value").alias("areas"), F.grouping_id().alias("gid"))
        .where(F.col("period").isNotNull() | (F.col("gid") != 15))
    )
    # gid bits, highest first: period, region, division, stusab
    level = (
        F.when(F.col("gid") == 0, "area")
        .when(F.col("gid") == 1, "division")
        .when(F.col("gid") == 3, "region")
        .when(F.col("gid") == 7, "all")
    )
    return (
        g.withColumn("level", level)
        .where(F.col("level").isNotNull())
        .where((F.col("level").isin("area", "all")) | F.col("region").isNotNull())
        .select("period", "level", "region", "division", "stusab", "total", "areas")
    )
