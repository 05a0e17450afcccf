"""Apportion seats by the method of equal proportions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decadal.operators.growth import ranked

HOUSE_SEATS = 435


def _priority(value: Column, seats: Column, house: int) -> Column:
    """A whole number that orders ``value / sqrt(n (n + 1))`` exactly, equal only for equal quotients.

    The squares ``value**2 / (n (n + 1))`` are fractions with denominators of at
    most ``d = house * (house + 1)``, so two different ones are at least
    ``1 / d**2`` apart. Scaled up by more than ``d**2`` they differ in their whole
    parts. Exact for values up to 40 billion and a house of 435.
    """
    scale = 10 ** len(str((house * (house + 1)) ** 2))
    square = value.cast("decimal(18,0)") * value.cast("decimal(18,0)")
    n = seats.cast("decimal(10,0)")
    divisor = (n * (n + F.lit(1))).cast("decimal(12,0)")
    scaled = (square.cast("decimal(26,0)") * F.lit(scale).cast("decimal(20,0)")).cast("decimal(38,0)")
    return ((scaled - F.pmod(scaled, divisor)) / divisor).cast("decimal(38,0)")


def apportioned(populations: DataFrame, house: int = HOUSE_SEATS, group: str = "period", area: str = "stusab") -> DataFrame:
    """Add ``seats`` to rows of ``group, area, value``, one row each, with values above 0.

    Within each group every area first gets one seat, the most populous first.
    Each further seat goes to the area with the highest ``value / sqrt(n (n + 1))``,
    ``n`` being the seats it holds; ties go to the lower ``area``. Since an area's
    own quotients fall with ``n``, the further seats are simply the highest of all
    areas' quotients. There are ``house`` of them for each area, whatever was counted.
    """
    first = ranked(populations, F.col("value").desc(), F.col(area).asc(), partition=[group], name="_place")
    first = first.withColumn("_areas", F.count("*").over(Window.partitionBy(group)))
    claims = first.where(F.col("_areas") < house).withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(house) - F.col("_areas"))))
    claims = claims.withColumn("_priority", _priority(F.col("value"), F.col("_n"), house))
    order = [F.col("_priority").desc(), F.col(area).asc(), F.col("_n").asc()]
    won = ranked(claims, *order, partition=[group], name="_rank").where(F.col("_rank") <= F.lit(house) - F.col("_areas"))
    further = won.groupBy(group, area).agg(F.count("*").alias("_further"))
    seats = F.when(F.col("_place") <= house, 1).otherwise(0) + F.coalesce("_further", F.lit(0))
    return first.join(further, [group, area], "left").select(*populations.columns, seats.cast("int").alias("seats"))
