"""Divide areas into districts of nearly equal population by cutting them in two again and again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decadal.config import shared_dir
from decadal.operators.numbering import with_running_total

_GROUP = ["stusab", "_first"]


def with_districts(blocks: DataFrame) -> DataFrame:
    """Add ``district`` to ``stusab, lrn, population, lat, lon, seats``, numbered from 1 to the area's seats.

    Blocks are unique in area and record number and have both coordinates. A
    group of blocks for ``n > 1`` districts is cut across the coordinate that
    spans more degrees. Blocks up to the place where the population reaches
    ``m / n`` of the group's, ``m`` being half of ``n`` rounded down, make up the
    first ``m`` districts. All groups of all areas are cut at the same time, so
    the number of rounds is the logarithm of the most seats. Areas without
    seats are left out.
    """
    shared_dir(blocks.sparkSession)
    open_groups = blocks.where("seats > 0").withColumns({"_first": F.lit(1), "_n": F.col("seats")})
    done = []
    while True:
        open_groups = open_groups.checkpoint()
        done.append(open_groups.where("_n = 1"))
        open_groups = open_groups.where("_n > 1")
        if open_groups.isEmpty():
            break
        open_groups = _cut(open_groups)
    return reduce(DataFrame.union, done).withColumn("district", F.col("_first")).drop("_first", "_n")


def _cut(groups: DataFrame) -> DataFrame:
    """Cut every group in two, each part with its own first district and number of districts."""
    columns = groups.columns
    span = F.max("lat") - F.min("lat") >= F.max("lon") - F.min("lon")
    # a row for each group, of which there are no more than seats
    shapes = groups.groupBy(*_GROUP).agg(span.alias("_by_lat"), F.sum("population").alias("_all"))
    rows = groups.join(F.broadcast(shapes), _GROUP).withColumn("_at", F.when(F.col("_by_lat"), F.col("lat")).otherwise(F.col("lon")))
    rows = with_running_total(rows, _GROUP, ["_at", "lrn"], "population", "_upto")
    half = F.floor(F.col("_n") / 2).cast("int")
    big = "decimal(38,0)"
    in_first = F.col("_upto").cast(big) * F.col("_n") <= F.col("_all").cast(big) * half
    first = F.when(in_first, F.col("_first")).otherwise(F.col("_first") + half)
    return rows.withColumns({"_first": first, "_n": F.when(in_first, half).otherwise(F.col("_n") - half)}).select(*columns)
