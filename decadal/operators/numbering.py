"""Number rows, and sum values up along them, in an order that no single task has to see as a whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decadal.config import shared_dir

# Records that share a group and their number without its last bits are numbered by one task.
BLOCK_BITS = 16


def with_index(rows: DataFrame, group: Sequence[str], number: str, name: str = "row_index") -> DataFrame:
    """Add a gap-free index from 0 in the order of the ``group`` columns, then of the integer ``number``.

    ``rows`` must be unique in these columns, none of which may be null. Rows
    are cut into blocks of neighbouring numbers. Blocks are counted, the counts
    are summed up within each group and then over all groups, and every row
    gets the count of what lies before its block plus its place in it. So a
    group that holds most of the rows still spreads over many tasks; only the
    list of groups is sorted in one.
    """
    group = list(group)
    block = [*group, "_block"]
    rows = rows.withColumn("_block", F.shiftright(number, BLOCK_BITS))
    counts = rows.groupBy(*block).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy(*group).agg(F.count("*").alias("_all"))
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(*group, F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_before_group"))
    offsets = counts.select(*block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before_block")).join(groups, group)
    place = F.row_number().over(Window.partitionBy(*block).orderBy(number)) - F.lit(1)
    indexed = rows.join(offsets, block).withColumn(name, F.col("_before_group") + F.col("_before_block") + place)
    return indexed.drop("_block", "_before_group", "_before_block")


def with_running_total(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows of the ``group`` up to and including each row, in ascending ``order``.

    ``order`` must tell all rows of a group apart, and ``value`` is never null.
    Rows are dealt over tasks by ranges of group and order, and stored, so that
    the ranges stay the same when a task is repeated. The sums of a group's
    earlier ranges are then added to the running total within each range.
    """
    group = list(group)
    shared_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = dealt.groupBy(*group, "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    upto = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("_before") + F.sum(value).over(upto)
    return dealt.join(before, [*group, "_range"]).withColumn(name, total).drop("_range", "_before")
