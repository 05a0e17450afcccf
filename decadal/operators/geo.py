"""Operators over geographic records: size bands and per-area top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups a group is split into before its top-k is taken.
TOPK_SALT_BUCKETS = 64


def size_band(value: Column | str, bands: Sequence[tuple[int, int | None, str]]) -> Column:
    """Label of the ``(low, high, label)`` band holding ``value`` (bounds inclusive)."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for low, high, label in bands:
        cond = v >= low if high is None else v.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def largest_per_area(
    df: DataFrame,
    k: int,
    keys: Sequence[str],
    *order: Column,
    salt_column: str = "lrn",
    buckets: int = TOPK_SALT_BUCKETS,
) -> DataFrame:
    """The first ``k`` rows of each ``keys`` group in ``order``, with ``rank``.

    Two stages, so a group holding a large share of all rows never lands in one
    task: rows are first split into ``buckets`` sub-groups by a hash of
    ``salt_column`` and each sub-group keeps its own top ``k``; the final window
    then ranks at most ``k * buckets`` rows per group. ``order`` must be a total
    order (end it with a unique key) for the result to be exact.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_column), F.lit(buckets)))
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    partial = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return partial.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
