"""Stored snapshots under names, so that SQL reads them like tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from decadal.config import PERIODS


def name_snapshots(spark: SparkSession, path: str, schema: str, periods: Sequence[int] = PERIODS, prefix: str = "snapshot") -> list[str]:
    """Make each period of the snapshot table at ``path`` readable as ``<prefix>_<period>``, and all as ``<prefix>s``.

    The names belong to the session and replace earlier ones. A query on one
    period reads that period's files only. Returns the names.
    """
    stored = spark.read.schema(schema).parquet(path)
    stored.createOrReplaceTempView(f"{prefix}s")
    for period in periods:
        stored.where(F.col("period") == period).createOrReplaceTempView(f"{prefix}_{period}")
    return [f"{prefix}s", *(f"{prefix}_{period}" for period in periods)]
