"""Typed tables stored as Parquet, one folder or file per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Segment-1 measures: the P1 group counts, then the P2 Hispanic-origin counts.
P1_MEASURES = tuple(f"p001{i:04d}" for i in range(1, 72))
P2_MEASURES = tuple(f"p002{i:04d}" for i in range(1, 74))
SEGMENT1_MEASURES = P1_MEASURES + P2_MEASURES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
