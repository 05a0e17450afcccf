"""The panel: one value per area and period, and its wide, complete form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decadal.config import PERIODS
from decadal.functions.columns import seven_digits, to_bigint
from decadal.operators.records import summary_records


def area_values(segment1: DataFrame, measure: str = "p0010001") -> DataFrame:
    """Long panel ``period, stusab, summary_logrecno, value, loaded_at``.

    One row per area and period having records; ``value`` is ``measure`` of the
    summary record and may be null, meaning the area has no value there.
    """
    return summary_records(segment1, [measure]).select(
        "period",
        "stusab",
        seven_digits(to_bigint("logrecno")).alias("summary_logrecno"),
        F.col(measure).alias("value"),
        "loaded_at",
    )


def wide_values(
    values: DataFrame, periods: Sequence[int] = PERIODS, prefix: str = "pop", key: str = "stusab"
) -> DataFrame:
    """Pivot a long ``(key, period, value)`` table to ``key, pop<period>...``.

    Conditional aggregation with the periods given, so no pass is spent
    discovering pivot values and the aggregate stays hash-based.
    """
    return values.groupBy(key).agg(
        *[F.max(F.when(F.col("period") == p, F.col("value"))).alias(f"{prefix}{p}") for p in periods]
    )


def complete_panel(
    values: DataFrame, periods: Sequence[int] = PERIODS, key: str = "stusab"
) -> DataFrame:
    """Areas with a non-null value in every period, as ``key, pop<p>...``."""
    wide = wide_values(values, periods, key=key)
    cond = F.lit(True)
    for p in periods:
        cond = cond & F.col(f"pop{p}").isNotNull()
    return wide.where(cond)


def period_sums(values: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """One row: the sum of all non-null values of each period (null when none)."""
    return values.agg(
        *[F.sum(F.when(F.col("period") == p, F.col("value"))).alias(f"pop{p}") for p in periods]
    )
