"""Resolve delivered rows into geographic records.

A segment-1 record is identified by ``(period, stusab, logrecno read as a
number)``. Rows of one record may be exact repeats (a load appended twice) or
re-deliveries with changed counts; the row with the latest ``loaded_at`` wins,
and rows sharing that ``loaded_at`` are copies. Each ``(period, stusab)`` has
one summary record for the whole area: its lowest record number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decadal.config import BROADCAST_ROW_LIMIT
from decadal.functions.columns import seven_digits, to_bigint
from decadal.operators.joins import bounded_broadcast

AREA = ["period", "stusab"]
RECORD = ["period", "stusab", "lrn"]


def with_record_number(rows: DataFrame) -> DataFrame:
    """Add ``lrn``, the record number ``logrecno`` read as a bigint."""
    return rows.withColumn("lrn", to_bigint("logrecno"))


def summary_records(
    rows: DataFrame,
    columns: Sequence[str] = ("p0010001",),
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """The latest version of each ``(period, stusab)``'s summary record.

    Returns ``period, stusab, logrecno, loaded_at`` and ``columns``, one row per
    area and period that has records.

    Plan: a narrow pass over ``(period, stusab, logrecno)`` finds each area's
    lowest record number with a partially aggregated hash aggregate, so even an
    area holding a third of all rows is combined on the map side. That result
    has one row per area and period; after a size check it is broadcast and
    semi-joined against the rows, which filters the wide scan in place without
    shuffling it. Only the versions of summary records survive, and the latest
    of those is picked per area.
    """
    cols = list(dict.fromkeys(columns))
    keyed = with_record_number(rows)
    first = (
        keyed.select(*AREA, "lrn")
        .where(F.col("lrn").isNotNull())
        .groupBy(*AREA)
        .agg(F.min("lrn").alias("lrn"))
    )
    first = bounded_broadcast(first, max_broadcast_rows)
    candidates = keyed.select(*AREA, "lrn", "logrecno", "loaded_at", *cols).join(
        first, RECORD, "left_semi"
    )
    payload = F.struct(*[F.col(c) for c in ["logrecno", "loaded_at", *cols]])
    return (
        candidates.groupBy(*AREA)
        .agg(F.max_by(payload, "loaded_at").alias("r"))
        .select(*AREA, *[F.col(f"r.{c}").alias(c) for c in ["logrecno", "loaded_at", *cols]])
    )


def latest_records(rows: DataFrame, columns: Sequence[str] = ("p0010001",)) -> DataFrame:
    """Every record's latest version: ``period, stusab, lrn, logrecno, loaded_at, columns``.

    One hash aggregate keyed by the record, which includes the record number, so
    a large area spreads over many tasks. ``max_by`` over fixed-width values
    keeps the aggregate hash-based with map-side combining of repeats.
    """
    cols = list(dict.fromkeys(columns))
    keyed = with_record_number(rows).where(F.col("lrn").isNotNull())
    return (
        keyed.groupBy(*RECORD)
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            *[F.max_by(c, "loaded_at").alias(c) for c in cols],
        )
        .withColumn("logrecno", seven_digits("lrn"))
        .select(*RECORD, "logrecno", "loaded_at", *cols)
    )
