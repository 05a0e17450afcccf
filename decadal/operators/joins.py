"""Join helpers that keep the large side where it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decadal.config import BROADCAST_ROW_LIMIT, shared_dir


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast only after checking that it is small.

    ``small`` is checkpointed and counted once. A cached plan would also answer
    later questions on the same path, even after its files were replaced. If it holds at most ``max_rows`` rows
    the broadcast hint is applied, so a join against a large table filters the
    large side where it lies, with no shuffle of it. Otherwise it is returned
    unchanged and Spark plans a shuffle join. Adaptive execution could make the
    same switch, but only after both sides of a sort-merge join had already been
    shuffled; checking first avoids shuffling the large side at all.
    """
    shared_dir(small.sparkSession)
    small = small.checkpoint()
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small
