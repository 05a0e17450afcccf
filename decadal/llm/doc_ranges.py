"""Cut a table into ranges of an integer id, so that a global order needs no single task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ranges:
    """Ranges of an id, numbered from 0 in ascending order; range ``i`` starts at ``starts[i - 1]``.

    Every start is an id of the table. The list is as long as the number of
    ranges asked for, whatever the table holds.
    """

    starts: tuple[int, ...]

    def number(self, column: Column) -> Column:
        """The range a value lies in; null lies in the first."""
        if not self.starts:
            return F.lit(0)
        starts = F.array(*[F.lit(s).cast("long") for s in self.starts])
        steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(self.starts).bit_length()))])
        # binary search: take each step whose last start is not above the value
        return F.aggregate(
            steps,
            F.lit(0),
            lambda at, step: F.when(F.get(starts, at + step - 1) <= column, at + step).otherwise(at),
        )


def id_ranges(table: DataFrame, id_col: str, parts: int) -> Ranges:
    """Up to ``parts`` ranges of about equal row counts, from approximate quantiles of the id."""
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return Ranges(())
    found = table.agg(F.percentile_approx(F.col(id_col).cast("long"), shares, 20 * parts)).first()[0]
    return Ranges(tuple(sorted(set(found or ()))))


def range_count(table: DataFrame) -> int:
    """As many ranges as a shuffle has partitions, so that tasks keep their size as the data grows."""
    return max(2, int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")))
