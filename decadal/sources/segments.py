"""Typed segment records (segments 2 and 3) from raw archive lines.

Segment 2 holds the counts for ages 18 and over (P3, P4) and, in 2020, housing
units (H1); segment 3 holds group-quarters counts (P5, 2020 only). Members are
``<st>0000<n>.upl`` in 2000 and ``<st>0000<n><year>.pl`` later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decadal.sources.layouts import Layout, load_layouts
from decadal.sources.raw_lines import parse_lines

KEY_FIELDS = ("fileid", "stusab", "chariter", "cifsn", "logrecno")


def segment_member_pattern(segment: int, national: bool = False) -> str:
    """Regular expression for the member names of ``segment``, with those of the ``national`` files or without."""
    return rf"0000{segment}([0-9]{{4}})?\.{'[un]' if national else 'u'}?pl$"


def segment_layouts(layouts: DataFrame, segment: int, periods: Sequence[int] | None = None) -> dict[int, Layout]:
    """The layout of ``segment`` for each period."""
    found = {lay.period: lay for lay in load_layouts(layouts).values() if lay.segment == segment}
    if periods is not None:
        found = {p: lay for p, lay in found.items() if p in periods}
    return dict(sorted(found.items()))


def is_count(name: str) -> bool:
    """Count fields are the table items: a letter, then seven digits."""
    return len(name) == 8 and name[0] in "ph" and name[1:].isdigit()


def parse_segment(
    segment_lines: DataFrame,
    layouts: DataFrame,
    segment: int,
    fields: Sequence[str],
    periods: Sequence[int] | None = None,
) -> DataFrame:
    """Lines of ``segment``'s members cut into the key fields and ``fields``.

    Counts are bigint (null when empty or not a whole number); keys stay text.
    """
    lays = segment_layouts(layouts, segment, periods)
    lines = segment_lines.where(F.col("member").rlike(segment_member_pattern(segment)))
    need = list(dict.fromkeys([*KEY_FIELDS, *fields]))
    return parse_lines(lines, lays, need, {f: "bigint" for f in need if is_count(f)})
