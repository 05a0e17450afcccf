"""Typed geographic header records from raw archive lines.

2000 and 2010 headers are fixed-width records; 2020 headers are
pipe-separated. Both carry the keys that join a geographic record to its
segment records: period, ``STUSAB`` and ``LOGRECNO``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decadal.sources.layouts import Layout, load_layouts
from decadal.sources.raw_lines import best_lines, parse_lines

# Fields of the typed geography table, with their types.
GEO_FIELDS = {
    "fileid": "string",
    "stusab": "string",
    "sumlev": "string",
    "logrecno": "string",
    "state": "string",
    "county": "string",
    "place": "string",
    "tract": "string",
    "block": "string",
    "name": "string",
    "pop100": "bigint",
    "hu100": "bigint",
    "intptlat": "double",
    "intptlon": "double",
}
GEO_COLUMNS = ["period", *GEO_FIELDS]

# Summary levels
PLACE_LEVEL = "160"
BLOCK_LEVELS = ("101", "750")

# Length of a fixed-width geographic header record, in characters.
GEO_RECORD_LENGTH = 400


def geo_layouts(layouts: DataFrame, periods: Sequence[int] | None = None) -> dict[int, Layout]:
    """The geographic header layout of each period (segment 0)."""
    found = {lay.period: lay for lay in load_layouts(layouts).values() if lay.segment == 0}
    if periods is not None:
        found = {p: lay for p, lay in found.items() if p in periods}
    return dict(sorted(found.items()))


def parse_geography(
    geo_lines: DataFrame,
    layouts: DataFrame,
    fields: Sequence[str] = tuple(GEO_FIELDS),
    periods: Sequence[int] | None = None,
) -> DataFrame:
    """Every geo line cut into ``fields`` (plus the line columns and ``lrn``)."""
    lays = geo_layouts(layouts, periods)
    need = list(dict.fromkeys(["stusab", "logrecno", *fields]))
    types = {f: GEO_FIELDS.get(f, "string") for f in need}
    return parse_lines(geo_lines, lays, need, types)


def geography_records(
    geo_lines: DataFrame,
    layouts: DataFrame,
    fields: Sequence[str] = ("sumlev", "name", "pop100"),
    periods: Sequence[int] | None = None,
) -> DataFrame:
    """Resolved geographic records for analysis.

    Lines without a whole-number ``LOGRECNO`` or ``POP100`` are ignored; of the
    remaining lines of one record ``(period, STUSAB, LOGRECNO)`` the longest,
    then the one with the highest ``line_no``, wins. Only ``fields`` are cut,
    so the resolving shuffle carries just what the question needs.
    """
    need = list(dict.fromkeys([*fields, "pop100"]))
    parsed = parse_geography(geo_lines, layouts, need, periods)
    parsed = parsed.where(F.col("lrn").isNotNull() & F.col("pop100").isNotNull())
    return best_lines(parsed)
