"""File layouts: field names and widths of each raw record format.

A layout is schema, not data: a few dozen to a few hundred rows per format,
fixed in size whatever the volume of records. It is read once on the driver to
build the projection that cuts records into fields; the records themselves are
never collected.

Three dialects occur:

* ``descriptor`` - comma-separated records, fields declared ``NAME,type,width``
* ``width``      - fixed-width records, widths written like ``6.00000``
* ``names``      - pipe-separated records, names only
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decadal.functions.columns import clean_field_name

# Field separator of each delimited dialect.
SEPARATORS = {"descriptor": ",", "names": "|"}


@dataclass(frozen=True)
class Layout:
    layout_id: str
    dialect: str
    period: int
    segment: int
    names: tuple[str, ...]  # cleaned and lower-cased, in position order
    widths: tuple[int | None, ...]

    @property
    def separator(self) -> str | None:
        return SEPARATORS.get(self.dialect)

    @property
    def record_width(self) -> int | None:
        if any(w is None for w in self.widths):
            return None
        return sum(self.widths)

    def starts(self) -> list[int]:
        """One-based start of each fixed-width field."""
        out, pos = [], 1
        for w in self.widths:
            out.append(pos)
            pos += w or 0
        return out


def load_layouts(layouts: DataFrame, layout_ids: list[str] | None = None) -> dict[str, Layout]:
    """Read the named layouts (all if ``layout_ids`` is None) into ``Layout`` objects."""
    df = layouts
    if layout_ids is not None:
        df = df.where(F.col("layout_id").isin(layout_ids))
    rows = (
        df.select(
            "layout_id",
            "dialect",
            "period",
            "segment",
            "position",
            F.lower(clean_field_name("field_name")).alias("name"),
            F.col("width_text").try_cast("double").alias("width"),
        )
        .dropDuplicates(["layout_id", "position"])
        .orderBy("layout_id", "position")
        .collect()
    )
    grouped: dict[str, list] = {}
    for r in rows:
        grouped.setdefault(r["layout_id"], []).append(r)
    out = {}
    for lid, rs in grouped.items():
        out[lid] = Layout(
            layout_id=lid,
            dialect=rs[0]["dialect"],
            period=rs[0]["period"],
            segment=rs[0]["segment"],
            names=tuple(r["name"] for r in rs),
            widths=tuple(None if r["width"] is None else int(r["width"]) for r in rs),
        )
    return out


def check_record_width(layout: Layout, record_length: int) -> None:
    """Fail if a fixed-width layout's known widths add up to other than ``record_length``.

    A layout with a field of unknown width cannot be checked; that field is cut
    as empty, and ``layout_summary`` reports the layout.
    """
    if layout.record_width is not None and layout.record_width != record_length:
        raise ValueError(
            f"layout {layout.layout_id}: widths add up to {layout.record_width}, records are {record_length} wide"
        )
