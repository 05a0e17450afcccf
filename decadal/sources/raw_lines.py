"""Cut raw archive lines into typed records and resolve repeated deliveries.

Input rows are ``archive, member, line_no, line``: one text line of one member
of a zipped archive. The member name gives the period; the period's layout
gives the fields. Every field becomes one ``CASE period`` expression, so a
single scan parses all periods and dialects at once, and only the fields asked
for are cut.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decadal.config import BROADCAST_ROW_LIMIT
from decadal.functions.columns import member_period, to_bigint
from decadal.operators.joins import bounded_broadcast
from decadal.sources.layouts import Layout

LINE_COLUMNS = ["archive", "member", "line_no", "line"]


def _split_parts(layouts: Mapping[int, Layout], fields: Sequence[str]) -> Column | None:
    """The line split on its period's separator, just past the last of ``fields``.

    A question that needs a few leading fields of a wide record does not cut
    the whole line. Null for fixed-width periods.
    """
    expr = None
    for period, lay in layouts.items():
        if lay.separator is None:
            continue
        used = [lay.names.index(f) for f in fields if f in lay.names]
        limit = (max(used) + 2) if used else 1
        parts = F.split(F.col("line"), "\\" + lay.separator if lay.separator == "|" else lay.separator, limit)
        expr = F.when(F.col("period") == period, parts) if expr is None else expr.when(F.col("period") == period, parts)
    return expr


def _field_count(layouts: Mapping[int, Layout]) -> Column:
    """Fields of a delimited line: its separators plus one. Null for fixed width.

    Counted from the line's length with and without the separator, so no array
    of fields is built.
    """
    expr = F.lit(None).cast("int")
    for period, lay in layouts.items():
        if lay.separator is None:
            continue
        n = F.length("line") - F.length(F.replace(F.col("line"), F.lit(lay.separator), F.lit(""))) + F.lit(1)
        expr = F.when(F.col("period") == period, n).otherwise(expr)
    return expr


def field_raw(layouts: Mapping[int, Layout], name: str) -> Column:
    """Untrimmed text of field ``name``, cut by the line's period's layout.

    With a single layout the cut is used directly, without a ``CASE`` on the
    period, which keeps wide layouts (150 fields) cheap to evaluate.
    """
    cuts = []
    for period, lay in layouts.items():
        if name not in lay.names:
            continue
        i = lay.names.index(name)
        if lay.separator is None:
            raw = F.substring(F.col("line"), lay.starts()[i], lay.widths[i] or 0)
        else:
            raw = F.try_element_at(F.col("_parts"), F.lit(i + 1))
        cuts.append((period, raw))
    if not cuts:
        return F.lit(None).cast("string")
    if len(cuts) == len(layouts) == 1:
        return cuts[0][1]
    expr = None
    for period, raw in cuts:
        cond = F.col("period") == period
        expr = F.when(cond, raw) if expr is None else expr.when(cond, raw)
    return expr


def field_text(layouts: Mapping[int, Layout], name: str) -> Column:
    """Trimmed text of field ``name`` (empty is null), per the line's period."""
    return F.nullif(F.trim(field_raw(layouts, name)), F.lit(""))


def parse_lines(
    lines: DataFrame,
    layouts: Mapping[int, Layout],
    fields: Sequence[str],
    types: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cut ``lines`` of the layouts' periods into ``fields``.

    Returns the columns to ``keep``, the line columns, ``period``, ``field_count`` (delimited lines;
    null for fixed width), ``layout_fields``, ``lrn`` (the record number), and
    one column per field, typed by ``types`` (``bigint`` and ``double`` values
    that do not parse are null; the default is trimmed text). ``fields`` must
    include ``logrecno``.
    """
    types = types or {}
    df = lines.withColumn("period", member_period("member")).where(F.col("period").isin(list(layouts)))
    parts = _split_parts(layouts, fields)
    df = df.withColumn("_parts", parts if parts is not None else F.lit(None).cast("array<string>"))
    nfields = None
    for period, lay in layouts.items():
        cond = F.col("period") == period
        n = F.lit(len(lay.names))
        nfields = F.when(cond, n) if nfields is None else nfields.when(cond, n)
    cols = [F.col(c) for c in [*keep, *LINE_COLUMNS]] + [
        F.col("period"),
        _field_count(layouts).alias("field_count"),
        nfields.alias("layout_fields"),
    ]
    for f in fields:
        t = types.get(f, "string")
        if t in ("bigint", "double"):
            # try_cast ignores surrounding blanks and gives null for empty text
            text = field_raw(layouts, f).try_cast(t)
        else:
            text = field_text(layouts, f)
        cols.append(text.alias(f))
    return df.select(*cols).withColumn("lrn", to_bigint("logrecno"))


def quarantine_reason(parsed: DataFrame, check_field_count: bool) -> Column:
    """Why a parsed line cannot be a record, or null when it can."""
    reason = F.when(F.trim(F.col("line")) == "", "blank line")
    if check_field_count:
        reason = reason.when(F.col("field_count") > F.col("layout_fields"), "more fields than the layout")
    return reason.when(F.col("lrn").isNull(), "no integer LOGRECNO")


def best_lines(parsed: DataFrame, length: Column | None = None) -> DataFrame:
    """One line per record ``(period, stusab, lrn)``: the longest, then the latest.

    ``length`` defaults to the length of ``line``. Identical repeats are
    resolved by the same rule. The window is keyed by the record number, so an
    area with a large share of the lines still spreads over many tasks.
    """
    size = F.length("line") if length is None else length
    w = Window.partitionBy("period", "stusab", "lrn").orderBy(size.desc(), F.col("line_no").desc())
    return parsed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def resolved_lines(lines: DataFrame, layouts: Mapping[int, Layout], delivery: str | None = None) -> DataFrame:
    """Raw lines with one for each record, and every line that can't be a record with its ``reason``.

    Only area and record number are cut, so what is shuffled is the line as it
    is. ``delivery`` names a column that tells later deliveries by higher values:
    the latest wins, and within it the longest line, then the last one.
    """
    keep = [delivery] if delivery else []
    keyed = parse_lines(lines, layouts, ["stusab", "logrecno"], keep=keep)
    keyed = keyed.withColumn("reason", quarantine_reason(keyed, True))
    # a line without a record number is a group of its own, so that many of them never meet in one task
    place = [F.when(F.col("reason").isNotNull(), F.col(c)) for c in [*keep, "archive", "member", "line_no"]]
    order = [*(F.col(c).desc() for c in keep), F.length("line").desc(), F.col("line_no").desc()]
    w = Window.partitionBy("period", "stusab", "lrn", *place).orderBy(*order)
    best = keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return best.select(*keep, *LINE_COLUMNS, "period", "reason")


def summary_lines(parsed: DataFrame, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Each ``(period, stusab)``'s summary record: its lowest record number's best line.

    As for segment-1 rows, a narrow aggregate finds the lowest record number per
    area, which after a size check is broadcast to filter the parsed lines in
    place; only the summary records' lines reach the final pick.
    """
    valid = parsed.where(F.col("lrn").isNotNull())
    first = valid.groupBy("period", "stusab").agg(F.min("lrn").alias("lrn"))
    first = bounded_broadcast(first, max_broadcast_rows)
    return best_lines(valid.join(first, ["period", "stusab", "lrn"], "left_semi"))
