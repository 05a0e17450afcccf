"""Ingest jobs: raw archive lines to typed, period-partitioned tables.

Each job reads the raw lines once. Area and record number decide which line
stands for a record (the longest, then the one with the highest line number) and
which lines cannot be records; these go to quarantine with archive, member, line
number and reason. Only the lines that are left are cut into all their fields.
The typed table is written partitioned by ``period``, replacing an earlier run,
and returned as written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.config import output_dir, scratch_folder
from decadal.functions.columns import member_period
from decadal.plans.reference_sql import int_sql, lines_cte_sql
from decadal.sinks.reports import write_table
from decadal.sources.geography import GEO_COLUMNS, GEO_FIELDS, GEO_RECORD_LENGTH, geo_layouts
from decadal.sources.layouts import Layout, check_record_width, load_layouts
from decadal.sources.raw_lines import LINE_COLUMNS, parse_lines, resolved_lines
from decadal.sources.segments import KEY_FIELDS, is_count, segment_member_pattern
from decadal.sources.tables import read_table

SEGMENT3_COLUMNS = ["period", *KEY_FIELDS, *[f"p005{i:04d}" for i in range(1, 11)]]
QUARANTINE_COLUMNS = [*LINE_COLUMNS, "period", "reason"]
RESOLVED_SCHEMA = "archive string, member string, line_no long, line string, reason string, period int"


def ingest_lines(
    lines: DataFrame,
    layouts: Mapping[int, Layout],
    columns: Sequence[str],
    types: Mapping[str, str],
    table_path: str,
    quarantine_path: str,
    delivery: str | None = None,
) -> DataFrame:
    """Resolve, quarantine, cut and write ``lines``; return the written table.

    ``delivery`` names a column that orders deliveries of the same record.
    """
    spark = lines.sparkSession
    with scratch_folder(spark, "lines") as staged:
        write_table(resolved_lines(lines, layouts, delivery), staged, None)
        records, _ = _write_resolved(spark.read.parquet(staged), layouts, columns, types, table_path, quarantine_path)
    return records


def _write_resolved(
    resolved: DataFrame,
    layouts: Mapping[int, Layout],
    columns: Sequence[str],
    types: Mapping[str, str],
    table_path: str,
    quarantine_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Write records and bad lines; return both as stored, also where there are none."""
    bad = resolved.where(F.col("reason").isNotNull())
    bad = bad.select(*[c for c in resolved.columns if c not in QUARANTINE_COLUMNS], *QUARANTINE_COLUMNS)
    write_table(bad, quarantine_path, None)
    fields = list(dict.fromkeys([*(c for c in columns if c != "period"), "logrecno"]))
    records = parse_lines(resolved.where(F.col("reason").isNull()), layouts, fields, types)
    records = records.select(*columns)
    write_table(records, table_path, "period")
    read = resolved.sparkSession.read
    return tuple(read.schema(rows.schema).parquet(path).select(*rows.columns) for rows, path in ((records, table_path), (bad, quarantine_path)))


def _out(spark: SparkSession, base_dir: str, name: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or output_dir(spark, base_dir, "tables")
    return f"{root}/{name}", f"{root}/{name}_quarantine"


def ingest_fixed_width_geo(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cut the fixed-width 2000 and 2010 geographic header lines into typed records."""
    lays = {p: lay for p, lay in geo_layouts(read_table(spark, base_dir, "record_layouts")).items() if lay.separator is None}
    for lay in lays.values():
        check_record_width(lay, GEO_RECORD_LENGTH)
    table, quarantine = _out(spark, base_dir, "geography_fixed_width", out_dir)
    return ingest_lines(read_table(spark, base_dir, "geo_lines"), lays, GEO_COLUMNS, GEO_FIELDS, table, quarantine)


def ingest_pipe_geo(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the pipe-separated 2020 geographic header lines into typed records."""
    lays = {p: lay for p, lay in geo_layouts(read_table(spark, base_dir, "record_layouts")).items() if lay.separator == "|"}
    lines = read_table(spark, base_dir, "geo_lines").where(F.col("member").endswith("geo2020.pl"))
    table, quarantine = _out(spark, base_dir, "geography_pipe", out_dir)
    return ingest_lines(lines, lays, GEO_COLUMNS, GEO_FIELDS, table, quarantine)


def ingest_segment3_2020(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the pipe-separated 2020 group-quarters lines (segment 3) into a typed table."""
    lays = {lay.period: lay for lay in load_layouts(read_table(spark, base_dir, "record_layouts"), ["seg3_2020"]).values()}
    lines = read_table(spark, base_dir, "segment_lines").where(F.col("member").endswith("000032020.pl"))
    table, quarantine = _out(spark, base_dir, "segment3", out_dir)
    types = {c: "bigint" for c in SEGMENT3_COLUMNS if is_count(c)}
    return ingest_lines(lines, lays, SEGMENT3_COLUMNS, types, table, quarantine)


def _field_type(name: str) -> str:
    if is_count(name):
        return "bigint"
    return GEO_FIELDS.get(name, "string")


def ingest_all_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert every raw segment and geography member of all periods with its own layout.

    One typed table per layout (``geo_<period>``, ``seg1_<period>`` and so on),
    each with all of its layout's fields, plus a quarantine table per layout.
    Lines of members that no layout fits are quarantined as ``unrecognised``.
    Returns an inventory: per layout, the records written and the lines
    quarantined, read back from the written tables. A segment's lines are
    resolved for all periods at once and then cut period by period.
    """
    layouts = load_layouts(read_table(spark, base_dir, "record_layouts"))
    geo_lines = read_table(spark, base_dir, "geo_lines")
    seg_lines = read_table(spark, base_dir, "segment_lines")
    parts, fitting = [], F.lit(False)
    for segment in sorted({lay.segment for lay in layouts.values()}):
        own = {lay.period: lay for lay in layouts.values() if lay.segment == segment}
        lines, named = geo_lines, F.col("kind") == "geography"
        if segment:
            pattern = F.col("member").rlike(segment_member_pattern(segment, national=True))
            lines, named = seg_lines.where(pattern), (F.col("kind") == "segments") & pattern
        fitting = fitting | (named & F.col("period").isin(list(own)))
        with scratch_folder(spark, "lines") as staged:
            write_table(resolved_lines(lines, own), staged, "period")
            for lay in own.values():
                resolved = spark.read.schema(RESOLVED_SCHEMA).parquet(staged).where(F.col("period") == lay.period)
                parts.append(_convert(resolved, lay, *_out(spark, base_dir, f"all_files/{lay.layout_id}", out_dir)))
    every = geo_lines.select(*LINE_COLUMNS, F.lit("geography").alias("kind")).unionByName(
        seg_lines.select(*LINE_COLUMNS, F.lit("segments").alias("kind"))
    )
    unfit = every.withColumn("period", member_period("member")).where(~F.coalesce(fitting, F.lit(False)))
    _, quarantine = _out(spark, base_dir, "all_files/unrecognised", out_dir)
    write_table(unfit.select(*LINE_COLUMNS, "period", F.lit("no layout for the member").alias("reason")), quarantine, None)
    parts.append(
        spark.read.parquet(quarantine).agg(
            F.lit("unrecognised").alias("layout_id"),
            F.lit(None).cast("int").alias("period"),
            F.lit(None).cast("int").alias("segment"),
            F.lit(0).alias("fields"),
            F.lit(0).cast("long").alias("records"),
            F.count("*").alias("quarantined"),
            F.lit(quarantine).alias("path"),
        )
    )
    return reduce(DataFrame.unionByName, parts)


def _convert(resolved: DataFrame, layout: Layout, table: str, quarantine: str) -> DataFrame:
    """Write one layout's records and bad lines; return its row of the inventory."""
    if layout.separator is None:
        check_record_width(layout, GEO_RECORD_LENGTH)
    columns = ["period", *dict.fromkeys(layout.names)]
    types = {c: _field_type(c) for c in columns}
    written, bad = _write_resolved(resolved, {layout.period: layout}, columns, types, table, quarantine)
    tagged = written.select(F.lit(1).alias("ok")).unionByName(bad.select(F.lit(0).alias("ok")))
    return tagged.agg(
        F.lit(layout.layout_id).alias("layout_id"),
        F.lit(layout.period).alias("period"),
        F.lit(layout.segment).alias("segment"),
        F.lit(len(columns) - 1).alias("fields"),
        F.count(F.when(F.col("ok") == 1, 1)).alias("records"),
        F.count(F.when(F.col("ok") == 0, 1)).alias("quarantined"),
        F.lit(table).alias("path"),
    )


def ingest_sql(table: str, segment: int, columns: Sequence[str], types: Mapping[str, str], where: str) -> str:
    """Reference SQL of an ingest job: parse, drop unusable lines, keep the best line per record."""
    fields = {c: types.get(c, "string") for c in columns if c != "period"}
    lrn = int_sql("logrecno")
    return f"""WITH {lines_cte_sql(table, segment, fields, "p")},
v AS (SELECT * FROM p WHERE trim(line) <> '' AND {lrn} IS NOT NULL AND {where}
      QUALIFY row_number() OVER (PARTITION BY period, stusab, {lrn} ORDER BY length(line) DESC, line_no DESC) = 1)
SELECT {", ".join(columns)} FROM v"""


INGEST_FIXED_WIDTH_GEO_SQL = ingest_sql("geo_lines", 0, GEO_COLUMNS, GEO_FIELDS, "period IN (2000, 2010)")

INGEST_PIPE_GEO_SQL = ingest_sql(
    "(SELECT * FROM geo_lines WHERE member LIKE '%geo2020.pl')",
    0,
    GEO_COLUMNS,
    GEO_FIELDS,
    "period = 2020 AND len(string_split(line, '|')) <= "
    "(SELECT count(DISTINCT position) FROM record_layouts WHERE layout_id = 'geo_2020')",
)

INGEST_SEGMENT3_2020_SQL = ingest_sql(
    "(SELECT * FROM segment_lines WHERE member LIKE '%000032020.pl')",
    3,
    SEGMENT3_COLUMNS,
    {c: "bigint" for c in SEGMENT3_COLUMNS if is_count(c)},
    "len(string_split(line, '|')) <= "
    "(SELECT count(DISTINCT position) FROM record_layouts WHERE layout_id = 'seg3_2020')",
)
