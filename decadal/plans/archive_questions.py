"""From zipped archives to typed segment-1 records.

Archives are split into members, which are stored once; what can't be read is
quarantined with the reason. The members' lines feed every later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.config import output_dir
from decadal.plans.ingest_questions import ingest_lines
from decadal.sinks.reports import write_table
from decadal.sources.archive_members import member_lines, split_archives
from decadal.sources.segments import KEY_FIELDS, segment_layouts, segment_member_pattern
from decadal.sources.tables import SEGMENT1_MEASURES, read_table

SEGMENT1_COLUMNS = ["period", *KEY_FIELDS, *SEGMENT1_MEASURES]


def stored_members(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Split all archives and store their members below ``root``, and those that can't be read in quarantine."""
    write_table(split_archives(read_table(spark, base_dir, "raw_archives")), f"{root}/archive_members", None)
    members = spark.read.parquet(f"{root}/archive_members")
    unreadable = members.where(F.col("reason").isNotNull()).select("archive_id", "archive", "reason")
    write_table(unreadable, f"{root}/archives_quarantine", None)
    return members.where(F.col("reason").isNull())


def expand_archives(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every text line of every member of the zipped archives, packing lists included.

    Lines keep their blanks and control characters. An archive that is broken
    gives no line at all; it is listed in ``archives_quarantine`` beside the
    stored members, with the reason.
    """
    return member_lines(stored_members(spark, base_dir, out_dir or output_dir(spark, base_dir, "archives")))


def ingest_segment1(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read segment 1 of all periods from the archives into one typed table, the national file included.

    A record is a period, an area and a record number. If it was delivered more
    than once the latest archive wins, and within one the longest line, then the
    last. Fields that a short line lacks are null, and so are counts that aren't
    whole numbers. Lines that can't be a record are in ``segment1_quarantine``.
    """
    root = out_dir or output_dir(spark, base_dir, "archives")
    layouts = segment_layouts(read_table(spark, base_dir, "record_layouts"), 1)
    members = stored_members(spark, base_dir, root).where(F.col("member").rlike(segment_member_pattern(1, national=True)))
    types = {m: "bigint" for m in SEGMENT1_MEASURES}
    return ingest_lines(
        member_lines(members), layouts, SEGMENT1_COLUMNS, types, f"{root}/segment1", f"{root}/segment1_quarantine", delivery="archive_id"
    )
