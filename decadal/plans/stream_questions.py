"""Streaming questions: incremental geography ingest and running period totals.

Each keeps its checkpoint and output below the shared folder, in a place
derived from the source folder, so running it again resumes the same stream:
files already consumed are not read again and the result stays the same. If one
of them was replaced since, a new stream starts.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal import __version__
from decadal.config import folder_exists, shared_dir
from decadal.plans.ingest_questions import ingest_sql
from decadal.plans.panel_questions import PERIOD_TOTALS_SQL
from decadal.sinks.reports import write_table
from decadal.sources.geography import GEO_COLUMNS, GEO_FIELDS
from decadal.sources.tables import read_table
from decadal.streaming.geo_stream import geo_stream_table, start_geo_ingest
from decadal.streaming.running_totals import running_totals, start_running_totals

GEO_FILES = "geo_lines*.parquet"
SEGMENT1_FILES = "pl_segment1*.parquet"


FILES_SCHEMA = "generation string, path string, modificationTime timestamp, length long"


@contextmanager
def _stream_place(spark: SparkSession, name: str, base_dir: str, files: str, place: str | None) -> Iterator[str]:
    """Where the stream keeps its checkpoint and output.

    The files it has consumed are listed beside it. While all of them are as
    they were, the same stream goes on; if one was replaced or is gone, a new
    stream starts from nothing. The library version is part of the place,
    since a checkpoint is only resumed by the code that wrote it.
    """
    if place:
        yield place
        return
    source = f"{base_dir.rstrip('/')}/{files}"
    tag = hashlib.sha1(f"{__version__}:{source}".encode()).hexdigest()[:12]
    root = f"{shared_dir(spark)}/decadal/streams/{name}/{tag}"
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    found = found.select("path", "modificationTime", "length").checkpoint()
    known, generation = f"{root}/consumed", uuid.uuid4().hex
    if folder_exists(spark, known):
        consumed = spark.read.schema(FILES_SCHEMA).parquet(known)
        first = consumed.first()
        if first and consumed.join(found, found.columns, "left_anti").isEmpty():
            generation = first.generation
    yield f"{root}/{generation}"
    write_table(found.select(F.lit(generation).alias("generation"), "*"), known, None)


def ingest_geo_stream(spark: SparkSession, base_dir: str, place: str | None = None) -> DataFrame:
    """Ingest geographic header lines as a stream; return the typed table so far."""
    layouts = read_table(spark, base_dir, "record_layouts")
    with _stream_place(spark, "geo_ingest", base_dir, GEO_FILES, place) as root:
        start_geo_ingest(spark, base_dir, layouts, f"{root}/out", f"{root}/checkpoint", file_glob=GEO_FILES).awaitTermination()
    return geo_stream_table(spark, f"{root}/out")


def running_period_totals_stream(spark: SparkSession, base_dir: str, place: str | None = None) -> DataFrame:
    """Keep the three period totals current as segment-1 rows stream in."""
    with _stream_place(spark, "running_totals", base_dir, SEGMENT1_FILES, place) as root:
        start_running_totals(spark, base_dir, f"{root}/state", f"{root}/checkpoint", file_glob=SEGMENT1_FILES).awaitTermination()
    return running_totals(spark, f"{root}/state")


INGEST_GEO_STREAM_SQL = ingest_sql("geo_lines", 0, GEO_COLUMNS, GEO_FIELDS, "TRUE")

RUNNING_PERIOD_TOTALS_STREAM_SQL = PERIOD_TOTALS_SQL
