"""Write and read converted segment-1 files: one headed CSV per area and period.

Converted files are laid out as ``.../datasets/<period>/<stusab>00001.csv``, or as
``write_segment1_files`` stores them, in a folder for each period and area.
All of them are read in one scan; the period and the file name come from each
row's file path (``_metadata``), and the file's modification time stands for
the load time. The scan is split across tasks like any CSV scan, so the number
of files does not limit parallelism, and a narrow projection of the result
prunes the columns Spark parses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.sources.tables import SEGMENT1_MEASURES

KEY_FIELDS = ("fileid", "stusab", "chariter", "cifsn", "logrecno")
SEGMENT1_FILES = "*00001.csv"


def segment1_schema(measures: Sequence[str] = SEGMENT1_MEASURES) -> str:
    """DDL schema of a converted segment-1 file: the key fields, then the counts."""
    return ", ".join([*(f"{k} string" for k in KEY_FIELDS), *(f"{m} bigint" for m in measures)])


def write_segment1_files(records: DataFrame, root: str, measures: Sequence[str] = SEGMENT1_MEASURES) -> None:
    """Write records as headed CSV files below ``<root>/datasets``, replacing what was there.

    Rows are gathered by period and area, and a large area is spread over
    several files, so there are neither many small files nor one huge one.
    """
    rows = records.select("period", F.col("stusab").alias("area"), *KEY_FIELDS, *measures).hint("rebalance", "period", "area")
    rows.write.mode("overwrite").partitionBy("period", "area").csv(f"{root}/datasets", header=True)


def read_segment1_files(
    spark: SparkSession,
    root: str,
    measures: Sequence[str] = SEGMENT1_MEASURES,
    file_glob: str = SEGMENT1_FILES,
) -> DataFrame:
    """Rows of every converted segment-1 file below ``root``, in the ingested table's form.

    Columns: ``source_file`` (the path from ``datasets/`` on), ``period``, the
    five key fields, ``loaded_at`` and the counts. Fields are taken by
    position after the header line; a count that is not a whole number is null.
    """
    rows = (
        spark.read.option("header", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", file_glob)
        .option("mode", "PERMISSIVE")
        .schema(segment1_schema(measures))
        .csv(root)
    )
    path = F.col("_metadata.file_path")
    return rows.select(
        F.regexp_extract(path, r"(datasets/(period=)?[0-9]{4}/.+)$", 1).alias("source_file"),
        F.regexp_extract(path, r"datasets/(?:period=)?([0-9]{4})/", 1).try_cast("int").alias("period"),
        *KEY_FIELDS,
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        *measures,
    )
