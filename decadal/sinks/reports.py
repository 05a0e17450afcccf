"""Writers for result tables and small reports.

Large tables are written in parallel, one file per task, optionally
partitioned by ``period`` so later reads prune whole decades. Only reports the
caller knows to be small (a row per area or zone) are gathered into a single
file, and only on request.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Quotes are doubled, and outer spaces belong to the text.
CSV_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Quoted empty text is read as such, and only a field with nothing in it as null.
CSV_READ = {**CSV_TEXT, "multiLine": True, "nullValue": "\0", "emptyValue": ""}


def write_table(df: DataFrame, path: str, partition_by: str | None = "period", fmt: str = "parquet") -> None:
    """Write a table in parallel, replacing what was at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.format(fmt).save(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines, replacing what was at ``path``."""
    df.write.mode("overwrite").json(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headed CSV, replacing what was at ``path``; one part file only on request."""
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").csv(path, header=True, **CSV_TEXT)


def write_report(df: DataFrame, path: str) -> None:
    """A small report as one headed CSV part in folder ``path``, replaced on rerun.

    Gathering into one task is only for report-sized inputs; the row order of a
    sorted input is kept.
    """
    write_csv(df, path, single_file=True)


def append_csv(df: DataFrame, path: str, reset: bool = False) -> None:
    """Add rows to a CSV report folder; ``reset`` replaces the folder first.

    Each appended part carries its own header line, which CSV readers with
    ``header=True`` skip per file, so a reset-then-append report reads back
    without repeated headers.
    """
    df.write.mode("overwrite" if reset else "append").csv(path, header=True)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV as written here: nulls, empty texts, spaces, quotes and line breaks come back as they were."""
    return spark.read.schema(schema).csv(path, header=True, **CSV_READ)


def write_csv_in_turn(spark: SparkSession, parts: Iterable[DataFrame], path: str, schema: StructType) -> None:
    """Write a CSV report part by part below one header, replacing what was at ``path``.

    A report without any part has the header alone. Each part becomes one
    file, so this is only for report-sized parts.
    """
    parts = list(parts) or [spark.createDataFrame([], schema)]
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append" if i else "overwrite").csv(path, header=not i, **CSV_TEXT)


def read_csv_in_turn(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report that ``write_csv_in_turn`` wrote; its header stands in one of the files only."""
    texts = StructType()
    header = F.lit(True)
    for name in schema.names:
        texts = texts.add(name, "string")
        header = header & F.col(name).eqNullSafe(F.lit(name))
    rows = spark.read.schema(texts).csv(path, header=False, **CSV_READ).where(~header)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def export_named_csv(spark: SparkSession, df: DataFrame, folder: str, name: str) -> str:
    """Write a report as the single file ``<folder>/<name>.csv``, replacing any earlier one.

    The rows are written as one part file to a staging folder next to the
    target and the part is then renamed, through the Hadoop file system of the
    target path. Only for report-sized results.
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    hfs = jvm.org.apache.hadoop.fs
    conf = sc._jsc.hadoopConfiguration()
    staging = f"{folder.rstrip('/')}/_staging_{name}_{uuid.uuid4().hex}"
    write_report(df, staging)
    target = hfs.Path(f"{folder.rstrip('/')}/{name}.csv")
    staged = hfs.Path(staging)
    fs = staged.getFileSystem(conf)
    part = [s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-")][0]
    # atomic replace of an earlier export
    opts = sc._gateway.new_array(hfs.Options.Rename, 1)
    opts[0] = hfs.Options.Rename.OVERWRITE
    hfs.FileContext.getFileContext(target.toUri(), conf).rename(part, target, opts)
    fs.delete(staged, True)  # the staging folder was made by this call
    return target.toString()
