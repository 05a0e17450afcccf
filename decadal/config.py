"""Session-level settings the library reads but never changes."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Most rows a side may hold before it is shipped to every executor as a
# broadcast; beyond this a shuffle join is planned instead.
BROADCAST_ROW_LIMIT = 200_000

# Periods of the decennial panel, in order.
PERIODS = (2000, 2010, 2020)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster, taken from ``spark.checkpoint.dir``.

    Written tables, streaming checkpoints, report folders and RDD checkpoints
    of the named questions live below it. The setting belongs to the
    deployment and is only read. A session without one (a notebook, a test)
    gets ``checkpoints`` below its warehouse folder, which is shared storage
    wherever tables are written, and the context's checkpoint folder is set
    to it so ``DataFrame.checkpoint`` works.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
        spark.conf.set("spark.checkpoint.dir", value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def output_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where a job on the tables in ``base_dir`` writes unless told otherwise; every source has its own place."""
    source = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/decadal/{name}/{source}"


def _file_system(spark: SparkSession, path: str):
    """A path and the file system it lies in."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target)


def _delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made."""
    files, target = _file_system(spark, path)
    files.delete(target, True)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder in the shared folder for tables that only one run needs; it is deleted at the end."""
    path = f"{shared_dir(spark)}/decadal/scratch/{name}-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        _delete(spark, path)


_working: ContextVar[list[str] | None] = ContextVar("working_folders", default=None)


def working_folder(spark: SparkSession, name: str) -> str:
    """A new folder for tables that a lazy result still reads; see ``working_folders_deleted``."""
    path = f"{shared_dir(spark)}/decadal/working/{name}-{uuid.uuid4().hex}"
    made = _working.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def working_folders_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete all working folders made inside the block at its end; results must be stored by then."""
    made: list[str] = []
    outer = _working.set(made)
    try:
        yield
    finally:
        _working.reset(outer)
        for path in made:
            _delete(spark, path)
