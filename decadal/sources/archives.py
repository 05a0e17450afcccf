"""Expand zipped archives into raw text lines.

Spark has no ZIP codec, and an archive cannot be split, so each archive is one
unit of work: the archive paths are listed by Spark (no content is read on the
driver), spread over tasks, and each task opens its archives through the
Arrow file system of their URI, streaming the chosen members line by line.
Lines leave the task in bounded Arrow batches, so neither a large archive nor
a large member is ever held whole in memory. Parallelism comes from the number
of archives.

Output rows are ``archive, member, line_no, line``: the archive's file name,
the member's name, the one-based line number within the member and the line
decoded from ``encoding`` (ISO-8859-1 for the delivered files) without its
line ending.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "archive string, member string, line_no bigint, line string"

# Members holding records: 2000 files end in .upl, 2010 and 2020 files in .pl
# (and the national files in .npl).
RECORD_MEMBERS = r"\.(u|n)?pl$"


def _open(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _expand(member_pattern: str, encoding: str, batch_lines: int):
    pattern = re.compile(member_pattern)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path in pdf["path"]:
                archive = path.rstrip("/").rsplit("/", 1)[-1]
                with _open(path) as raw, zipfile.ZipFile(raw) as zf:
                    for info in zf.infolist():
                        name = info.filename.rsplit("/", 1)[-1]
                        if info.is_dir() or not pattern.search(name):
                            continue
                        with zf.open(info) as fh:
                            text = io.TextIOWrapper(fh, encoding=encoding, newline="")
                            numbers, lines = [], []
                            for i, line in enumerate(text, start=1):
                                numbers.append(i)
                                lines.append(line.rstrip("\r\n"))
                                if len(lines) >= batch_lines:
                                    yield _batch(archive, name, numbers, lines)
                                    numbers, lines = [], []
                            if lines:
                                yield _batch(archive, name, numbers, lines)

    return run


def _batch(archive: str, member: str, numbers: list[int], lines: list[str]) -> pd.DataFrame:
    n = len(lines)
    return pd.DataFrame(
        {"archive": [archive] * n, "member": [member] * n, "line_no": numbers, "line": lines}
    )


def archive_lines(
    spark: SparkSession,
    path: str,
    member_pattern: str = RECORD_MEMBERS,
    encoding: str = "iso-8859-1",
    batch_lines: int = 10_000,
    archives_per_task: int = 1,
) -> DataFrame:
    """Every line of the matching members of the ``*.zip`` archives below ``path``.

    ``member_pattern`` is a regular expression on the member's file name;
    members that do not match are skipped without being read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )
    # One partition per archive (or per few archives): the path list is tiny,
    # and hashing it spreads large archives over separate tasks.
    n = max(1, listing.count() // max(1, archives_per_task))
    spread = listing.repartition(n, "path").select("path")
    return spread.mapInPandas(_expand(member_pattern, encoding, batch_lines), LINES_SCHEMA).withColumn(
        "line_no", F.col("line_no").cast("bigint")
    )
