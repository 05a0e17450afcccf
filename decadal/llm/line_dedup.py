"""Remove lines that many documents repeat, with an index of levelled sorted runs.

Documents are taken in batches, from the largest id down. The index holds runs:
tables of line hashes, sorted by hash, each with the number of documents that
hold the line and the largest of their ids. A new batch is merged against the
runs by an anti-join: lines that a run already knows to be common need no
further entry, and all others are added as a run of their own. When a level has
``fanout`` runs, they are compacted into one run of the next level. So a line
that stands in a third of all documents costs the index a few entries, and a
batch is compared with a number of runs that grows only with the logarithm of
the number of batches.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decadal.config import working_folder
from decadal.llm.doc_ranges import id_ranges
from decadal.llm.text_arrays import schema_with

MIN_DOCUMENTS = 5
MIN_CHARS = 40
BATCHES = 6
FANOUT = 3


def line_key(line: bytes) -> bytes:
    """What two lines must share to count as the same: no outer white space, A-Z in lower case."""
    return line.strip(b" \t\n\v\f\r").lower()


def _digest(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit hash of a line's key, or none if the key is shorter than ``min_chars`` characters."""
    key = line_key(line)
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode().split(b"\n")


class LineRuns:
    """The index: levels of sorted runs below ``folder``, each row ``(key, n_docs, top_doc)``.

    Batches must be added from the largest document ids to the smallest.
    """

    def __init__(self, spark, folder: str, min_documents: int = MIN_DOCUMENTS, fanout: int = FANOUT):
        self.spark = spark
        self.folder = folder
        self.min_documents = min_documents
        self.fanout = fanout
        self.levels: list[list[str]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``(doc_id, key)`` rows, one for each document and line."""
        batch = lines.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("top_doc"))
        known = self._runs(F.col("n_docs") >= self.min_documents)
        if known is not None:
            batch = batch.join(known.select("key"), "key", "left_anti")
        self._write(batch, 0)

    def common(self) -> DataFrame:
        """Every line held by ``min_documents`` documents or more, with the largest id among them."""
        return self._merged(self._runs()).where(F.col("n_docs") >= self.min_documents)

    def _runs(self, where=None) -> DataFrame | None:
        runs = [self.spark.read.parquet(path) for level in self.levels for path in level]
        if where is not None:
            runs = [run.where(where) for run in runs]
        return reduce(DataFrame.union, runs) if runs else None

    @staticmethod
    def _merged(runs: DataFrame) -> DataFrame:
        return runs.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("top_doc").alias("top_doc"))

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}/{uuid.uuid4().hex}"
        run.sortWithinPartitions("key").write.parquet(path)
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            full = reduce(DataFrame.union, [self.spark.read.parquet(p) for p in self.levels[level]])
            self.levels[level] = []
            self._write(self._merged(full), level + 1)


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    batches: int = BATCHES,
) -> DataFrame:
    """Drop every line that ``min_documents`` documents hold, but from the one with the largest id.

    Texts are split at line feeds. Lines are the same if they agree without
    white space at their ends and with A-Z in lower case; lines whose key is
    shorter than ``min_chars`` characters always stay. Returns the rows of
    ``docs`` with ``text_col`` made of the lines that stay, and two more columns,
    ``n_lines`` (before dropping) and ``n_dropped``, in place of any of those names.

    A null text has one empty line and stays null. Rows that share an id are
    one document for the choice of the line that stays, but each counts as a
    document. Rows without an id keep all their lines and are not counted. An
    empty table gives an empty table.
    """
    spark = docs.sparkSession
    folder = working_folder(spark, "line_runs")

    def keys(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, found = [], []
            for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                own = {_digest(line, min_chars) for line in _lines(text.as_py())} - {None}
                ids.extend([doc] * len(own))
                found.extend(own)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "key"])

    known = docs.where(F.col(id_col).isNotNull())
    ranges = id_ranges(known, id_col, batches)
    held = known.select(F.col(id_col).cast("long"), text_col).mapInArrow(keys, "doc_id long, key binary")
    held.withColumn("batch", ranges.number(F.col("doc_id"))).write.partitionBy("batch").parquet(f"{folder}/lines")
    held = spark.read.schema("doc_id long, key binary, batch int").parquet(f"{folder}/lines")

    runs = LineRuns(spark, f"{folder}/runs", min_documents)
    for batch in reversed(range(len(ranges.starts) + 1)):
        runs.add(held.where(F.col("batch") == batch))

    # as a stored table, repeated lines are joined without a shuffle while they are few, and a hot one is split beyond that
    runs.common().write.parquet(f"{folder}/common")
    surplus = (
        held.join(spark.read.parquet(f"{folder}/common"), "key")
        .where(F.col("doc_id") != F.col("top_doc"))
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("keys"))
    )

    out = docs.drop("n_lines", "n_dropped")
    at = out.columns.index(text_col)
    kept_schema = schema_with(out, "n_lines long, n_dropped long")

    def keep(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(part.column(at), part.column(part.num_columns - 1)):
                text, drop = text.as_py(), drop.as_py()
                lines = _lines(text)
                n_lines.append(len(lines))
                if drop:
                    drop = set(drop)
                    lines = [line for line in lines if _digest(line, min_chars) not in drop]
                    text = b"\n".join(lines).decode()
                texts.append(text)
                n_dropped.append(n_lines[-1] - len(lines))
            arrays = part.columns[:-1]
            arrays[at] = pa.array(texts, part.column(at).type)
            names = [*part.schema.names[:-1], "n_lines", "n_dropped"]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names)

    surplus = surplus.withColumnRenamed("doc_id", "__surplus_id").withColumnRenamed("keys", "__surplus_keys")
    return (
        out.join(surplus, F.col(id_col) == F.col("__surplus_id"), "left")
        .drop("__surplus_id")
        .mapInArrow(keep, kept_schema)
    )
