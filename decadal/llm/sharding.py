"""Deal rows into shards in a reproducible random order that can be computed both ways.

Rows are numbered from 0 in the order of their ids. A Feistel network with a
seed permutes the numbers 0 to n-1: it permutes the next larger power of four,
and numbers that land outside are walked on until they land inside. A row's
shard and slot are the remainder and quotient of its permuted number, so shard
sizes differ by one row at most, and the row behind any shard and slot is found
by running the network backwards, without a search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decadal.llm.doc_ranges import id_ranges, range_count
from decadal.llm.text_arrays import mixed, schema_with

SHARDS = 16
SEED = 20_240_229
_ROUNDS = 6


def _walk(numbers: np.ndarray, size: int, seed: int, rounds: range) -> np.ndarray:
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    backwards = rounds.step < 0
    out = numbers.astype(np.uint64, copy=True)
    left_to_do = np.ones(len(out), bool)
    while left_to_do.any():
        x = out[left_to_do]
        high, low = x >> half, x & mask
        for r in rounds:
            key = np.uint64((seed * 0x9E3779B97F4A7C15 + r) % (1 << 64))
            if backwards:
                high, low = low ^ (mixed(high ^ key) & mask), high
            else:
                high, low = low, high ^ (mixed(low ^ key) & mask)
        out[left_to_do] = high << half | low
        left_to_do = out >= size
    return out.astype(np.int64)


def permuted(numbers: np.ndarray, size: int, seed: int = SEED) -> np.ndarray:
    """Where each row number below ``size`` lands in the shuffled order."""
    return _walk(numbers, size, seed, range(_ROUNDS))


def row_number_at(shard: int, slot: int, size: int, shards: int = SHARDS, seed: int = SEED) -> int:
    """The row number that lies in a slot of a shard: the inverse of the shuffle."""
    place = np.array([slot * shards + shard])
    if not 0 <= shard < shards or not 0 <= place[0] < size:
        raise IndexError(f"shard {shard} has no slot {slot}")
    return int(_walk(place, size, seed, range(_ROUNDS - 1, -1, -1))[0])


def numbered_rows(rows: DataFrame, id_col: str) -> tuple[DataFrame, int]:
    """Add ``row_no``, the rank of each row by id from 0, and return the number of rows.

    The id is cut into ranges whose row counts are summed up to offsets; rows
    are then ranked within their range. Null ids come first, and rows that
    share an id are ordered by their other columns.
    """
    ranges = id_ranges(rows, id_col, range_count(rows))
    rows = rows.withColumn("range_no", ranges.number(F.col(id_col)))
    counts = {r.range_no: r["count"] for r in rows.groupBy("range_no").count().collect()}
    offsets = [0]
    for i in range(len(ranges.starts) + 1):
        offsets.append(offsets[-1] + counts.get(i, 0))
    others = [F.col(c) for c in rows.columns if c not in (id_col, "range_no")]
    order = Window.partitionBy("range_no").orderBy(F.col(id_col).asc_nulls_first(), *others)
    before = F.get(F.array(*[F.lit(n).cast("long") for n in offsets]), F.col("range_no"))
    return rows.withColumn("row_no", before + F.row_number().over(order) - 1).drop("range_no"), offsets[-1]


def shard_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Give every document a shard and a slot, gapless from 0 in each shard.

    Returns ``(id, size, text_crc32, row_no, shard, slot)``: ``size`` is the
    text's UTF-8 bytes plus 1, ``text_crc32`` its checksum. A null text counts
    as an empty one. Rows without an id, and rows that share one, get places of
    their own; rows that are equal throughout are interchangeable. An empty
    table gives an empty table.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows, size = numbered_rows(
        docs.select(F.col(id_col), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), id_col
    )

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at = permuted(part.column("row_no").to_numpy(), size, seed)
            arrays = [*part.columns, pa.array((at % shards).astype(np.int32)), pa.array(at // shards)]
            yield pa.RecordBatch.from_arrays(arrays, [*part.schema.names, "shard", "slot"])

    return rows.mapInArrow(place, schema_with(rows, "shard int, slot long"))
