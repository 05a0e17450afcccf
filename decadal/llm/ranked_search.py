"""Rank all documents for each item of a query set by the words they share.

Documents are reduced to the terms that items use, ordered by how many documents
hold them, and laid into a tree in which documents with the same frequent terms
share a path. Each node knows, for its documents, the most occurrences of every
term and the least length measure ``m``, which bound the score of any of them.
For each item the tree is searched depth first, best bound first; a branch is
left out only if its bound is below the last of the best documents found so far,
so the result is exact.

Texts are read once for each block of items. Trees are built from bounded runs of
documents within a task, and only each task's best documents are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from decadal.config import scratch_folder, shared_dir
from decadal.llm.text_arrays import ALPHANUMERIC, hash_flags, occurrences, slices, words_of

BEST = 10
# Distinct terms and items in one block; a block is sent to every task.
BLOCK_TERMS = 1 << 14
BLOCK_ITEMS = 1 << 10
# Documents that the search scores together at the end of a path.
LEAF = 64
# Size of a tree's table of occurrences, which bounds the documents of a tree.
TREE_BYTES = 1 << 26

_NO_ID = 1 << 63
VECTOR_SCHEMA = "doc_id long, n long, terms binary, tf binary"


@dataclass
class Items:
    """A block of items. ``hashes`` are all their terms, sorted; ``terms[i]`` are the places of item ``i``'s terms there."""

    ids: list
    hashes: np.ndarray
    terms: list[np.ndarray]


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """Items with their distinct terms in blocks of bounded size; rows that share an id are one item."""
    rows = items.groupBy(id_col).agg(F.concat_ws("\n", F.collect_set(text_col)).alias("text"))
    ids, own, seen = [], [], set()
    for item_id, text in rows.toLocalIterator():
        hashes = np.unique(words_of(pa.array([text], pa.large_string()), ALPHANUMERIC).hashes)
        if not len(hashes):
            continue
        if ids and (len(ids) >= BLOCK_ITEMS or len(seen) + len(hashes) > BLOCK_TERMS):
            yield _block(ids, own)
            ids, own, seen = [], [], set()
        ids.append(item_id)
        own.append(hashes)
        seen.update(hashes.tolist())
    if ids:
        yield _block(ids, own)


def _block(ids: list, own: list[np.ndarray]) -> Items:
    hashes = np.unique(np.concatenate(own))
    return Items(ids, hashes, [np.searchsorted(hashes, terms) for terms in own])


def term_vectors(docs: DataFrame, hashes: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Each document's number of terms, and how often it holds each of the wanted ones."""
    names = [field.split()[0] for field in VECTOR_SCHEMA.split(", ")]

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = hash_flags(hashes)
        for part in parts:
            for row, texts in slices(part.column(1)):
                words = words_of(texts, ALPHANUMERIC)
                i, j = occurrences(words.hashes, hashes, flags)
                doc = np.searchsorted(words.first, i, "right") - 1
                keys, tf = np.unique(doc * len(hashes) + j, return_counts=True)
                bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * len(hashes))
                terms, tf = (keys % len(hashes)).astype("<u4").tobytes(), tf.astype("<u4").tobytes()
                spans = [(4 * a, 4 * b) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                columns = [pa.array([data[a:b] for a, b in spans], pa.binary()) for data in (terms, tf)]
                yield pa.RecordBatch.from_arrays([part.column(0).slice(row, len(texts)), pa.array(words.counts()), *columns], names)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(count, VECTOR_SCHEMA)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed arrays, and how many each row has."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), "<u4"), np.fromiter((len(v) // 4 for v in values), np.int64, len(values))


def corpus_counts(vectors: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents that have terms, terms of all documents with repeats, and how many documents hold each wanted term."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms, np.int64)
        for part in parts:
            totals += np.bincount(_flat(part.column(0))[0], minlength=n_terms)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["term", "df"])

    holders = np.zeros(n_terms, np.int64)
    for term, df in vectors.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        holders[term] = df
    size = vectors.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    return size.docs, size.terms, holders


def _weight(holders: int, docs: int) -> int:
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * holders + 1)))


def _frequency_part(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """A term's share of a score before its weight: it grows with ``tf`` and shrinks with ``m``."""
    tf = tf.astype(np.int64)
    return (1_000_000_000 * tf) // (1000 * tf + 8 * m[:, None])


class DocumentTree:
    """Documents in the order of their paths, and the nodes above them.

    ``tf`` has a row for each document and a column for each term, the most
    frequent term first. Node ``i`` covers documents ``low[i]`` to ``high[i]``
    and has ``children[i]``, or none if it is a leaf; node 0 is the root.
    """

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray, n_terms: int):
        row = np.repeat(np.arange(len(sizes)), sizes)
        by_path = np.lexsort((terms, row))
        packed = terms[by_path].astype(">u4").tobytes()
        ends = (4 * np.cumsum(sizes)).tolist()
        paths = [packed[a:b] for a, b in zip([0, *ends], ends)]
        order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.doc_ids, self.m = doc_ids[order], m[order]
        self.tf = np.zeros((len(order), n_terms), np.uint32)
        self.tf[place[row], terms] = tf
        self._grow(_shared(self.tf))
        self._bound()

    def _grow(self, shared: np.ndarray) -> None:
        """Split nodes where paths part; small neighbouring branches stay together in one leaf."""
        self.low, self.high, self.children = [0], [len(self.m)], [[]]
        todo = [0]
        while todo:
            node = todo.pop()
            low, high = self.low[node], self.high[node]
            if high - low <= LEAF:
                continue
            inner = shared[low + 1 : high]
            cuts = (np.flatnonzero(inner == inner.min()) + low + 1).tolist()
            begin = end = low
            for cut in [*cuts, high]:
                if cut - begin > LEAF and end > begin:
                    self._add(node, begin, end, todo)
                    begin = end
                end = cut
            self._add(node, begin, high, todo)

    def _add(self, parent: int, low: int, high: int, todo: list[int]) -> None:
        node = len(self.low)
        self.low.append(low)
        self.high.append(high)
        self.children.append([])
        self.children[parent].append(node)
        todo.append(node)

    def _bound(self) -> None:
        """Every node's most occurrences of each term and least ``m``, from the leaves upwards."""
        self.most = np.empty((len(self.low), self.tf.shape[1]), np.uint32)
        self.least = np.empty(len(self.low), np.int64)
        for node in reversed(range(len(self.low))):
            below = self.children[node]
            own = slice(self.low[node], self.high[node])
            self.most[node] = self.most[below].max(axis=0) if below else self.tf[own].max(axis=0)
            self.least[node] = self.least[below].min() if below else self.m[own].min()

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], size: int) -> None:
        """Add the best documents for an item to the heap ``best`` of ``(score, -doc_id)``, which keeps ``size`` of them."""
        bounds = _frequency_part(self.most[:, terms], self.least) @ weights
        todo = [0]
        while todo:
            node = todo.pop()
            # equal scores may still win by a smaller id
            if bounds[node] < (best[0][0] if len(best) == size else 1):
                continue
            if self.children[node]:
                todo += sorted(self.children[node], key=bounds.__getitem__)
                continue
            own = slice(self.low[node], self.high[node])
            scores = _frequency_part(self.tf[own, terms], self.m[own]) @ weights
            for at in np.flatnonzero(scores >= (best[0][0] if len(best) == size else 1)).tolist():
                found = (int(scores[at]), -int(self.doc_ids[own.start + at]))
                if len(best) < size:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _shared(tf: np.ndarray) -> np.ndarray:
    """How many terms each document's path shares with the path before it; equal paths share more than any others."""
    held = tf > 0
    differs = held[1:] != held[:-1]
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), tf.shape[1])
    common = (held[1:] & (np.arange(tf.shape[1]) < first[:, None])).sum(axis=1)
    return np.concatenate(([0], np.where(first < tf.shape[1], common, tf.shape[1])))


def _trees(parts: Iterator[pa.RecordBatch], place: np.ndarray, docs: int, terms: int) -> Iterator[DocumentTree]:
    """Trees of as many documents as the table of occurrences has room for."""
    limit = max(LEAF, TREE_BYTES // (4 * len(place)))
    for part in parts:
        for begin in range(0, part.num_rows, limit):
            rows = part.slice(begin, limit)
            held, sizes = _flat(rows.column(2))
            tf, _ = _flat(rows.column(3))
            doc_ids = rows.column(0).fill_null(_NO_ID - 1).to_numpy()
            m = 10 + 90 * rows.column(1).to_numpy() * docs // terms
            # documents without any of the terms can't score
            some = sizes > 0
            if some.any():
                yield DocumentTree(doc_ids[some], m[some], sizes[some], place[held], tf, len(place))


def _best_of_block(vectors: DataFrame, items: Items, best: int) -> DataFrame:
    """Each task's best documents for every item: ``item, doc_id, score``."""
    docs, terms, holders = corpus_counts(vectors, len(items.hashes))
    place = np.empty(len(holders), np.int64)
    place[np.argsort(-holders, kind="stable")] = np.arange(len(holders))
    weights = np.array([_weight(int(df), docs) for df in holders], np.int64)
    queries = vectors.sparkSession.sparkContext.broadcast([(place[own], weights[own]) for own in items.terms])

    def rank(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple[int, int]]] = [[] for _ in queries.value]
        for tree in _trees(parts, place, docs, terms):
            for (own, weight), heap in zip(queries.value, found):
                tree.search(own, weight, heap, best)
        rows = [(item, None if doc == 1 - _NO_ID else -doc, score) for item, heap in enumerate(found) for score, doc in heap]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return vectors.mapInArrow(rank, "item long, doc_id long, score long")


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    best: int = BEST,
) -> DataFrame:
    """The ``best`` documents for each item: ``(item id), rank, doc_id, score``, the highest score first.

    Terms are runs of ASCII digits and letters and non-ASCII characters, with
    A-Z in lower case; they are told apart by 64-bit hashes. Rare terms weigh
    more, repeats count less and less, and long documents need more of them.
    Equal scores are ordered by document id, rows without an id last. Documents
    that share no term with an item aren't listed, so an item may have fewer.

    Null and empty texts have no terms. Items that share an id are one item
    with the terms of all; items without terms aren't listed. Documents that
    share an id are ranked each. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    id_type = items.schema[item_col].dataType
    found = spark.createDataFrame([], StructType([StructField(item_col, id_type), *(StructField(c, LongType()) for c in ("doc_id", "score"))]))
    for block in item_blocks(items, item_col, item_text_col):
        with scratch_folder(spark, "term_vectors") as folder:
            term_vectors(docs, block.hashes, id_col, text_col).write.parquet(folder)
            own = _best_of_block(spark.read.parquet(folder), block, best)
            order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
            own = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            # a few rows for each item, kept when the vectors are gone
            own = own.checkpoint()
        names = spark.createDataFrame(list(enumerate(block.ids)), StructType([StructField("item", LongType()), StructField(item_col, id_type)]))
        found = found.unionByName(own.join(F.broadcast(names), "item").select(item_col, "doc_id", "score"))
    order = Window.partitionBy(item_col).orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.select(item_col, F.row_number().over(order).alias("rank"), "doc_id", "score")
