"""Group near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles, and a sketch holds its minwise
values under many hash functions. Documents start at the root of a tree. Every
node picks one of the functions, sometimes two, and sends a document to the
child for its value there, so that two documents as alike as the threshold
share one child on average at any depth, while others soon part. Small nodes
are compared exhaustively; large ones branch again. Independent trees repeat
this until a pair at the threshold is met with the probability wanted. The
deeper a pair must stay together, the more trees that takes, so documents whose
nodes branch again are sent down further trees. Once that would cost more than
to compare all documents left in large nodes with each other, this is done.

Two things keep the work linear in large groups of copies. Documents with equal
sets are one document from the start. And since groups are what is asked for,
each document is first compared with one member of its node only, and
afterwards nodes are searched further only for links between documents that are
not yet in one group. A sketch also tells, for each of many bits, whether an odd
number of shingles falls on it. Where two documents differ in more bits than
their sizes allow at the threshold, the pair is out, so that hardly any but real
links remain. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decadal.config import working_folder
from decadal.llm.components import connected_components
from decadal.llm.text_arrays import NOT_SPACE, mixed, shingle_hashes, slices, words_of

SHINGLE_WORDS = 5
# Share of the union that two documents must have in common, in hundredths.
PERCENT = 80
# Minwise values in a sketch, of one byte each, and bits that tell odd from even numbers of shingles.
VALUES = 64
BITS = 2048
# Share of the pairs at the threshold that may be missed; the number of trees follows from it.
MISSED = 0.00003
FIRST_DEPTH = 3
# A node with more documents branches again.
NODE_LIMIT = 4096
# Children that a document goes to from a node, on average.
CHILDREN = 1.25

_WIDTH = VALUES + BITS // 8
_FUNCTIONS = mixed(np.arange(1, VALUES + 1, dtype=np.uint64))
_FLIPS = (_FUNCTIONS >> np.uint64(32)).astype(np.uint32)
_FACTORS = _FUNCTIONS.astype(np.uint32) | np.uint32(1)


def least_agreement(percent: int, values: int, deviations: float = 4.5) -> int:
    """Values that two documents at the threshold agree in, but for one pair in 100,000 at 4.5 standard deviations."""
    share = percent / 100
    return max(1, int(values * share - deviations * (values * share * (1 - share)) ** 0.5))


@cache
def trees_needed(percent: int, depth: int) -> int:
    """Trees after which no more than ``MISSED`` of the pairs at the threshold have shared no node at ``depth``.

    Sketches of such pairs agree in more or fewer values by chance, and a pair
    that agrees in few is parted more often in every tree.
    """
    agreeing = np.arange(VALUES + 1)
    chance = np.array([comb(VALUES, k) * (percent / 100) ** k * (1 - percent / 100) ** (VALUES - k) for k in range(VALUES + 1)])
    one, both = agreeing / VALUES, agreeing * (agreeing - 1) / (VALUES * (VALUES - 1))
    together = np.ones(VALUES + 1)
    for _ in range(depth):
        together = CHILDREN * one * together - (CHILDREN - 1) * both * together**2
    # pairs that agree in fewer values are not compared at all
    agreeing = agreeing >= least_agreement(percent, VALUES)
    chance, apart = chance[agreeing], 1 - together[agreeing]
    enough = 1
    while chance @ apart**enough > MISSED:
        enough *= 2
    return bisect_left(range(enough), True, lo=enough // 2, key=lambda trees: bool(chance @ apart**trees <= MISSED))


def most_odd_bits(sizes: np.ndarray, percent: int, deviations: float = 4.5) -> np.ndarray:
    """Bits that two sets at the threshold differ in at most, by the sum of their sizes.

    Sets differ in no more bits than shingles. If they differ in many shingles,
    some fall on one bit, and the number of bits is taken from its distribution.
    """
    shingles = sizes * ((100 - percent) / (100 + percent))
    apart = np.exp(-4 * shingles / BITS)
    mean = BITS / 2 * (1 - np.sqrt(apart))
    variance = np.maximum(BITS / 4 * (1 - apart) - shingles * apart, 0)
    return np.minimum(shingles + 1e-6, mean + deviations * np.sqrt(variance))


def may_be_alike(sizes: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sketches may belong to sets at the threshold; ``sizes`` holds the sums of both sets' sizes."""
    odd = np.bitwise_count(one[:, VALUES:] ^ other[:, VALUES:]).sum(axis=1, dtype=np.int64)
    return odd <= most_odd_bits(sizes, percent)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of fewer words is one shingle."""
    for _, part in slices(texts):
        words = words_of(part, NOT_SPACE)
        every = shingle_hashes(words.hashes, width)
        for begin, end in zip(words.first[:-1], words.first[1:]):
            if end - begin >= width:
                yield np.unique(every[begin : end - width + 1])
            else:
                yield shingle_hashes(words.hashes[begin:end], end - begin) if end > begin else every[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One byte of the least value under each hash function, then the bits on which an odd number of shingles falls."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for begin in range(0, len(short), 1 << 12):
        part = short[begin : begin + (1 << 12), None]
        np.minimum(least, ((part ^ _FLIPS) * _FACTORS).min(axis=0), out=least)
    least = (least ^ least >> np.uint32(8) ^ least >> np.uint32(16)).astype(np.uint8)
    counts = np.bincount((shingles % np.uint64(BITS)).astype(np.int64), minlength=BITS)
    return np.concatenate((least, np.packbits((counts & 1).astype(np.uint8))))


def _children(nodes: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The children that documents go to from their nodes, as (row, child); ``CHILDREN`` on average."""
    chance = mixed(nodes)
    rows = np.arange(len(nodes))
    picks = (chance % np.uint64(VALUES)).astype(np.int64)
    twice = rows[chance >> np.uint64(62) == 0]
    others = (picks[twice] + 1 + (chance[twice] >> np.uint64(16)).astype(np.int64) % (VALUES - 1)) % VALUES
    rows, picks = np.concatenate((rows, twice)), np.concatenate((picks, others))
    step = (picks * 256 + sketches[rows, picks] + 1).astype(np.uint64)
    return rows, mixed(nodes[rows] + step * np.uint64(0x9E3779B97F4A7C15))


def _sketches(column: pa.Array, width: int = _WIDTH) -> np.ndarray:
    offsets = np.frombuffer(column.buffers()[1], np.int32)
    begin = int(offsets[column.offset]) if len(column) else 0
    data = np.frombuffer(column.buffers()[2], np.uint8) if len(column) else np.zeros(0, np.uint8)
    return data[begin : begin + len(column) * width].reshape(-1, width)


def _binary(sketches: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(sketches)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * data.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


_FOUND = "a long, b long, node long"


def _found(a=(), b=(), ids=(), nodes=()) -> pa.RecordBatch:
    """Pairs ``(a, b)`` to confirm, and documents ``a`` with a ``node`` to search on, in one table."""
    n, m = len(a), len(ids)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate((a, ids)).astype(np.int64)),
            pa.concat_arrays([pa.array(b, pa.int64()), pa.nulls(m, pa.int64())]),
            pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(np.asarray(nodes).astype(np.int64))]),
        ],
        ["a", "b", "node"],
    )


_PLANTED = "node long, id long, sketch binary, place int"
# One document in so many tells which nodes are crowded.
COUNTED = 8


class Crowded:
    """Nodes that are dealt to several tasks, each with a copy of the node's ``first`` document.

    A row's ``place`` is -1 in any other node. Here it is odd, and even for the
    copies, which stand ahead of the rows of their task; ``place`` halved tells the task.
    """

    def __init__(self, rows=()):
        columns = np.array(sorted(rows), np.int64).reshape(-1, 3)
        self.nodes, self.first, self.tasks = columns.T.copy()

    def places(self, nodes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every row's index and place; the first documents come once for each task."""
        rows, places = np.arange(len(nodes)), np.full(len(nodes), -1, np.int32)
        if not len(self.nodes):
            return rows, places
        at = np.minimum(np.searchsorted(self.nodes, nodes), len(self.nodes) - 1)
        here = self.nodes[at] == nodes
        tasks = np.where(here, self.tasks[at], 1)
        places[here] = (2 * (mixed(ids.astype(np.uint64)) % tasks.astype(np.uint64)).astype(np.int32) + 1)[here]
        copies = np.where(here & (self.first[at] == ids), tasks, 1)
        rows = np.repeat(rows, copies)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(copies) - copies, copies)
        first = (here & (self.first[at] == ids))[rows]
        return rows, np.where(first, 2 * nth, places[rows]).astype(np.int32)


def _crowded_nodes(sketched: DataFrame, trees: int) -> Crowded:
    """The nodes with more documents than a task should have; there are fewer of them than tasks.

    They only decide where rows go, so it is enough to count some of the documents.
    """
    tasks = int(sketched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(COUNTED, sketched.count() * trees * CHILDREN**FIRST_DEPTH / tasks / COUNTED)
    some = sketched.where(F.pmod(F.xxhash64("id"), F.lit(COUNTED)) == 0).select("id", "sketch")
    nodes = some.mapInArrow(_plant(range(trees), FIRST_DEPTH), _PLANTED).groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    return Crowded((row.node, row.id, ceil(row.n / share)) for row in nodes.where(F.col("n") > share).collect())


def _plant(trees: range, depth: int, crowded: Crowded | None = None):
    """Send every document down some trees to a depth at which nodes are compared."""
    crowded = crowded or Crowded()

    def plant(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for begin in range(0, part.num_rows, 2048):
                rows = part.slice(begin, 2048)
                sketches, ids = _sketches(rows.column("sketch"))[:, :VALUES], rows.column("id").to_numpy()
                # some trees at a time, which bounds the memory for many
                for some in (trees[i : i + 16] for i in range(0, len(trees), 16)):
                    at = np.tile(np.arange(len(ids)), len(some))
                    nodes = np.repeat(mixed(np.array(some, np.uint64) + np.uint64(1)), len(ids))
                    for _ in range(depth):
                        own, nodes = _children(nodes, sketches[at])
                        at = at[own]
                    own, places = crowded.places(nodes.view(np.int64), ids[at])
                    at, nodes = at[own], nodes[own]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes.view(np.int64)), pa.array(ids[at]), _binary(sketches[at]), pa.array(places)], ["node", "id", "sketch", "place"]
                    )

    return plant


def _compare_with_first(percent: int):
    """Over rows sorted by node, place and id: compare each document with its node's first.

    Also passes on the rows of nodes with three documents or more, whose other
    pairs are still open; there, only likely pairs are tried at once. Only a
    node's first two rows are ever remembered.
    """
    possible, likely = least_agreement(percent, VALUES), least_agreement(percent, VALUES, 1)

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, sketches = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, VALUES), np.uint8)
        places, passed = np.zeros(0, np.int32), False
        for part in parts:
            if not part.num_rows:
                continue
            held = len(node)
            node = np.concatenate((node, part.column("node").to_numpy()))
            ids = np.concatenate((ids, part.column("id").to_numpy()))
            sketches = np.concatenate((sketches, _sketches(part.column("sketch"), VALUES)))
            places = np.concatenate((places, part.column("place").to_numpy()))
            copies = (places > 0) & (places % 2 == 0)
            starts = np.concatenate(([0], np.flatnonzero(np.diff(node)) + 1))
            sizes = np.diff(np.concatenate((starts, [len(node)])))
            first = np.repeat(starts, sizes)
            rows = np.flatnonzero((np.arange(len(node)) > first) & (ids != ids[first]))
            rows = rows[rows >= held]
            going_on = np.repeat(sizes >= 3, sizes) | (places >= 0)
            agreement = (sketches[rows] == sketches[first[rows]]).sum(axis=1)
            rows = rows[agreement >= np.where(going_on[rows], likely, possible)]
            if passed:
                going_on[:held] = False
                going_on[held : sizes[0]] = True
            going_on &= ~copies
            yield _found(ids[first[rows]], ids[rows], ids[going_on], node[going_on])
            last = starts[-1]
            passed = bool(sizes[-1] >= 3 or places[last] >= 0 or (len(starts) == 1 and passed))
            node, ids, sketches, places = (x[last : last + 2] for x in (node, ids, sketches, places))

    return compare


def _pairs_between(ids: np.ndarray, components: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a node that are alike and lie in different components."""
    least = least_agreement(percent, VALUES)
    minwise = np.ascontiguousarray(sketches[:, :VALUES])
    for i in range(0, len(ids), 128):
        for j in range(i - i % 512, len(ids), 512):
            near = (minwise[i : i + 128, None] == minwise[None, j : j + 512]).sum(axis=2, dtype=np.uint8) >= least
            near &= components[i : i + 128, None] != components[None, j : j + 512]
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            a, b = a[a < b], b[a < b]
            for begin in range(0, len(a), 1 << 14):
                x, y = a[begin : begin + (1 << 14)], b[begin : begin + (1 << 14)]
                same = may_be_alike(sizes[x] + sizes[y], sketches[x], sketches[y], percent)
                yield np.minimum(ids[x], ids[y])[same], np.maximum(ids[x], ids[y])[same]


def _branch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send the documents of large nodes on to their children, wherever they are."""
    for part in parts:
        rows, children = _children(part.column("node").to_numpy().view(np.uint64), _sketches(part.column("sketch"))[:, :VALUES])
        yield _found(ids=part.column("id").to_numpy()[rows], nodes=children.view(np.int64))


def _compare_components(percent: int):
    """Over rows sorted by node: compare the components of each node exhaustively."""

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4 + [np.zeros((0, _WIDTH), np.uint8)]

        def settle(_, *columns) -> Iterator[pa.RecordBatch]:
            for a, b in _pairs_between(*columns, percent):
                if len(a):
                    yield _found(a, b)

        for part in parts:
            if not part.num_rows:
                continue
            own = [part.column(name).to_numpy() for name in ("node", "id", "component", "n_shingles")] + [_sketches(part.column("sketch"))]
            held = [np.concatenate(pair) for pair in zip(held, own)]
            bounds = np.concatenate(([0], np.flatnonzero(np.diff(held[0])) + 1))
            for begin, end in zip(bounds[:-1], bounds[1:]):
                yield from settle(*(x[begin:end] for x in held))
            held = [x[bounds[-1] :] for x in held]
        yield from settle(*held)

    return compare


def _in_cells(docs: DataFrame, n: int, size: int) -> DataFrame:
    """Deal ``n`` documents to nodes of about ``size``, so that any two of them share one."""
    blocks = max(1, ceil(2 * n / size))
    if blocks <= 2:
        return docs.withColumn("node", F.lit(0).cast("long"))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    dealt = docs.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).where("block != other")
    return dealt.withColumn("node", F.least("block", "other") * blocks + F.greatest("block", "other")).drop("block", "other")


def _possible(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be at the threshold by their sketches."""

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            alike = may_be_alike(part.column("sizes").to_numpy(), _sketches(part.column("one")), _sketches(part.column("other")), percent)
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(alike))

    one = sketched.select(F.col("id").alias("a"), F.col("n_shingles").alias("size"), F.col("sketch").alias("one"))
    other = sketched.select(F.col("id").alias("b"), F.col("n_shingles").alias("other_size"), F.col("sketch").alias("other"))
    sides = pairs.join(one, "a").join(other, "b").select("a", "b", (F.col("size") + F.col("other_size")).alias("sizes"), "one", "other")
    return sides.mapInArrow(compare, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have ``percent`` hundredths of their union in common."""

    def confirm(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keep = np.zeros(part.num_rows, bool)
            for i, (one, other) in enumerate(zip(part.column("one"), part.column("other"))):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
                    continue
                union = len(np.unique(np.concatenate((one, other))))
                keep[i] = 100 * (len(one) + len(other) - union) >= percent * union
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(keep))

    sides = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
    sides = sides.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b")
    return sides.select("a", "b", "one", "other").mapInArrow(confirm, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Link documents whose shingle sets share ``percent`` hundredths of their union, and group what is linked.

    Words are what white space separates, with A-Z in lower case; a shingle is
    ``width`` neighbouring words, or the whole text if it has fewer. Returns
    ``(id, n_shingles, component_id, kept)`` for every row: ``component_id`` is
    the smallest id that links lead to, ``kept`` tells whether it is the row's own.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows without an id are not linked: they have a null ``component_id`` and are
    kept. Rows that share an id are one document for links. An empty table
    gives an empty table.
    """
    spark = docs.sparkSession
    folder = working_folder(spark, "near_duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    def describe(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes, digests, sketches = [], [], []
            for shingles in shingle_sets(part.column(1), width):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                sketches.append(sketch(shingles))
            sketches = np.array(sketches, np.uint8).reshape(-1, _WIDTH)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _binary(sketches)],
                ["id", "n_shingles", "digest", "sketch"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(texts.mapInArrow(describe, "id long, n_shingles long, digest binary, sketch binary"), "described")

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            # some texts at a time, since sets are larger than texts
            for begin in range(0, part.num_rows, 1024):
                ids, some = part.slice(begin, 1024).columns
                sets = [shingles.tobytes() for shingles in shingle_sets(some, width)]
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.binary())], ["id", "shingles"])

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that are links, by the full sets of the documents in them."""
        pairs = stored(pairs, f"{name}_pairs")
        needed = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), f"{name}_ids")
        sets = texts.join(needed, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(hashed, "id long, shingles binary")
        return stored(_confirmed(pairs, stored(sets, f"{name}_sets"), percent), name)

    # documents with equal sets are searched for as one, the one with the smallest id
    known = described.where("id is not null and digest is not null")
    classes = stored(known.groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "sketch")).alias("least")), "classes")
    sketched = classes.select("least.*")
    trees = trees_needed(percent, FIRST_DEPTH)
    planted = sketched.select("id", "sketch").mapInArrow(_plant(range(trees), FIRST_DEPTH, _crowded_nodes(sketched, trees)), _PLANTED)
    nodes = planted.repartition("node", F.shiftright("place", 1)).sortWithinPartitions("node", "place", "id")
    first = stored(nodes.mapInArrow(_compare_with_first(percent), _FOUND), "first")
    rows = first.where("b is null").select("node", F.col("a").alias("id"))
    pairs = first.where("b is not null").select("a", "b").distinct()
    links = linked(_possible(pairs, sketched, percent), "links")
    components = connected_components(links)

    def compared(nodes: DataFrame) -> DataFrame:
        nodes = nodes.select("node", "id", "component", "n_shingles", "sketch").repartition("node").sortWithinPartitions("node")
        return nodes.mapInArrow(_compare_components(percent), _FOUND)

    def with_component(rows: DataFrame) -> DataFrame:
        return rows.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))

    more, depth = [], FIRST_DEPTH
    while True:
        rows = with_component(rows)
        several = rows.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        # stored, so that Spark can split a large node's rows in the join
        several = stored(several.where("low < high").select("node", (F.col("n") > NODE_LIMIT).alias("large")), f"several={depth}")
        open_rows = rows.join(several, "node").join(sketched, "id")
        large = open_rows.where("large").select("node", "id", "sketch").mapInArrow(_branch, _FOUND)
        found = stored(compared(open_rows.where("not large")).union(large), f"depth={depth}")
        more.append(found.where("b is not null").select("a", "b"))
        rows = found.where("b is null").select("node", F.col("a").alias("id"))
        left = stored(rows.select("id").distinct().join(sketched, "id"), f"left={depth}")
        n_left = left.count()
        if not n_left:
            break
        depth += 1
        before, trees = trees, trees_needed(percent, depth)
        if 2 * n_left / NODE_LIMIT <= trees * CHILDREN**depth:
            cells = _in_cells(with_component(left), n_left, NODE_LIMIT)
            more.append(stored(compared(cells), "cells").select("a", "b"))
            break
        further = left.select("id", "sketch").mapInArrow(_plant(range(before, trees), depth), _PLANTED)
        rows = rows.union(further.select("node", "id"))
    between = more[0]
    for pairs_there in more[1:]:
        between = between.union(pairs_there)
    between = linked(between.distinct(), "links_between")
    if not between.isEmpty():
        components = connected_components(links.union(between))

    members = described.select("id", "n_shingles", "digest")
    grouped = classes.select("digest", F.col("least.id").alias("class_id")).join(
        components.select(F.col("id").alias("class_id"), "component"), "class_id", "left"
    )
    grouped = grouped.select("digest", F.coalesce("component", "class_id").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return members.join(grouped, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )
