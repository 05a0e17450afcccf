"""Find benchmark passages in documents with a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words, and each window
is seen as the set of its short word shingles. A document can only contain a
window if it contains the window's rarest shingle, so that one (the necessary
prefix for containment) is all that is joined. A match fixes where the window
would have to lie; positions that would reach over the document's ends are
ruled out, the window's length is compared through a hash of all its words, and
what is left is verified word by word.

The benchmark is a query set. It goes to the executors in blocks of at most
``BLOCK_WINDOWS`` windows; documents are read in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decadal.llm.text_arrays import ALPHANUMERIC, Words, hash_flags, occurrences, schema_with, shingle_hashes, slices, words_of

WINDOW = 10
SHINGLE = 3
# Windows in one broadcast block: about 50 MB of arrays.
BLOCK_WINDOWS = 1_000_000


@dataclass
class Block:
    """Windows of some benchmark items, as parallel arrays sorted by ``prefix`` within each width.

    A window's rarest shingle has the hash ``prefix`` and begins ``offset``
    words into it. ``item`` and ``begin`` say where its words are: items'
    words are kept as bytes in ``texts``.
    """

    width: np.ndarray
    prefix: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    whole: np.ndarray
    item: np.ndarray
    begin: np.ndarray
    names: list[str | None]
    texts: list[list[bytes]]


def _item_windows(items: list[tuple[str | None, str]], window: int) -> tuple[Words, list[tuple[int, int, int]]]:
    """The items' words, and every window as (item, first word, number of words)."""
    words = words_of(pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC)
    spans = []
    for item, n in enumerate(words.counts()):
        length = min(window, int(n))
        spans += [(item, int(words.first[item]) + i, length) for i in range(int(n) - length + 1) if length]
    return words, spans


def _shingle_counts(docs: DataFrame, text_col: str, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each wanted shingle hash (sorted, by width) occurs in all documents."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = {width: hash_flags(hashes) for width, hashes in wanted.items()}
        totals = {width: np.zeros(len(hashes), np.int64) for width, hashes in wanted.items()}
        for part in parts:
            for _, texts in slices(part.column(0)):
                words = words_of(texts, ALPHANUMERIC)
                for width, hashes in wanted.items():
                    _, j = occurrences(shingle_hashes(words.hashes, width), hashes, flags[width])
                    totals[width] += np.bincount(j, minlength=len(hashes))
        for width, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seen), width, np.int32)), pa.array(seen), pa.array(n[seen])], ["width", "place", "n"]
            )

    rows = docs.select(text_col).mapInArrow(count, "width int, place long, n long").groupBy("width", "place").agg(F.sum("n").alias("n"))
    counts = {width: np.zeros(len(hashes), np.int64) for width, hashes in wanted.items()}
    table = rows.toArrow()
    widths, places, n = (table.column(c).to_numpy() for c in ("width", "place", "n"))
    for width in counts:
        own = widths == width
        counts[width][places[own]] = n[own]
    return counts


def _block(docs: DataFrame, text_col: str, items: list[tuple[str | None, str]], window: int) -> Block:
    """Order the shingles of each window by their rarity in the documents and keep the rarest."""
    words, spans = _item_windows(items, window)
    shingles = {w: shingle_hashes(words.hashes, w) for w in {min(SHINGLE, n) for _, _, n in spans}}
    wanted = {}
    for width, hashes in shingles.items():
        inside = {b + i for _, b, n in spans if min(SHINGLE, n) == width for i in range(n - width + 1)}
        wanted[width] = np.unique(hashes[sorted(inside)])
    counts = _shingle_counts(docs, text_col, wanted)
    rarity = {w: counts[w][np.minimum(np.searchsorted(wanted[w], h), len(wanted[w]) - 1)] for w, h in shingles.items()}
    whole = {n: shingle_hashes(words.hashes, n) for n in {n for _, _, n in spans}}
    rows = []
    for item, begin, n in spans:
        width = min(SHINGLE, n)
        offset = int(np.argmin(rarity[width][begin : begin + n - width + 1]))
        rows.append((width, shingles[width][begin + offset], offset, n, whole[n][begin], item, begin - int(words.first[item])))
    rows.sort(key=lambda row: (row[0], row[1]))
    kinds = (np.int64, np.uint64, np.int64, np.int64, np.uint64, np.int64, np.int64)
    columns = [np.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
    bounds = words.first
    texts = [words.joined(int(a), int(b)).split(b" ") if b > a else [] for a, b in zip(bounds[:-1], bounds[1:])]
    return Block(*columns, [name for name, _ in items], texts)


def _matches(words: Words, block: Block, tables: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of the block that occurs in the slice: (first word, number of words, item)."""
    found = []
    last = words.first[np.searchsorted(words.first, np.arange(len(words.starts)), "right")]
    begin_of = words.first[np.searchsorted(words.first, np.arange(len(words.starts)), "right") - 1]
    for width, (low, high, flags) in tables.items():
        at, j = occurrences(shingle_hashes(words.hashes, width), block.prefix[low:high], flags)
        j += low
        begin = at - block.offset[j]
        fits = (begin >= begin_of[at]) & (begin + block.length[j] <= last[at])
        begin, j = begin[fits], j[fits]
        for n in np.unique(block.length[j]):
            own = block.length[j] == n
            b, w = begin[own], j[own]
            same = shingle_hashes(words.hashes, int(n))[b] == block.whole[w]
            found.append(_verified(words, block, b[same], w[same]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin, j = (np.concatenate(x) for x in zip(*found))
    return begin, block.length[j], block.item[j]


def _verified(words: Words, block: Block, begin: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep the windows whose words are all equal; neighbouring windows are compared as one passage."""
    order = np.lexsort((begin, begin - block.begin[j], block.item[j]))
    begin, j = begin[order], j[order]
    if not len(begin):
        return begin, j
    item, line = block.item[j], begin - block.begin[j]
    breaks = np.flatnonzero((np.diff(item) != 0) | (np.diff(line) != 0) | (np.diff(begin) != 1)) + 1
    keep = np.ones(len(begin), bool)
    for a, b in zip(np.concatenate(([0], breaks)), np.concatenate((breaks, [len(begin)]))):
        text, at, n = block.texts[item[a]], int(block.begin[j[a]]), int(block.length[j[a]])
        if words.joined(int(begin[a]), int(begin[b - 1]) + n) != b" ".join(text[at : at + b - a - 1 + n]):
            for k in range(a, b):
                at = int(block.begin[j[k]])
                keep[k] = words.joined(int(begin[k]), int(begin[k]) + n) == b" ".join(text[at : at + n])
    return begin[keep], j[keep]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> Iterator[list[tuple[str | None, str]]]:
    """Items in blocks of bounded size; equal rows count once, items without words are left out."""
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull()).distinct()
    block, size = [], 0
    for name, text in rows.toLocalIterator():
        windows = max(1, len(text) // 2 - window)
        if block and size + windows > BLOCK_WINDOWS:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += windows
    if block:
        yield block


def mark_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    Words are runs of ASCII digits and letters and non-ASCII characters, with
    A-Z in lower case. A passage is ``window`` consecutive words of an item, or
    the whole item if it has fewer. Adds three columns to ``docs``: ``n_words``,
    ``n_hit`` (words inside any occurrence of a passage) and ``items`` (the ids
    of items with such passages, sorted as strings), in place of columns with
    those names.

    A null or empty text has no words. Items with a null text or no words match
    nothing; items that share an id are listed once; items without an id mark
    words but are not listed. Empty tables give no hits.
    """
    added = ("n_words", "n_hit", "items", "__hit_words")
    out = docs.drop(*added)
    width = len(out.columns)
    at = out.columns.index(text_col)
    schema = schema_with(out, "items array<string>, __hit_words binary, n_words long, n_hit long")
    out = out.withColumns({"items": F.array().cast("array<string>"), "__hit_words": F.lit(None).cast("binary")})

    def marker(block):
        """Mark one block's passages on top of those marked before; hit words are kept as a bitmap."""

        def mark(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = block.value if block is not None else None
            tables = {}
            for w in np.unique(own.width) if own is not None else ():
                low, high = np.searchsorted(own.width, w, "left"), np.searchsorted(own.width, w, "right")
                tables[int(w)] = (low, high, hash_flags(own.prefix[low:high]))
            for part in parts:
                names, bitmaps = part.column(width).to_pylist(), part.column(width + 1).to_pylist()
                n_words, n_hit = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
                for row, texts in slices(part.column(at)):
                    words = words_of(texts, ALPHANUMERIC)
                    n_words[row : row + len(texts)] = words.counts()
                    hits = _matches(words, own, tables) if tables else (np.zeros(0, np.int64),) * 3
                    doc = np.searchsorted(words.first, hits[0], "right") - 1
                    edges = np.zeros(len(words.starts) + 1, np.int64)
                    np.add.at(edges, hits[0], 1)
                    np.add.at(edges, hits[0] + hits[1], -1)
                    hit = np.cumsum(edges[:-1]) > 0
                    pairs = np.unique(np.stack([doc, hits[2]]), axis=1)
                    items_of: dict[int, list[str]] = {}
                    for d, item in pairs.T.tolist():
                        items_of.setdefault(d, []).append(own.names[item])
                    touched = set(items_of) | {d for d in range(len(texts)) if bitmaps[row + d]}
                    for d in touched:
                        flags = hit[words.first[d] : words.first[d + 1]]
                        if bitmaps[row + d]:
                            flags = flags | np.unpackbits(np.frombuffer(bitmaps[row + d], np.uint8), count=len(flags)).astype(bool)
                        bitmaps[row + d] = np.packbits(flags).tobytes()
                        n_hit[row + d] = flags.sum()
                        names[row + d] = sorted({*names[row + d], *items_of.get(d, ())} - {None})
                arrays = [*part.columns[:width], pa.array(names, pa.list_(pa.string())), pa.array(bitmaps, pa.binary())]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(n_words), pa.array(n_hit)], schema.names)

        return mark

    blocks = 0
    for items in _blocks(benchmark, item_col, item_text_col, window):
        value = docs.sparkSession.sparkContext.broadcast(_block(docs, text_col, items, window))
        out = out.drop("n_words", "n_hit").mapInArrow(marker(value), schema)
        blocks += 1
    if not blocks:
        out = out.mapInArrow(marker(None), schema)
    return out.drop("__hit_words")
