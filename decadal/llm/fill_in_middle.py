"""Reorder documents for fill-in-the-middle training, cutting them between lines.

A model that is to fill gaps is trained on texts whose middle part stands last.
Where to cut is drawn as a number of lines, so each cut needs the offset of a
line by its rank. That lookup is a learned index: straight segments are fitted to
the offsets of all line ends, no offset further from its segment than a fixed
error, and what is left over is stored as a small residual. A cut is predicted
from its segment and corrected by its residual, which gives the exact offset.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decadal.llm.text_arrays import schema_with, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
# Furthest an offset may lie from its segment; residuals then fit into 16 bits.
MAX_ERROR = 1024
_LINE_FEED = 0x0A


@dataclass
class RankIndex:
    """Ascending offsets by rank: segment ``i`` starts at rank ``first[i]`` with ``base[i]`` and rises by ``slope[i]``."""

    first: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    def predicted(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[at] + np.rint((ranks - self.first[at]) * self.slope[at]).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets at the given ranks."""
        return self.predicted(ranks) + self.residual[ranks]


def _segment(offsets: np.ndarray, begin: int, error: int) -> tuple[int, float]:
    """How far a segment from ``begin`` reaches within the error, and its slope."""
    low, high, at, step = 0.0, np.inf, begin + 1, 64
    while at < len(offsets):
        rank = np.arange(at - begin, min(at + step, len(offsets)) - begin)
        rise = offsets[begin + rank] - offsets[begin]
        lows = np.maximum(np.maximum.accumulate((rise - error) / rank), low)
        highs = np.minimum(np.minimum.accumulate((rise + error) / rank), high)
        fits = int(np.searchsorted(lows > highs, True))
        if fits:
            low, high = float(lows[fits - 1]), float(highs[fits - 1])
        at += fits
        if fits < len(rank):
            break
        step *= 2
    return at, 0.0 if at == begin + 1 else (low + high) / 2


def fit_index(offsets: np.ndarray, error: int = MAX_ERROR - 1) -> RankIndex:
    """Fit segments to ascending offsets, each as long as the error allows."""
    first, slopes, at = [], [], 0
    while at < len(offsets):
        first.append(at)
        at, slope = _segment(offsets, at, error)
        slopes.append(slope)
    start = np.array(first, np.int64)
    index = RankIndex(start, offsets[start], np.array(slopes, np.float64), np.zeros(len(offsets), np.int16))
    index.residual = (offsets - index.predicted(np.arange(len(offsets)))).astype(np.int16)
    return index


def _draws(seed: int, doc_id: object) -> tuple[int, ...]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))


def _line_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Offsets just past every line of every text, ascending; a text's last line may lack its line feed."""
    ends = np.flatnonzero(data == _LINE_FEED) + 1
    stops = bounds[1:][np.diff(bounds) > 0]
    return np.union1d(ends, stops)


def _rows(texts: pa.Array, ids: list, seed: int, form_percent: int, spm_percent: int) -> Iterator[tuple]:
    """For each text its number of lines, form, lengths of prefix and middle, and the reordered text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    raw = memoryview(buffer)[offsets[0] : offsets[-1]] if buffer is not None else memoryview(b"")
    bounds = offsets - offsets[0]
    data = np.frombuffer(raw, np.uint8)
    ends = _line_ends(data, bounds)
    first = np.searchsorted(ends, bounds, "right")
    counts = np.diff(first)
    index = fit_index(ends)
    draws = [_draws(seed, doc_id) for doc_id in ids]
    low_high = np.sort([(h[0] % (n + 1), h[1] % (n + 1)) for h, n in zip(draws, counts.tolist())], axis=1)
    # a cut after no lines is the text's beginning, and needs no lookup
    ranks = first[:-1, None] + low_high - 1
    cuts = np.broadcast_to(bounds[:-1, None], ranks.shape).copy()
    cuts[low_high > 0] = index.offsets(ranks[low_high > 0])
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    for (begin, end), (cut, stop), n, h in zip(zip(bounds[:-1].tolist(), bounds[1:].tolist()), cuts.tolist(), counts.tolist(), draws):
        text = bytes(raw[begin:end])
        if not text or p in text or s in text or m in text or h[2] % 100 >= form_percent:
            yield n, "plain", None, None, text
            continue
        prefix, middle, suffix = text[: cut - begin], text[cut - begin : stop - begin], text[stop - begin :]
        if h[3] % 100 < spm_percent:
            form, out = "spm", b"".join((s, suffix, p, prefix, m, middle))
        else:
            form, out = "psm", b"".join((p, prefix, s, suffix, m, middle))
        yield n, form, len(prefix.decode()), len(middle.decode()), out


def add_fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = SEED,
    form_percent: int = 100,
    spm_percent: int = 50,
) -> DataFrame:
    """Add each document's text in a form for fill-in-the-middle training.

    A text of ``n`` lines is cut after two numbers of lines drawn from the seed
    and its id, into prefix, middle and suffix, any of which may be empty. With
    ``psm`` they stand in the order prefix, suffix, middle, with ``spm`` in the
    order suffix, prefix, middle, each behind its mark; ``spm_percent`` of the
    reordered texts get the latter. All others stay ``plain``.

    Adds ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``fim_text`` in place of columns with those names. A null text counts as an
    empty one. Empty texts, and texts that hold one of the marks, stay plain
    and have no lengths. Rows that share an id are cut by the same draws, and
    rows without an id by those of an empty id. An empty table stays empty.
    """
    out = docs.drop("n", "form", "prefix_chars", "middle_chars", "fim_text")
    schema = schema_with(out, "n long, form string, prefix_chars long, middle_chars long, fim_text string")
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    id_at, text_at = out.columns.index(id_col), out.columns.index(text_col)

    def reorder(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row, texts in slices(part.column(text_at)):
                own = part.slice(row, len(texts))
                found = zip(*_rows(texts, own.column(id_at).to_pylist(), seed, form_percent, spm_percent))
                arrays = [pa.array(values, kind) for values, kind in zip(found, kinds)]
                arrays[-1] = arrays[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([*own.columns, *arrays], schema.names)

    return out.mapInArrow(reorder, schema)


def original_text(fim_text: Column, form: Column) -> Column:
    """The text that a reordered one was made from."""
    marks = {mark: F.instr(fim_text, mark) for mark in (PREFIX, SUFFIX, MIDDLE)}

    def part(mark: str, following: str | None) -> Column:
        begin = marks[mark] + F.lit(len(mark))
        return F.substring(fim_text, begin, (marks[following] if following else F.length(fim_text) + F.lit(1)) - begin)

    middle = part(MIDDLE, None)
    return (
        F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX)))
        .otherwise(fim_text)
    )
