"""Words and word shingles of whole text columns as 64-bit hashes.

A column of texts is read as one byte array. Word boundaries, word hashes and
shingle hashes are then a few array operations over all texts at once, so no
Python code runs per word. Words are defined by their bytes: in UTF-8 every
byte of a non-ASCII character is 0x80 or more, so a set of ASCII separators
splits bytes exactly as it splits characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Texts are taken in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 18

_U64 = np.uint64
_TABLE_BITS = 20


def schema_with(table: DataFrame, fields: str) -> StructType:
    """The schema of ``table`` with more fields, given as DDL, at its end."""
    return StructType(table.schema.fields + StructType.fromDDL(fields).fields)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the given inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


# Digits, ASCII letters and every non-ASCII character.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = values.astype(_U64, copy=True)
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=_U64) * _U64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15 | 5
_powers = np.ones(1, _U64), np.ones(1, _U64)


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse modulo 2**64, for exponents below ``n``."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        tables = []
        for base in (_BASE, inverse):
            table = np.full(size, base, _U64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=_U64))
        _powers = tuple(tables)
    return _powers


@dataclass
class Words:
    """The words of a slice of texts, in order.

    ``first[i]`` is the index of text ``i``'s first word and ``first[i + 1]``
    is one past its last. ``starts`` and ``ends`` are byte offsets in ``data``,
    which holds the texts with A-Z in lower case; ``sums`` are the running sums
    that hashes of byte spans are taken from.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def prefix_hashes(self, length: int) -> np.ndarray:
        """A hash of each word's first ``length`` bytes (of the whole word if it is shorter)."""
        return _span_hashes(self.sums, self.starts, np.minimum(self.ends, self.starts + length))

    def joined(self, begin: int, end: int) -> bytes:
        """Words ``begin`` to ``end`` (exclusive), joined by single spaces."""
        data = self.data
        return b" ".join(data[a:b].tobytes() for a, b in zip(self.starts[begin:end], self.ends[begin:end]))


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    inverse = _powers_upto(len(sums))[1]
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of whole texts of about ``size`` bytes; yields each run's first row too."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield begin, texts.slice(begin, end - begin)
        begin = end


def words_of(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """The words of every text: the longest runs of ``word_bytes``, with A-Z in lower case."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    buffer = texts.buffers()[2]
    raw = np.frombuffer(buffer, np.uint8)[low:high] if buffer is not None and high > low else np.zeros(0, np.uint8)
    bounds = offsets - low
    data = _LOWER[raw]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    begins, stops = inside.copy(), ~inside
    begins[1:] &= ~inside[:-1]
    stops[1:] &= inside[:-1]
    stops[0] = False
    # a word never runs from one text into the next
    seams = bounds[1:-1]
    seams = np.unique(seams[(seams > 0) & (seams < len(data))])
    begins[seams] = inside[seams]
    stops[seams] = inside[seams - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(_BYTE_VALUES[data] * _powers_upto(len(data) + 1)[0][: len(data)], dtype=_U64, out=sums[1:])
    return Words(data, starts, ends, np.searchsorted(starts, bounds), _span_hashes(sums, starts, ends), sums)


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` neighbouring words; runs over a text's end are the caller's to skip."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, _U64)
    total = np.zeros(n, _U64)
    for j in range(width):
        total += hashes[j : j + n] * _U64(pow(_BASE, j + 1, 1 << 64))
    return mixed(total)


def hash_flags(hashes: np.ndarray) -> np.ndarray:
    """A table that tells quickly, and without false negatives, whether a hash may be among the given ones."""
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[(hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True
    return table


def occurrences(found: np.ndarray, wanted: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(i, j)`` with ``found[i] == wanted[j]``; ``wanted`` is sorted and may repeat."""
    at = np.flatnonzero(flags[(found >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
    low, high = np.searchsorted(wanted, found[at], "left"), np.searchsorted(wanted, found[at], "right")
    n = high - low
    i = np.repeat(at, n)
    j = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(len(i)) if len(i) else low[:0]
    return i, j
