"""Tell the language of a text by the rank order of its most frequent n-grams.

A language's profile lists the most frequent n-grams of one to three characters
in the texts known to be in it. A text is given a list of its own, and each
n-gram adds the difference between its ranks in the two lists, or the most
possible if the profile lacks it. The language with the least sum wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decadal.llm.text_arrays import schema_with

PROFILE_SIZE = 400
UNDETERMINED = "und"
# Accents and vowel signs belong to words, but make none by themselves.
_WORD = regex.compile(r"[\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")
# Texts are counted in pieces of this many characters, which bounds the memory for long ones.
_PIECE = 1 << 18


@cache
def _letter_table() -> np.ndarray:
    """Every code point by itself if it belongs to words, else a space."""
    table = np.full(sys.maxunicode + 1, 32, np.int64)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, len(table))]))
    letters = np.frombuffer("".join(_WORD.findall(every)).encode("utf-32-le"), np.uint32)
    table[letters] = letters
    table[0] = 0
    return table


def _count(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge lists of n-grams with their counts into one, sorted by n-gram."""
    every, place = np.unique(np.concatenate(grams), return_inverse=True)
    return every, np.bincount(place, np.concatenate(counts), len(every)).astype(np.int64)


def ngrams(*texts: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The texts' n-grams with their counts, sorted by n-gram; each is up to three 21-bit code points in one number.

    Only letters matter: what lies between words is read as one space. Only
    runs of three characters are counted, and shorter n-grams are summed up from
    those that begin with them. Two zeros after each text let its last
    characters begin a run too, and keep n-grams from reaching into the next text.
    """
    joined = "".join(f" {text.lower().replace('\0', ' ')} \0\0" for text in texts if text)
    codes = _letter_table()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    codes = codes[(codes != 32) | (np.roll(codes, 1) != 32)]
    # a text without a letter is a space and two zeros by now, and has no n-gram
    if not (codes > 32).any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = []
    for begin in range(0, len(codes), _PIECE):
        c = codes[begin : begin + _PIECE + 2]
        found.append(np.unique(c[:-2] << 42 | c[1:-1] << 21 | c[2:], return_counts=True))
    runs, n = found[0] if len(found) == 1 else _count(*map(list, zip(*found)))
    begin = np.searchsorted(runs, 1 << 42)
    grams, counts = [runs[begin:]], [n[begin:]]
    for _ in range(2):
        shorter = grams[0] >> 21
        first = np.flatnonzero(np.diff(shorter, prepend=-1))
        counts.insert(0, np.add.reduceat(counts[0], first))
        grams.insert(0, shorter[first])
    every, totals = np.concatenate(grams), np.concatenate(counts)
    whole = (every & 0x1FFFFF != 0) & (every != 32)
    return every[whole], totals[whole]


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties go by n-gram."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        keep = counts >= least
        grams, counts = grams[keep], counts[keep]
    return grams[np.argsort(-counts, kind="stable")][:size]


@dataclass(frozen=True)
class Profiles:
    """Rank profiles: row ``i`` of ``ranks`` holds the rank of each of ``grams`` in language ``i``."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance, and how clear the choice is, from 0 to 1.

        The clarity is the share by which the nearest profile beats the mean of
        the others, relative to the greatest distance possible. A text without
        a letter is undetermined.
        """
        if not self.languages or not _LETTER.search(text or ""):
            return UNDETERMINED, 0.0
        own = ranked(*ngrams(text), self.size)
        if not len(own):
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        ranks = np.where(known, self.ranks[:, at], -1)
        distance = np.where(ranks >= 0, np.abs(ranks - np.arange(len(own))), self.size).sum(axis=1)
        best = int(np.argmin(distance))
        if len(distance) == 1:
            return self.languages[0], 1.0 - float(distance[0]) / (len(own) * self.size)
        others = (distance.sum() - distance[best]) / (len(distance) - 1)
        return self.languages[best], float((others - distance[best]) / others) if others else 0.0


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Learn a profile for every language from all of its texts.

    Each task adds up its texts' n-grams before they are shuffled, and only the
    ``size`` first of each language come to the Spark driver. Rows with a null
    language are left out. Rows that repeat count each time.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[str, list[str]] = {}

        def add_up(lang: str) -> None:
            own = ngrams(*waiting.pop(lang))
            totals[lang] = _count(*map(list, zip(totals[lang], own))) if lang in totals else own

        for part in parts:
            sizes: dict[str, int] = {}
            for text, lang in zip(part.column(0), part.column(1).to_pylist()):
                text = text.as_py() or ""
                waiting.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] >= _PIECE:
                    add_up(lang)
                    sizes[lang] = 0
            for lang in list(waiting):
                add_up(lang)
        for lang, (every, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(every), pa.string()), pa.array(every), pa.array(n)], ["lang", "gram", "n"])

    totals = (
        docs.select(F.col(text_col), F.col(lang_col).cast("string"))
        .where(F.col(lang_col).isNotNull())
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    table = totals.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size).select("lang", "gram", "rank").toArrow()
    names = table.column("lang").to_pylist()
    languages = tuple(sorted(set(names)))
    gram, rank = table.column("gram").to_numpy(), table.column("rank").to_numpy()
    grams = np.unique(gram)
    ranks = np.full((len(languages), len(grams)), -1, np.int32)
    ranks[np.searchsorted(languages, names) if names else [], np.searchsorted(grams, gram)] = rank
    return Profiles(languages, grams, ranks, size)


def add_language(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, in place of columns of those names.

    Only the text is looked at. A text that is null or has no letter is
    ``und`` with a score of 0; so is every text if no profile was learned.
    """
    out = docs.drop("lang_pred", "score")
    at = out.columns.index(text_col)
    schema = schema_with(out, "lang_pred string, score double")

    def predict(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [profiles.nearest(text.as_py()) for text in part.column(at)]
            arrays = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*part.columns, *arrays], schema.names)

    return out.mapInArrow(predict, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of documents that models never learn from: CRC-32 of the id's text, modulo 4, is 2."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))
