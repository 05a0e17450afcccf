"""Score texts for toxicity by their nearest labelled examples.

A bounded sample of labelled texts is the memory. Its terms are the words and
word beginnings that go with one of the labels; texts are TF-IDF vectors over
them, with document frequencies from the whole corpus. The examples lie in an
inverted index whose postings come in blocks, each with its greatest weight for
every term. A text's nearest examples are found exactly: blocks are opened in
the order of the best cosine they could hold, until none left can beat the
examples found. Each neighbour votes for its label with the square of its
cosine, next to a prior vote for the share of toxic texts; the neighbours are
returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decadal.llm.text_arrays import ALPHANUMERIC, hash_flags, mixed, occurrences, schema_with, slices, words_of

# Labelled texts in the index, at most, for each label.
EXAMPLES = 3_000
# Terms that tell the labels apart, at most, how surely they must (chi-squared), and how many
# times as frequent they must be with one label as with the other.
TERMS = 4_000
LEAST_CHI = 20.0
LEAST_RATIO = 3.0
# Beginnings of words that are terms of their own, in bytes.
BEGINNINGS = (5, 8)
NEIGHBOURS = 15
PRIOR_WEIGHT = 0.5
TOXIC_FROM = 0.3
_BLOCK = 64
_BLOCKS_AT_ONCE = 8


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Terms of a slice of texts, as hashes with the text each stands in: words, and the first bytes of longer ones."""
    words = words_of(texts, ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), words.counts())
    hashes, of = [words.hashes], [text]
    for length in BEGINNINGS:
        longer = words.ends - words.starts > length
        hashes.append(mixed(words.prefix_hashes(length)[longer]))
        of.append(text[longer])
    return np.concatenate(hashes), np.concatenate(of), len(texts)


@dataclass(frozen=True)
class Examples:
    """Labelled examples in an inverted index with block maxima.

    ``terms`` are sorted hashes with weights ``idf``. The postings of term ``t``
    in block ``b`` are rows ``places[t, b]`` to ``places[t, b + 1]`` of
    ``example`` and ``weight``, and ``greatest[t, b]`` is their greatest weight.
    """

    terms: np.ndarray
    idf: np.ndarray
    places: np.ndarray
    greatest: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    votes: np.ndarray
    toxic: np.ndarray
    prior: float

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the greatest cosine above 0, and their cosines, best first."""
        bounds = weights @ self.greatest[terms]
        order = np.argsort(-bounds, kind="stable")
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for begin in range(0, len(order), _BLOCKS_AT_ONCE):
            blocks = order[begin : begin + _BLOCKS_AT_ONCE]
            best = bounds[blocks[0]]
            if best <= 0 or (len(found) == k and best < cosines[-1]):
                break
            lows, highs = self.places[terms][:, blocks], self.places[terms][:, blocks + 1]
            sizes = (highs - lows).ravel()
            at = np.repeat(lows.ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            own, place = np.unique(self.example[at], return_inverse=True)
            scores = np.bincount(place, self.weight[at] * np.repeat(np.repeat(weights, len(blocks)), sizes), len(own))
            found, cosines = np.concatenate((found, own)), np.concatenate((cosines, scores))
            top = np.lexsort((found, -cosines))[:k]
            found, cosines = found[top], cosines[top]
        return found, cosines

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """The share of the vote for toxic, and the ids of the examples that voted."""
        if not len(terms):
            return self.prior * self.prior, []
        weights = (1 + np.log(counts)) * self.idf[terms]
        found, cosines = self.nearest(terms, weights / np.sqrt((weights**2).sum()))
        votes = cosines**2 * self.votes[found]
        score = (votes @ self.toxic[found] + PRIOR_WEIGHT * self.prior) / (votes.sum() + PRIOR_WEIGHT)
        return float(min(score, 1.0)), self.ids[found].tolist()


def _counted(texts: pa.Array, terms: np.ndarray, flags: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text with any of the wanted terms: its row, their places in ``terms`` and their counts."""
    for row, part in slices(texts):
        hashes, text, _ = _terms(part)
        i, j = occurrences(hashes, terms, flags)
        pairs, counts = np.unique(text[i] * len(terms) + j, return_counts=True)
        of, place = np.divmod(pairs, max(1, len(terms)))
        starts = np.flatnonzero(np.diff(of, prepend=-1))
        for begin, end in zip(starts, [*starts[1:], len(of)]):
            yield row + int(of[begin]), place[begin:end], counts[begin:end]


def learn_examples(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", examples: int = EXAMPLES
) -> Examples:
    """Choose examples and terms, and build the index.

    ``labels`` holds ids with a label of 0 or 1; others are ignored. Up to
    ``examples`` texts for each label are drawn by a hash of their id, so the
    index has a fixed greatest size and goes to all executors.
    """
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1) and id is not null")
    totals = {row.label: row["count"] for row in labelled.groupBy("label").count().collect()}
    clean, toxic = (labelled.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(examples) for label in (0, 1))
    chosen = clean.union(toxic)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("id", "label", "text")
    texts = texts.checkpoint()

    def distinct_terms(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            label = part.column("label").to_numpy()
            for row, slice_texts in slices(part.column("text")):
                hashes, text, n = _terms(slice_texts)
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order], text[order]
                new = np.concatenate(([True], (np.diff(text) != 0) | (hashes[1:] != hashes[:-1]))) if len(hashes) else np.zeros(0, bool)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[new].view(np.int64)), pa.array(label[row : row + n][text[new]].astype(np.int32))], ["term", "label"]
                )

    drawn = {row.label: row["count"] for row in texts.groupBy("label").count().collect()}
    bad, good = drawn.get(1, 0), drawn.get(0, 0)
    counts = texts.mapInArrow(distinct_terms, "term long, label int").groupBy("term").agg(
        F.sum("label").cast("double").alias("bad"), F.sum(1 - F.col("label")).cast("double").alias("good")
    )
    n, seen = float(bad + good), F.col("bad") + F.col("good")
    difference = F.col("bad") * good - F.col("good") * bad
    chi = difference * difference * n / (seen * (n - seen) * max(1, bad) * max(1, good))
    ratio = (F.col("bad") + 0.5) * max(1, good) / ((F.col("good") + 0.5) * max(1, bad))
    telling = counts.where((seen < n) & ((ratio >= LEAST_RATIO) | (ratio <= 1 / LEAST_RATIO))).withColumn("chi", chi).where(F.col("chi") >= LEAST_CHI).orderBy(F.desc("chi"), "term").limit(TERMS)
    terms = np.sort(telling.select("term").toArrow().column("term").to_numpy().view(np.uint64))

    def frequencies(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags, found, rows = hash_flags(terms), np.zeros(len(terms), np.int64), 0
        for part in parts:
            rows += part.num_rows
            for _, place, _ in _counted(part.column(0), terms, flags):
                found[place] += 1
        at = np.append(np.flatnonzero(found), -1)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.append(found[at[:-1]], rows))], ["place", "n"])

    table = docs.select(text_col).mapInArrow(frequencies, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(table.column("place").to_pylist(), table.column("n").to_pylist()))
    idf = np.log1p(found.get(-1, 0) / np.array([max(1, found.get(i, 0)) for i in range(len(terms))]))

    def vectors(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = hash_flags(terms)
        for part in parts:
            rows = list(_counted(part.column("text"), terms, flags))
            at = pa.array([row for row, _, _ in rows], pa.int64())
            weights = [(1 + np.log(counts)) * idf[place] for _, place, counts in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(at),
                    part.column("label").take(at),
                    pa.array([place.tolist() for _, place, _ in rows], pa.list_(pa.int64())),
                    pa.array([(w / np.sqrt((w**2).sum())).tolist() for w in weights], pa.list_(pa.float64())),
                ],
                ["id", "label", "places", "weights"],
            )

    fields = schema_with(texts.select("id", "label"), "places array<long>, weights array<double>")
    rows = texts.mapInArrow(vectors, fields).orderBy("label", "id").toArrow().to_pydict()
    toxic = np.array(rows["label"], np.float64)
    share = {label: totals.get(label, 0) / max(1, drawn.get(label, 0)) for label in (0, 1)}
    # an example stands for as many labelled texts as were there for each one drawn, relative to toxic ones
    votes = np.where(toxic == 1, 1.0, share[0] / share[1] if share[1] else 1.0)
    term = np.array([t for places in rows["places"] for t in places], np.int64)
    weight = np.array([w for weights in rows["weights"] for w in weights], np.float64)
    example = np.repeat(np.arange(len(toxic)), [len(places) for places in rows["places"]]).astype(np.int64)
    blocks = len(toxic) // _BLOCK + 1
    cell = term * blocks + example // _BLOCK
    order = np.lexsort((example, cell))
    greatest = np.zeros(max(1, len(terms)) * blocks)
    np.maximum.at(greatest, cell, weight)
    edges = np.searchsorted(cell[order], np.arange(len(terms))[:, None] * blocks + np.arange(blocks + 1))
    known = sum(totals.values())
    return Examples(
        terms, idf, edges, greatest.reshape(-1, blocks), example[order], weight[order],
        np.array(rows["id"], np.int64), votes, toxic, totals.get(1, 0) / known if known else 0.0,
    )


def add_toxicity(docs: DataFrame, examples: Examples, text_col: str = "text") -> DataFrame:
    """Add ``score``, ``predicted`` and ``evidence`` to every row, in place of columns of those names.

    Only the text is looked at. ``score`` is from 0 to 1, ``predicted`` is 1 from
    ``TOXIC_FROM`` on, and ``evidence`` lists the ids of the examples that voted,
    nearest first. Texts without any telling term, null and empty ones among them,
    have a low score and no evidence.
    """
    out = docs.drop("score", "predicted", "evidence")
    at = out.columns.index(text_col)
    schema = schema_with(out, "score double, predicted int, evidence array<long>")
    index = docs.sparkSession.sparkContext.broadcast(examples)

    def predict(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        flags = hash_flags(own.terms)
        nothing = own.score(np.zeros(0, np.int64), np.zeros(0))
        for part in parts:
            found = [nothing] * part.num_rows
            for row, terms, counts in _counted(part.column(at), own.terms, flags):
                found[row] = own.score(terms, counts)
            scores = np.array([score for score, _ in found])
            arrays = [pa.array(scores, pa.float64()), pa.array((scores >= TOXIC_FROM).astype(np.int32))]
            arrays.append(pa.array([ids for _, ids in found], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([*part.columns, *arrays], schema.names)

    return out.mapInArrow(predict, schema)
