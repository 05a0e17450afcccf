"""Fingerprint documents by what follows their most common words (SpotSigs).

Boilerplate such as menus holds few articles and auxiliary verbs; running text is
full of them. Each of these anchors starts a signature: the anchor with the next
content words. A fingerprint is the set of a text's signatures, so it survives
changes elsewhere in the text. Two fingerprints are compared by the Jaccard
similarity of their sets. Sets are partitioned by their length so that those in
partitions further apart than one can't reach the similarity asked for, and are
never compared; within a partition the lengths bound the similarity too.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decadal.llm.doc_ranges import id_ranges, range_count
from decadal.llm.text_arrays import ALPHANUMERIC, mixed, slices, words_of

# Common words of English, German, French and Spanish that signatures start from.
ANCHORS = (
    "a an and are at be by for from in is it of on or that the this to was with "
    "als auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "au dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "como con del el es las los más no para por se su y"
)
CHAIN = 2

_WEIGHTS = mixed(np.arange(101, 104, dtype=np.uint64)) | np.uint64(1)


def length_partition(size: int, at_least: float) -> int:
    """Partition of a set of ``size`` signatures: sets that reach ``at_least`` lie in the same or the next one."""
    limits = [1]
    while limits[-1] <= size:
        limits.append(int(limits[-1] / at_least) + 1)
    return bisect_right(limits, size)


def likeness(one: np.ndarray, other: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets, or 0 where their lengths rule out ``at_least``; two empty sets are alike."""
    short, long = sorted((len(one), len(other)))
    if not long:
        return 1.0
    if at_least and (abs(length_partition(short, at_least) - length_partition(long, at_least)) > 1 or short < at_least * long):
        return 0.0
    union = len(np.unique(np.concatenate((one, other))))
    found = (short + long - union) / union
    return found if found >= at_least else 0.0


def _anchors() -> np.ndarray:
    (_, words), = slices(pa.array([ANCHORS]))
    return np.unique(words_of(words, ALPHANUMERIC).hashes)


def signature_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's signatures as a sorted set of 32-bit hashes.

    A text without an anchor that ``CHAIN`` content words follow has one
    signature, made of all its words, or of all its bytes if it has no word. Only an
    empty text has none.
    """
    anchors = _anchors()
    for _, part in slices(texts):
        words = words_of(part, ALPHANUMERIC)
        hashes = words.hashes
        anchor = np.isin(hashes, anchors)
        content = np.flatnonzero(~anchor)
        starts = np.flatnonzero(anchor)
        after = np.searchsorted(content, starts)
        ends = words.first[np.searchsorted(words.first, starts, "right")]
        complete = after + CHAIN <= len(content)
        complete[complete] = content[after[complete] + CHAIN - 1] < ends[complete]
        starts, after = starts[complete], after[complete]
        signatures = hashes[starts] * _WEIGHTS[0]
        for i in range(CHAIN):
            signatures += hashes[content[after + i]] * _WEIGHTS[i + 1]
        signatures = (mixed(signatures) >> np.uint64(32)).astype(np.uint32)
        bounds = np.searchsorted(starts, words.first)
        for i, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            if end > begin:
                yield np.unique(signatures[begin:end])
                continue
            whole = words.joined(int(words.first[i]), int(words.first[i + 1])) or part[i].as_py().encode()
            yield np.frombuffer(hashlib.blake2b(whole, digest_size=4).digest() if whole else b"", np.uint32)


def as_text(signatures: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits for each signature, in order."""
    return signatures.astype(">u4").tobytes().hex()


def neighbour_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document, an edited form of it, and compare both with its neighbour.

    Documents are taken in descending order of their ids; after the last comes
    the first. In the edited text, the last half of the characters (rounded down)
    is replaced by as many from the start of the next document, or all it has.
    Returns ``(id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``; the last two are the likeness of the document's
    fingerprint to that of its edited text and of the next document.

    A null text is an empty one, whose fingerprint is empty. Rows without an id
    come last, and rows that share an id are ordered by their text. A single
    document is its own neighbour. An empty table gives an empty table.

    The table is cut into ranges of the id. The first document of a range is
    sent to the range before it as well, so that each range has all neighbours
    and no task sees more than its own range.
    """
    key = F.coalesce(-F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    rows = docs.select(key.alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keys = rows.select("key")
    ranges = id_ranges(keys, "key", 2 * range_count(docs))
    least = keys.agg(F.min("key")).first()[0]
    last = len(ranges.starts)
    own = ranges.number(F.col("key"))
    starts = F.array(*[F.lit(s).cast("long") for s in ranges.starts]) if last else F.array().cast("array<long>")
    # tail 0: the range's own rows; 1: the row after its last; that of the last range is the first of all
    places = F.array(F.struct(own.alias("part"), F.lit(0).alias("tail")))
    opens = F.when(F.array_contains(starts, F.col("key")), F.array(F.struct((own - 1).alias("part"), F.lit(1).alias("tail"))))
    wraps = F.when(F.col("key") == F.lit(least), F.array(F.struct(F.lit(last).alias("part"), F.lit(1).alias("tail"))))
    none = F.slice(places, 1, 0)
    rows = rows.select("key", "id", "text", F.inline(F.concat(places, F.coalesce(opens, none), F.coalesce(wraps, none))))
    rows = rows.repartition("part").sortWithinPartitions("part", "tail", "key", "text")

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for part in parts:
            # some rows at a time: each has an edited text and two fingerprints besides
            for begin in range(0, part.num_rows, 1024):
                rows = part.slice(begin, 1024)
                texts = [text or "" for text in rows.column("text").to_pylist()]
                own = list(zip(rows.column("part").to_pylist(), rows.column("tail").to_pylist(), rows.column("id").to_pylist(), texts))
                own = [(*row, signatures) for row, signatures in zip(own, signature_sets(pa.array(texts, pa.string())))]
                if held:
                    own.insert(0, held)
                held = own[-1]
                pairs = [(a, b) for a, b in zip(own[:-1], own[1:]) if a[0] == b[0] and a[1] == 0]
                edited = []
                for (_, _, _, text, _), (_, _, _, following, _) in pairs:
                    half = len(text) // 2
                    edited.append(text[: len(text) - half] + following[:half])
                changed = list(signature_sets(pa.array(edited, pa.string())))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([a[2] for a, _ in pairs], rows.column("id").type),
                        pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                        pa.array([as_text(a[4]) for a, _ in pairs], pa.string()),
                        pa.array([as_text(signatures) for signatures in changed], pa.string()),
                        pa.array([likeness(a[4], signatures) for (a, _), signatures in zip(pairs, changed)], pa.float64()),
                        pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64()),
                    ],
                    ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    found = rows.mapInArrow(
        compare,
        f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
    return found.withColumnRenamed("id", id_col)
