"""Store a corpus as token ids in grammar-compressed shards, and read any part of it back.

Documents are laid end to end in ascending order of their ids. Shards hold whole
documents one after another, and each shard's ids are compressed by Re-Pair: the
pairs of neighbouring symbols that occur often are replaced by new symbols, again
and again, until little is won. A shard stores its rules, how many ids each
rule's symbol expands to, and the sequence that is left, so that ids from the
middle of a shard are found by summing lengths and expanding only what is asked for.

Stored as Parquet, one row for each shard. Documents are dealt over ranges of their
ids; ``range_no`` and ``first_id`` (ids of the range before the shard) say where a
shard stands, ``n_ids`` how many ids it has, ``doc_ids`` and ``doc_ends`` which
documents it holds and where each ends. ``pairs, lengths, sequence`` are
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from decadal.llm.doc_ranges import id_ranges, range_count
from decadal.llm.text_arrays import slices

END_ID = 1
# A shard ends with the documents that bring it to this many ids.
SHARD_IDS = 1 << 21
# A pair gets a symbol of its own if it is replaced this often in a shard.
MIN_USES = 16
# Replacing ends when a pass over the shard shortens it by less than this share.
LEAST_GAIN = 0.05
# Symbols stand for runs of at most this many ids.
LONGEST_RULE = 1 << 12

SHARD_SCHEMA = (
    "range_no int, first_id long, n_ids long, doc_ids array<long>, doc_ends array<long>, "
    "vocabulary long, pairs binary, lengths binary, sequence binary"
)

_TABLE_BITS = 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
# Texts are encoded in slices of about this many bytes; the larger they are, the more words they repeat.
_SLICE_BYTES = 1 << 21
# Words whose ids are remembered between texts: about 100 MB.
_CACHED_WORDS = 600_000
# As many ids at most, where words are long, as in scripts without spaces.
_CACHED_IDS = 1 << 23
# New words that are encoded as one text.
_JOINED_WORDS = 1_000

_OTHER, _WHITE, _LETTER, _DIGIT, _MARK, _QUOTE = range(6)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[:0x80] = _MARK
_KINDS[0x30:0x3A] = _DIGIT
_KINDS[0x61:0x7B] = _LETTER
_KINDS[[0x20, *range(0x09, 0x0E)]] = _WHITE
_KINDS[ord("'")] = _QUOTE
# Whether a token may begin between a byte of one kind and a byte of another, and none reaches over. An
# apostrophe can form a token with the letters behind it; other characters may combine with their neighbours.
_CUTS = np.zeros((6, 6), bool)
_CUTS[_WHITE] = _CUTS[_DIGIT] = _CUTS[:, _DIGIT] = True
_CUTS[_LETTER, [_MARK, _QUOTE]] = _CUTS[_MARK, _LETTER] = True
# Masks that keep the first 0 to 8 bytes of eight.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Characters of two bytes that are letters, and stay letters when they are normalised and lowered.
_TWO_BYTE_LETTERS = np.array([unicodedata.normalize("NFC", chr(c)).lower().isalpha() for c in range(1 << 11)])


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of each byte of lowered UTF-8 text."""
    kinds = _KINDS[data]
    lead = np.flatnonzero((data >= 0xC2) & (data < 0xE0))
    letters = lead[_TWO_BYTE_LETTERS[(data[lead] & 0x1F).astype(np.int64) << 6 | data[lead + 1] & 0x3F]]
    kinds[letters] = kinds[letters + 1] = _LETTER
    return kinds


def _short_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of up to 15 bytes as two numbers that hold their bytes and length; longer words are two zeros."""
    data = np.append(data, np.zeros(16, np.uint8))
    # the eight bytes from each position on
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    short = np.where(lengths < 16, lengths, 0)
    low = eights[starts] & _FIRST_BYTES[np.minimum(short, 8)]
    high = eights[starts + 8] & _FIRST_BYTES[np.maximum(short, 8) - 8]
    return low, high | short.astype(np.uint64) << np.uint64(56)


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i], starts[i] + 1, ...`` of each run, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


@dataclass
class Grammar:
    """A sequence in which symbols from ``vocabulary`` on stand for the pairs of ``pairs``, and those for ``lengths`` ids."""

    vocabulary: int
    pairs: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def _widths(self, symbols: np.ndarray) -> np.ndarray:
        widths = np.ones(len(symbols), np.int64)
        rules = symbols >= self.vocabulary
        widths[rules] = self.lengths[symbols[rules] - self.vocabulary]
        return widths

    def _expansions(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that symbols stand for."""
        while True:
            rules = symbols >= self.vocabulary
            if not rules.any():
                return symbols
            steps = np.where(rules, 2, 1)
            at = np.cumsum(steps) - steps
            out = np.empty(int(steps.sum()), np.uint32)
            out[at[~rules]] = symbols[~rules]
            pair = self.pairs[symbols[rules] - self.vocabulary]
            out[at[rules]], out[at[rules] + 1] = pair[:, 0], pair[:, 1]
            symbols = out

    def ids(self, begin: int = 0, end: int | None = None) -> np.ndarray:
        """Ids ``begin`` to ``end`` (exclusive); only the symbols that cover them are expanded."""
        if begin == 0 and end is None:
            return self._all_ids()
        ends = np.cumsum(self._widths(self.sequence))
        end = int(ends[-1]) if end is None and len(ends) else end or 0
        if begin >= end:
            return np.zeros(0, np.uint32)
        low, high = np.searchsorted(ends, begin, "right"), np.searchsorted(ends, end, "left") + 1
        skipped = int(ends[low - 1]) if low else 0
        return self._expansions(self.sequence[low:high])[begin - skipped : end - skipped]

    def _all_ids(self) -> np.ndarray:
        """All ids: each rule is expanded once and then copied to where it is used."""
        used = np.arange(self.vocabulary, self.vocabulary + len(self.pairs), dtype=np.uint32)
        flat = self._expansions(used)
        rules = self.sequence >= self.vocabulary
        number = self.sequence[rules] - self.vocabulary
        begins = (np.cumsum(self.lengths, dtype=np.int64) - self.lengths)[number] if len(self.pairs) else number
        widths = self._widths(self.sequence)
        # single ids are copied from behind the expansions
        source = np.concatenate([flat, self.sequence[~rules]])
        starts = np.empty(len(self.sequence), np.int64)
        starts[rules] = begins
        starts[~rules] = len(flat) + np.arange(len(self.sequence) - len(number))
        return source[runs(starts, widths)]


def _frequent_pairs(sequence: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of neighbours that occur at least ``least`` times, most frequent first, and each position's pair (or -1)."""
    keys = sequence[:-1].astype(np.uint64) << np.uint64(32) | sequence[1:]
    ordered = np.sort(keys)
    begins = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(begins, len(ordered)))
    often = counts >= least
    pairs, counts = ordered[begins[often]], counts[often]
    pairs = pairs[np.argsort(-counts, kind="stable")]
    # a table finds each position's pair; where two pairs share a place, the rarer one waits for a later pass
    table = np.full(1 << _TABLE_BITS, -1, np.int32)
    table[_place(pairs)[::-1]] = np.arange(len(pairs), dtype=np.int32)[::-1]
    found = table[_place(keys)]
    if len(pairs):
        found[pairs[found] != keys] = -1
    return pairs, found


def _place(keys: np.ndarray) -> np.ndarray:
    return (keys * _ODD >> np.uint64(64 - _TABLE_BITS)).view(np.int64)


def _chosen(rank: np.ndarray) -> np.ndarray:
    """Positions of pairs to replace, none next to another; where pairs overlap, the more frequent one wins."""
    # positions without a pair, at -1, get the highest rank of all
    rank = rank.view(np.uint32).copy()
    none = np.uint32(0xFFFFFFFF)
    # in a run of one repeated symbol every other pair can be replaced
    same = np.flatnonzero((rank[1:] == rank[:-1]) & (rank[1:] != none)) + 1
    if len(same):
        new = np.flatnonzero(np.diff(same, prepend=-1) != 1)
        rank[same[(np.arange(len(same)) - np.repeat(new, np.diff(np.append(new, len(same))))) % 2 == 0]] = none
    chosen = rank != none
    chosen[1:] &= rank[1:] < rank[:-1]
    chosen[:-1] &= rank[:-1] <= rank[1:]
    return chosen


def compress(ids: np.ndarray, vocabulary: int, least: int = MIN_USES) -> Grammar:
    """Replace frequent pairs of symbols by new symbols until a pass gains little."""
    sequence = ids.astype(np.uint32)
    pairs, lengths = [np.zeros((0, 2), np.uint32)], [np.zeros(0, np.int64)]
    symbols = vocabulary
    grammar = Grammar(vocabulary, pairs[0], lengths[0], sequence)
    while len(sequence) > 1:
        keys, rank = _frequent_pairs(sequence, least)
        if not len(keys):
            break
        both = np.stack([keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        widths = grammar._widths(both.ravel()).reshape(-1, 2).sum(axis=1)
        if (widths > LONGEST_RULE).any():
            rank[(rank >= 0) & (widths[rank] > LONGEST_RULE)] = -1
        at = np.flatnonzero(_chosen(rank))
        uses = np.bincount(rank[at], minlength=len(keys))
        kept = uses >= least
        at = at[kept[rank[at]]]
        if len(at) < LEAST_GAIN * len(sequence):
            break
        number = np.cumsum(kept) - 1 + symbols
        sequence = sequence.copy()
        sequence[at] = number[rank[at]]
        sequence = np.delete(sequence, at + 1)
        pairs.append(both[kept])
        lengths.append(widths[kept])
        symbols += int(kept.sum())
        grammar = Grammar(vocabulary, np.concatenate(pairs), np.concatenate(lengths), sequence)
    return grammar


class WordEncoder:
    """Encodes texts with a tokenizer that lowers letters, drops white space and merges within words only.

    Each distinct word is encoded once and remembered, since texts mostly
    repeat words. Texts are cut where no token can reach over: at white space,
    around digits, and between letters and the marks beside them. Short words that
    are known are found by array operations; only the others become Python strings.
    """

    def __init__(self, tokenizer_json: bytes):
        # tasks already use all cores
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        # names of special tokens in a text are ordinary text
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.vocabulary, bool)
        if suffix:
            self.ends_word[[i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True
        self._remember([])
        self.ids = np.zeros(0, np.uint32)
        # where each word's ids begin, how many there are, and in how many slices of texts it was found
        self.starts, self.lengths, self.uses = np.zeros((3, 0), np.int64)
        # each known word as _short_words has it, and a word for each place of a table; the latest one stays
        self.low, self.high = np.zeros((2, 0), np.uint64)
        self.table = np.zeros(1 << _TABLE_BITS, np.int32)

    def _remember(self, words: list[str]) -> None:
        """Number the words that are known; one that is looked up for the first time gets the next number."""
        self.known: defaultdict[str, int] = defaultdict(None, zip(words, range(len(words))))
        self.known.default_factory = self.known.__len__

    def _forget(self) -> None:
        """Forget the half of the words that were looked up least."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: len(self.uses) // 2])
        words = list(self.known)
        self._remember([words[i] for i in kept.tolist()])
        lengths = self.lengths[kept]
        self.ids = self.ids[runs(self.starts[kept], lengths)]
        # words that are no longer used give way to others in time
        self.starts, self.lengths, self.uses = np.cumsum(lengths) - lengths, lengths, self.uses[kept] // 2
        self.low, self.high = self.low[kept], self.high[kept]
        self.table[:] = 0
        self.table[_place(self.low ^ self.high * _ODD)] = np.arange(len(kept))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        offsets, low = offsets - offsets[0], int(offsets[0])
        if not offsets[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[low : low + int(offsets[-1])]
        # small letters for A to Z
        data = data + (data - np.uint8(0x41) < 26) * np.uint8(32)
        kinds = _kinds(data)
        begins = np.concatenate(([True], _CUTS.ravel()[kinds[:-1] * np.uint8(len(_CUTS)) + kinds[1:]]))
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        # without white space, the words of a slice fill it without gaps
        solid = kinds != _WHITE
        starts = np.flatnonzero(begins[solid])
        data, offsets = data[solid], offsets - np.searchsorted(np.flatnonzero(~solid), offsets)
        which = self._numbers(data, starts)
        lengths = self.lengths[which]
        sums = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[runs(self.starts[which], lengths)], np.diff(sums[np.searchsorted(starts, offsets)])

    def _numbers(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The place among those remembered of each word that begins at ``starts``."""
        if len(self.known) > _CACHED_WORDS or len(self.ids) > _CACHED_IDS:
            self._forget()
        bounds = np.append(starts, len(data))
        low, high = _short_words(data, starts, np.diff(bounds))
        places = _place(low ^ high * _ODD)
        numbers = self.table[places]
        if len(self.known):
            # a longer word has no length here
            other = np.flatnonzero((self.low[numbers] != low) | (self.high[numbers] != high) | (high == 0))
        else:
            other = np.arange(len(starts))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data))
        words = words.take(pa.array(other)).dictionary_encode()
        found = self._looked_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        numbers[other] = found
        self.table[places[other]] = found
        added = len(self.known) - len(self.low)
        self.low, self.high = (np.append(known, np.zeros(added, np.uint64)) for known in (self.low, self.high))
        self.low[found], self.high[found] = low[other], high[other]
        # counts each word once, however often it is in the slice
        self.uses[numbers] += 1
        return numbers

    def _looked_up(self, words: list[str]) -> np.ndarray:
        """The same for different words, by their texts; new ones are encoded."""
        before = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        new = [words[i] for i in np.flatnonzero(numbers >= before).tolist()]
        letters, ascii_only = (np.fromiter(map(test, new), bool, len(new)) for test in (str.isalpha, str.isascii))
        kinds = np.where(letters, np.where(ascii_only, 0, 1), 2)
        plain, accented, others = ([new[i] for i in np.flatnonzero(kinds == kind).tolist()] for kind in range(3))
        joined = [self._joined(accented[i : i + _JOINED_WORDS]) for i in range(0, len(accented), _JOINED_WORDS)]
        found = [self._plain(plain), *joined, self._single(others)]
        lengths = np.concatenate([lengths for _, lengths in found])
        # back from the three kinds of words to the order of the numbers
        order = np.argsort(np.argsort(kinds, kind="stable"))
        self.starts = np.concatenate([self.starts, (len(self.ids) + np.cumsum(lengths) - lengths)[order]])
        self.lengths = np.concatenate([self.lengths, lengths[order]])
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        return numbers

    def _single(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words encoded one by one, and how many each has."""
        found = [encoded.ids for encoded in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of small ASCII letters: there is nothing to normalise or to split, only to merge."""
        merge = self.tokenizer.model.tokenize
        found = [[token.id for token in merge(word)] for word in words]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of other letters, encoded as one text, which takes half the time.

        Every word has at least one token that ends a word. If there are as many as
        words, each has one, and shows where the word's ids end.
        """
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        last = np.flatnonzero(self.ends_word[ids])
        return (ids, np.diff(last, prepend=-1)) if len(last) == len(words) else self._single(words)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes) -> WordEncoder:
    """One encoder for all tasks of a Python process, so that words are remembered between tasks."""
    return WordEncoder(tokenizer_json)


class _Shard:
    """Documents gathered for one shard."""

    def __init__(self, range_no: int, first_id: int):
        self.range_no, self.first_id = range_no, first_id
        self.parts: list[np.ndarray] = []
        self.doc_ids: list = []
        self.sizes: list[np.ndarray] = []
        self.n_ids = 0

    def add(self, doc_ids: list, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.parts.append(ids)
        self.doc_ids += doc_ids
        self.sizes.append(sizes)
        self.n_ids += len(ids)

    def batch(self, vocabulary: int, names: list[str]) -> pa.RecordBatch:
        grammar = compress(np.concatenate(self.parts), vocabulary)
        ends = np.cumsum(np.concatenate(self.sizes))
        arrays = [
            pa.array([self.range_no], pa.int32()),
            pa.array([self.first_id], pa.int64()),
            pa.array([self.n_ids], pa.int64()),
            pa.array([self.doc_ids], pa.list_(pa.int64())),
            pa.array([ends], pa.list_(pa.int64())),
            pa.array([vocabulary], pa.int64()),
            *(pa.array([a.astype("<u4").tobytes()], pa.binary()) for a in (grammar.pairs, grammar.lengths, grammar.sequence)),
        ]
        return pa.RecordBatch.from_arrays(arrays, names)


def _with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the end id to every document."""
    return np.insert(ids, np.cumsum(sizes), end_id).astype(np.uint32), sizes + 1


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_json: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    shard_ids: int = SHARD_IDS,
) -> None:
    """Encode all documents and store them as shards at ``path``, replacing what was there.

    Documents lie in ascending order of their integer ids; each ends with
    ``end_id``. A null or empty text is the end id alone. Rows without an id
    come first; rows that share an id are ordered by their texts. Other columns
    aren't stored. An empty table gives no shards. A document is never split, so a
    long one may make a shard of more than ``shard_ids``.
    """
    ranges = id_ranges(docs, id_col, range_count(docs))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.select(ranges.number(F.col("doc_id")).cast("int").alias("range_no"), "doc_id", "text")
    rows = rows.repartitionById(len(ranges.starts) + 1, F.col("range_no")).sortWithinPartitions("range_no", "doc_id", "text")
    names = [column.split()[0] for column in SHARD_SCHEMA.split(", ")]

    def store(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        shard = None
        for part in parts:
            numbers = part.column(0).to_numpy()
            for row, texts in slices(part.column(2), _SLICE_BYTES):
                ids, sizes = _with_end(*encoder.encode(texts), end_id)
                own, doc_ids = numbers[row : row + len(texts)], part.column(1).slice(row, len(texts)).to_pylist()
                sums = np.concatenate(([0], np.cumsum(sizes)))
                for begin in np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1]))).tolist():
                    end = int(np.searchsorted(own, own[begin], "right"))
                    if shard and (shard.range_no != own[begin] or shard.n_ids >= shard_ids):
                        yield shard.batch(encoder.vocabulary, names)
                        shard = _Shard(int(own[begin]), shard.first_id + shard.n_ids if shard.range_no == own[begin] else 0)
                    shard = shard or _Shard(int(own[begin]), 0)
                    shard.add(doc_ids[begin:end], ids[sums[begin] : sums[end]], sizes[begin:end])
        if shard:
            yield shard.batch(encoder.vocabulary, names)

    rows.mapInArrow(store, SHARD_SCHEMA).write.mode("overwrite").parquet(path)


def _grammar(shard: dict) -> Grammar:
    pairs, lengths, sequence = (np.frombuffer(shard[name], "<u4") for name in ("pairs", "lengths", "sequence"))
    return Grammar(shard["vocabulary"], pairs.reshape(-1, 2), lengths.astype(np.int64), sequence)


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The stored shards, with ``start``: how many ids all shards before them hold."""
    shards = spark.read.parquet(path)
    # one number for each range, of which there are as many as a shuffle has partitions
    sizes = shards.groupBy("range_no").agg(F.sum("n_ids").alias("n")).orderBy("range_no").collect()
    before, total = [], 0
    for size in sizes:
        before += [0] * (size.range_no - len(before)) + [total]
        total += size.n
    offsets = F.array(*[F.lit(n).cast("long") for n in before])
    return shards.withColumn("start", F.get(offsets, F.col("range_no")) + F.col("first_id"))


def _rows(part: pa.RecordBatch) -> Iterator[dict]:
    for row in range(part.num_rows):
        yield {name: part.column(name)[row].as_py() for name in part.schema.names}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``n_tokens`` and the
    checksum of the ids, as little-endian unsigned 32-bit integers, include the end id.
    """

    def restore(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for part in parts for shard in _rows(part)):
            ids = memoryview(_grammar(shard).ids().astype("<u4").tobytes())
            ends = np.array(shard["doc_ends"], np.int64)
            starts = np.concatenate(([0], ends[:-1]))
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            columns = [pa.array(shard["doc_ids"], pa.int64()), pa.array(starts + shard["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _shards(spark, path).mapInArrow(restore, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_ids(spark: SparkSession, path: str, begin: int, end: int) -> DataFrame:
    """Ids ``begin`` to ``end`` (exclusive) of the whole corpus: ``start, ids``, a row for each shard they lie in.

    Only these shards are read, and of them only the symbols that cover the ids are expanded.
    """

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for part in parts for shard in _rows(part)):
            low, high = max(0, begin - shard["start"]), min(shard["n_ids"], end - shard["start"])
            ids = _grammar(shard).ids(low, high)
            yield pa.RecordBatch.from_arrays([pa.array([shard["start"] + low]), pa.array([ids], pa.list_(pa.int64()))], ["start", "ids"])

    touched = _shards(spark, path).where((F.col("start") < end) & (F.col("start") + F.col("n_ids") > begin))
    return touched.select("start", "n_ids", "vocabulary", "pairs", "lengths", "sequence").mapInArrow(cut, "start long, ids array<long>")
