"""Encode texts with a byte-level BPE vocabulary, and decode the ids again.

A long text is cut into chunks that overlap. The chunks are split into
pre-tokens in parallel, each from its own first character on. A chunk's split
may be wrong at first, since it may begin inside a pre-token, but where it has a
boundary in common with the split of the chunk before it, both go on alike.
There the chunks are stitched, and the pieces between stitches, which begin and
end at true pre-token boundaries, are encoded independently. If two chunks have
no common boundary in their overlap (a single pre-token may be longer than it),
the first is extended over the second. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from decadal.llm.text_arrays import schema_with

# How texts are split into pre-tokens before any merge: contractions, letters, digits, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
# Pieces are only longer than this if a single pre-token is.
_LONG_PIECE = 1 << 18
_THREADS = 2


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: a base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={}
    )


def _boundaries(text: str, begin: int, end: int) -> list[int]:
    """Where pre-tokens begin in ``text[begin:end]`` if one begins at ``begin``.

    The last one is left out unless the text ends there, as it may go on.
    """
    found = [m.start() + begin for m in regex.finditer(SPLIT_PATTERN, text[begin:end], concurrent=True)]
    # white space at the end is split by what follows it, which is cut off
    return found if end == len(text) else found[:-2]


def pieces(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[str]:
    """Cut a text at true pre-token boundaries into pieces of about ``chunk`` characters."""
    if len(text) <= chunk + overlap:
        return [text]
    begins = list(range(0, len(text), chunk))
    with ThreadPoolExecutor(_THREADS) as pool:
        splits = list(pool.map(lambda b: _boundaries(text, b, min(len(text), b + chunk + overlap)), begins))
    cuts, current = [0], splits[0]
    for begin, split in zip(begins[1:], splits[1:]):
        common = set(split)
        stitch = next((b for b in current if b >= begin and b > cuts[-1] and b in common), None)
        if stitch is None:
            # no common boundary: go on with the split that is known to be right
            current = _boundaries(text, cuts[-1], min(len(text), begin + chunk + overlap))
        else:
            cuts.append(stitch)
            current = split
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def encode(text: str, bpe: tiktoken.Encoding, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[int]:
    """The ids of a whole text."""
    parts = pieces(text, chunk, overlap)
    if len(parts) == 1 and len(text) <= _LONG_PIECE:
        return bpe.encode_ordinary(text)
    if max(map(len, parts)) > _LONG_PIECE:
        return [i for part in parts for i in (_encode_long(part, bpe) if len(part) > _LONG_PIECE else bpe.encode_ordinary(part))]
    return [i for ids in bpe.encode_ordinary_batch(parts, num_threads=_THREADS) for i in ids]


def _encode_long(text: str, bpe: tiktoken.Encoding) -> list[int]:
    """The ids of a piece that holds a very long pre-token, on which the library's own splitting would fail."""
    ids: list[int] = []
    begin = 0
    for match in regex.finditer(SPLIT_PATTERN, text):
        if match.end() - match.start() > _LONG_PIECE // 2:
            ids += bpe.encode_ordinary(text[begin : match.start()])
            ids += bpe._encode_single_piece(match[0])
            begin = match.end()
    return ids + bpe.encode_ordinary(text[begin:])


def _over_rows(ranks: bytes, row: Callable, at: int, kinds: list[pa.DataType], names: list[str]) -> Callable:
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = row(encoding(ranks))
        for part in parts:
            # some rows at a time, so that ids of many texts never lie in memory together
            for begin in range(0, part.num_rows, 512):
                rows = part.slice(begin, 512)
                columns = zip(*(work(value.as_py()) for value in rows.column(at)))
                arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *arrays], names)

    return run


def read_ranks(path: str) -> bytes:
    """The content of a rank file. It is as large as the vocabulary and is sent to the executors with the code."""
    with open(path, "rb") as file:
        return file.read()


def add_token_ids(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, the ids of each whole text, without special tokens.

    A null or empty text has no ids. Every text decodes to exactly its bytes.
    A column named ``token_ids`` is replaced. An empty table stays empty.
    """
    out = docs.drop("token_ids")
    schema = schema_with(out, "token_ids array<int>")

    def row(bpe: tiktoken.Encoding) -> Callable:
        return lambda text: (encode(text or "", bpe),)

    at = out.columns.index(text_col)
    return out.mapInArrow(_over_rows(ranks, row, at, [pa.list_(pa.int32())], schema.names), schema)


def add_checked_token_ids(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, their number ``n_tokens``, and ``decodes``: whether they decode to the text's exact bytes.

    Texts are encoded and decoded in one pass, so each passes through Python
    once. A null text counts as an empty one. Columns of those names are
    replaced. An empty table stays empty.
    """
    out = docs.drop("token_ids", "n_tokens", "decodes")
    schema = schema_with(out, "token_ids array<int>, n_tokens long, decodes boolean")

    def row(bpe: tiktoken.Encoding) -> Callable:
        def checked(text: str | None) -> tuple[list[int], int, bool]:
            ids = encode(text or "", bpe)
            return ids, len(ids), bpe.decode_bytes(ids) == (text or "").encode()

        return checked

    kinds = [pa.list_(pa.int32()), pa.int64(), pa.bool_()]
    return out.mapInArrow(_over_rows(ranks, row, out.columns.index(text_col), kinds, schema.names), schema)


def add_decoded_text(docs: DataFrame, ranks: bytes, ids_col: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Add ``name``: the bytes of a row's ids, joined. Null ids give no bytes."""
    out = docs.drop(name)
    schema = schema_with(out, f"`{name}` binary")

    def row(bpe: tiktoken.Encoding) -> Callable:
        return lambda ids: (bpe.decode_bytes(ids or []),)

    return out.mapInArrow(_over_rows(ranks, row, out.columns.index(ids_col), [pa.binary()], schema.names), schema)


def token_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text and return digests of both.

    Returns ``(id, n_tokens, ids_sha256, decoded_sha256)``: the number of ids,
    the SHA-256 of the decimal ids joined by commas, and that of the decoded
    bytes. A null text counts as an empty one.
    """
    out = docs.select(id_col, text_col)
    schema = schema_with(out, "n_tokens long, ids_sha256 string, decoded_sha256 string")

    def row(bpe: tiktoken.Encoding) -> Callable:
        decimal = [str(i) for i in range(bpe.n_vocab)]

        def digests(text: str | None) -> tuple[int, str, str]:
            ids = encode(text or "", bpe)
            joined = ",".join([decimal[i] for i in ids])
            return len(ids), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(bpe.decode_bytes(ids)).hexdigest()

        return digests

    kinds = [pa.int64(), pa.string(), pa.string()]
    return out.mapInArrow(_over_rows(ranks, row, 1, kinds, schema.names), schema).drop(text_col)
