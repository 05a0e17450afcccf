"""Expand zipped archives held in a binary column into text lines.

A table row holds a whole archive. It is opened once, checked, and split into its
members, still compressed. Each member is then a work item of its own, so an
archive with many members spreads over many tasks. Members are inflated and cut
into lines in bounded blocks, so a long member is never held whole as text.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBERS_SCHEMA = "archive_id long, archive string, member_no int, member string, packed binary, reason string"
MEMBER_LINES_SCHEMA = "archive_id long, archive string, member string, line_no long, line string"

# Compressed bytes that one task should inflate; a member that is larger has a task to itself.
TASK_BYTES = 8 << 20
_BLOCK = 1 << 20
# A raw deflate stream, as archives hold it.
_RAW_DEFLATE = -zlib.MAX_WBITS


def _packed(archive: zipfile.ZipFile, info: zipfile.ZipInfo, content: bytes) -> bytes:
    """The member as a deflate stream; members stored in another way are compressed anew."""
    if info.compress_type != zipfile.ZIP_DEFLATED:
        deflate = zlib.compressobj(wbits=_RAW_DEFLATE)
        return deflate.compress(archive.read(info)) + deflate.flush()
    # the local header's name and extra field may differ in length from the directory's
    sizes = info.header_offset + 26
    begin = sizes + 4 + sum(int.from_bytes(content[sizes + i : sizes + i + 2], "little") for i in (0, 2))
    return content[begin : begin + info.compress_size]


def _members(content: bytes | None) -> list[tuple]:
    """Number, name and packed bytes of every member, or one row with the reason why there are none."""
    if content is None:
        return [(None, None, None, "no content")]
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            damaged = archive.testzip()
            if damaged is not None:
                return [(None, None, None, f"damaged member {damaged}")]
            files = [info for info in archive.infolist() if not info.is_dir()]
            return [(i, info.filename, _packed(archive, info, content), None) for i, info in enumerate(files)]
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError) as error:
        return [(None, None, None, f"not a readable archive: {error}")]
    except (RuntimeError, NotImplementedError) as error:
        # encrypted, or compressed by a method that isn't supported
        return [(None, None, None, f"members can't be read: {error}")]


def split_archives(archives: DataFrame) -> DataFrame:
    """The members of every archive in ``archive_id, archive, content``, one row each.

    An archive that can't be read, or of which any member is damaged, gives a
    single row with a ``reason`` and no member.
    """
    names = [field.split()[0] for field in MEMBERS_SCHEMA.split(", ")]

    def split(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in range(part.num_rows):
                found = _members(part.column(2)[row].as_py())
                own = [(part.column(0)[row].as_py(), part.column(1)[row].as_py(), *member) for member in found]
                kinds = (pa.int64(), pa.string(), pa.int32(), pa.string(), pa.binary(), pa.string())
                if own:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*own), kinds)], names)

    return archives.select("archive_id", "archive", "content").mapInArrow(split, MEMBERS_SCHEMA)


def text_lines(packed: bytes, encoding: str) -> Iterator[list[str]]:
    """The lines of a packed member, some at a time; they end at CR LF, LF or CR."""
    inflate = zlib.decompressobj(_RAW_DEFLATE)
    endings = io.IncrementalNewlineDecoder(None, translate=True)
    rest, left = "", packed
    while not inflate.eof:
        data = inflate.decompress(left, _BLOCK)
        left = inflate.unconsumed_tail
        if not data and not left:
            break
        *lines, rest = (rest + endings.decode(data.decode(encoding))).split("\n")
        if lines:
            yield lines
    *lines, rest = (rest + endings.decode("", final=True)).split("\n")
    # text behind the last line end is a line too
    if lines or rest:
        yield [*lines, rest] if rest else lines


def member_lines(members: DataFrame, encoding: str = "iso-8859-1") -> DataFrame:
    """Every line of the given members: ``archive_id, archive, member, line_no, line``, lines numbered from 1.

    ``encoding`` must have one byte for each character. ``members`` is read
    twice: its compressed size decides over how many tasks the members spread.
    """
    names = [field.split()[0] for field in MEMBER_LINES_SCHEMA.split(", ")]

    def expand(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in range(part.num_rows):
                archive_id, archive, member, packed = (part.column(i)[row].as_py() for i in range(4))
                line_no = 1
                for lines in text_lines(packed, encoding):
                    n = len(lines)
                    same = [pa.repeat(pa.scalar(v, kind), n) for v, kind in ((archive_id, pa.int64()), (archive, pa.string()), (member, pa.string()))]
                    numbers = pa.array(range(line_no, line_no + n), pa.int64())
                    yield pa.RecordBatch.from_arrays([*same, numbers, pa.array(lines, pa.string())], names)
                    line_no += n

    size = members.agg(F.sum(F.octet_length("packed"))).first()[0] or 0
    spread = members.repartition(size // TASK_BYTES + 1, "archive_id", "member_no")
    return spread.select("archive_id", "archive", "member", "packed").mapInArrow(expand, MEMBER_LINES_SCHEMA)
