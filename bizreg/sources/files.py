"""Reading parts of landed files by path, on an executor.

These helpers open a file where it lies and read only the bytes they need, so
neither an archive's nor a CSV file's size matters: a ZIP directory is read from
its end, a member is unpacked as a stream, and a CSV file is read in byte ranges.
"""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from bizreg.sources.records import UNREADABLE, error_frame, split_records

READ_BYTES = 4 << 20
_QUOTE, _LF, _CR = b'"\n\r'


def open_file(path: str) -> pa.NativeFile:
    """A file opened for reading at any place; ``path`` as Spark lists it, with its scheme."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    if "://" not in path:
        return fs.LocalFileSystem().open_input_file(path)
    store, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return store.open_input_file(name)


def sha256_of(path: str) -> str:
    digest = hashlib.sha256()
    with open_file(path) as source:
        while piece := source.read(READ_BYTES):
            digest.update(piece)
    return digest.hexdigest()


class _Part(io.RawIOBase):
    """The bytes of ``source`` from ``start`` up to ``stop``, as a file of its own."""

    def __init__(self, source: pa.NativeFile, start: int, stop: int):
        super().__init__()
        self._source, self._start, self._size, self._at = source, start, stop - start, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        at = offset + {io.SEEK_SET: 0, io.SEEK_CUR: self._at, io.SEEK_END: self._size}[whence]
        if at < 0:
            raise OSError("a place before the start")
        self._at = at
        return at

    def readinto(self, buffer) -> int:
        self._source.seek(self._start + self._at)
        piece = self._source.read(max(0, min(len(buffer), self._size - self._at)))
        buffer[:len(piece)] = piece
        self._at += len(piece)
        return len(piece)


@contextmanager
def _archive(path: str) -> Iterator[zipfile.ZipFile]:
    with open_file(path) as source, zipfile.ZipFile(io.BufferedReader(_Part(source, 0, source.size()), 1 << 16)) as archive:
        yield archive


class Member(NamedTuple):
    """One listed member of an archive, or the one row of an archive without any (``member_no`` 0)."""

    member_no: int
    member: str | None
    size_bytes: int | None
    error: str | None


def archive_directory(path: str) -> list[Member]:
    """The archive's members as its directory lists them; only the directory is read."""
    try:
        with _archive(path) as archive:
            found = archive.infolist()
    except UNREADABLE as e:
        return [Member(0, None, None, f"{type(e).__name__}: {e}")]
    return [Member(i, x.filename, x.file_size, None) for i, x in enumerate(found, 1)] or [Member(0, None, None, None)]


def unpacks(path: str, member_no: int) -> bool:
    """Whether a member unpacks to its listed size and checksum; it is read as a stream."""
    try:
        with _archive(path) as archive:
            info, size = archive.infolist()[member_no - 1], 0
            with archive.open(info) as member:  # compares the checksum at the end
                while piece := member.read(READ_BYTES):
                    size += len(piece)
            return size == info.file_size
    except UNREADABLE:
        return False


class QuoteScan(NamedTuple):
    """What one byte range of a CSV file holds, if it starts outside quotes and if it starts inside them.

    ``turns`` tells whether an odd number of quotes stands in the range. ``cut`` is the place after the
    first line break outside quotes, ``ends_before`` the records that end up to there, ``ends`` all that
    end in the range, and ``stray`` tells of a quote in the middle of an unquoted field.
    """

    turns: bool
    cut: tuple[int | None, int | None]
    ends_before: tuple[int, int]
    ends: tuple[int, int]
    stray: tuple[bool, bool]


def scan_quotes(path: str, start: int, stop: int, delimiter: str = ",") -> QuoteScan:
    cut: list[int | None] = [None, None]
    before, ends, stray, turned = [0, 0], [0, 0], [False, False], 0
    may_open = np.zeros(256, dtype=bool)
    may_open[[_QUOTE, _LF, _CR, ord(delimiter)]] = True
    with open_file(path) as source:
        source.seek(max(start - 1, 0))
        last = source.read(1) if start else b"\n"
        at = start
        while at < stop and (piece := source.read(min(READ_BYTES, stop - at))):
            raw = np.frombuffer(last + piece, dtype=np.uint8)
            prior, raw = raw[:-1], raw[1:]
            quotes = raw == _QUOTE
            after = np.bitwise_xor.accumulate(quotes.view(np.uint8)) ^ turned
            within = after ^ quotes  # 1 where an odd number of quotes stands before the byte
            line, end = raw == _LF, (raw == _CR) | ((raw == _LF) & (prior != _CR))
            opens_oddly = quotes & ~may_open[prior]
            for inside in (0, 1):
                outside = within == inside
                here = end & outside
                if cut[inside] is None:
                    first = np.flatnonzero(line & outside)[:1]
                    if len(first):
                        cut[inside] = at + int(first[0]) + 1
                        before[inside] = ends[inside] + int(here[:first[0] + 1].sum())
                ends[inside] += int(here.sum())
                stray[inside] |= bool((opens_oddly & outside).any())
            turned, last = int(after[-1]), piece[-1:]
            at += len(piece)
    return QuoteScan(bool(turned), tuple(cut), tuple(before), tuple(ends), tuple(stray))


def range_records(path: str, uri: str, start: int, stop: int, first_no: int, names: Sequence[str], encoding: str,
                  batch_rows: int, delimiter: str) -> Iterator[pd.DataFrame]:
    """Records of a CSV file between two record starts."""
    with open_file(uri) as source:
        text = io.TextIOWrapper(io.BufferedReader(_Part(source, start, stop), READ_BYTES), encoding=encoding, newline="")
        yield from split_records(path, path.rsplit("/", 1)[-1], text, names, batch_rows, delimiter, first_no)


def member_records(path: str, uri: str, member_no: int, names: Sequence[str], encoding: str, batch_rows: int,
                   delimiter: str) -> Iterator[pd.DataFrame]:
    """Records of one archive member. If it turns out to be damaged, a last row names the error."""
    member = None
    try:
        with _archive(uri) as archive:
            info = archive.infolist()[member_no - 1]
            member = info.filename
            with archive.open(info) as raw:
                text = io.TextIOWrapper(raw, encoding=encoding, newline="")
                yield from split_records(path, member, text, names, batch_rows, delimiter)
    except UNREADABLE as e:
        yield error_frame(path, f"{type(e).__name__}: {e}", names, member)


def wanted_member(name: str, pattern: str) -> bool:
    return not name.endswith("/") and re.search(pattern, name) is not None
