"""Splitting one landed file into CSV records, on an executor.

This is the per-file helper behind :func:`bizreg.sources.landing.expand_landing`.
A ZIP archive cannot be split, so each file is read by one task; members are
streamed through the C CSV reader and emitted in bounded batches, so memory
stays flat however large a member is.
"""

from __future__ import annotations

import csv
import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd

csv.field_size_limit(1 << 30)

# What opening or reading a damaged, truncated, encrypted or oddly packed archive raises.
UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError, IndexError, struct.error)

META_COLUMNS = ("path", "member", "record_no", "field_count", "error")


def kind_of(path: str) -> str | None:
    if path.endswith(".zip"):
        return "zip"
    if path.endswith(".csv"):
        return "csv"
    return None


def _frame(path: str, member: str | None, rows: list[list[str]], first_no: int, counts: list[int],
           width: int, names: Sequence[str]) -> pd.DataFrame:
    data: dict[str, object] = {
        "path": [path] * len(rows),
        "member": [member] * len(rows),
        "record_no": list(range(first_no, first_no + len(rows))),
        "field_count": counts,
        "error": [None] * len(rows),
    }
    for i, name in enumerate(names):
        data[name] = [(r[i] or None) if i < len(r) else None for r in rows]
    return pd.DataFrame(data, columns=list(META_COLUMNS) + list(names))


def error_frame(path: str, message: str | None, names: Sequence[str], member: str | None = None) -> pd.DataFrame:
    data: dict[str, object] = {"path": [path], "member": [member], "record_no": [None], "field_count": [None],
                               "error": [message]}
    for name in names:
        data[name] = [None]
    return pd.DataFrame(data, columns=list(META_COLUMNS) + list(names))


def split_records(path: str, member: str, text: io.TextIOBase, names: Sequence[str],
                  batch_rows: int, delimiter: str = ",", first_no: int = 1) -> Iterator[pd.DataFrame]:
    """Records of one CSV stream, numbered from ``first_no``: delimiters outside double quotes separate fields, a quoted
    field may hold delimiters, line breaks and doubled quotes. Empty fields become NULL;
    extra fields are dropped and missing ones padded, with the true count kept. A blank
    line is a record with one empty field. A stream without any record gives one row that
    has no record number, so that it still counts as read."""
    width = len(names)
    rows: list[list[str]] = []
    counts: list[int] = []
    n = before = first_no - 1
    for rec in csv.reader(text, delimiter=delimiter, quotechar='"', doublequote=True, strict=False):
        rec = rec or [""]
        n += 1
        counts.append(len(rec))
        rows.append(rec[:width])
        if len(rows) >= batch_rows:
            yield _frame(path, member, rows, first_no, counts, width, names)
            first_no = n + 1
            rows, counts = [], []
    if rows:
        yield _frame(path, member, rows, first_no, counts, width, names)
    if n == before:
        yield error_frame(path, None, names, member)


def expand_file(path: str, content: bytes, names: Sequence[str], encoding: str,
                batch_rows: int, delimiter: str = ",", member_pattern: str = "") -> Iterator[pd.DataFrame]:
    """All records of one landed file; an archive that cannot be read in full yields one error row.

    Only archive members whose name matches ``member_pattern`` (a regular expression) are read.
    """
    kind = kind_of(path)
    if kind == "csv":
        text = io.TextIOWrapper(io.BytesIO(content), encoding=encoding, newline="")
        yield from split_records(path, path.rsplit("/", 1)[-1], text, names, batch_rows, delimiter)
        return
    if kind != "zip":
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        broken = archive.testzip()
    except UNREADABLE as e:
        yield error_frame(path, f"{type(e).__name__}: {e}", names)
        return
    if broken is not None:
        yield error_frame(path, f"corrupt member {broken}", names)
        return
    files = [i for i in archive.infolist() if not i.is_dir()]
    if not files:
        yield error_frame(path, "empty archive", names)
        return
    for info in files:
        if not re.search(member_pattern, info.filename):
            continue
        with archive.open(info) as raw:
            text = io.TextIOWrapper(raw, encoding=encoding, newline="")
            yield from split_records(path, info.filename, text, names, batch_rows, delimiter)
