"""Landed archives that are damaged, encrypted or odd give either their rows or a listed archive."""

from __future__ import annotations

import io
import zipfile

from bizreg.sources.records import expand_file

NAMES = ["a", "b"]


def archive(**members: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return out.getvalue()


def expand(content: bytes, **options) -> list[tuple]:
    frames = expand_file("x.zip", content, NAMES, "latin-1", 100, **options)
    return [tuple(r) for f in frames for r in f.astype(object).where(f.notna(), None).itertuples(index=False)]


def test_every_flipped_byte_gives_rows_or_one_error():
    whole = archive(M="1,2\n3,4\n" * 20)
    good = [r[5:] for r in expand(whole)]
    for i in range(len(whole)):
        rows = expand(whole[:i] + bytes([whole[i] ^ 0xFF]) + whole[i + 1:])
        assert [r[5:] for r in rows] == good or (len(rows) == 1 and rows[0][4]), i


def test_encrypted_archive_is_listed():
    data = bytearray(archive(M="1,2\n"))
    data[6] |= 1  # the flags that mark a member as encrypted, in its own header and in the directory
    data[data.index(b"PK\x01\x02") + 8] |= 1
    (row,) = expand(bytes(data))
    assert "RuntimeError" in row[4]


def test_blank_lines_are_records_and_members_can_be_chosen():
    data = archive(**{"K.EMPRE": "1;2\n\n3;4\n", "NOTE.TXT": "n"})
    rows = expand(data, delimiter=";", member_pattern=r"EMPRE$")
    assert [(r[1], r[2], r[3], *r[5:]) for r in rows] == [("K.EMPRE", 1, 2, "1", "2"), ("K.EMPRE", 2, 1, None, None), ("K.EMPRE", 3, 2, "3", "4")]
