"""Landed files read by path: any cut into ranges gives the rows of a single reader."""

from __future__ import annotations

import csv
import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from bizreg.sources.landed import archive_members, checked_members, list_landed, read_landed, sound_records

NAMES = ["a", "b", "c"]


def made_up_csv(rng: random.Random, rows: int, end: str) -> str:
    """Made-up records with line breaks, delimiters and doubled quotes inside quotes, short, long and blank ones."""
    out = []
    for _ in range(rows):
        fields = [rng.choice(["", "x", '"a,b"', '"say ""so"""', '"two' + end + 'lines"', '""', "é", '"' + "long " * 30 + '"'])
                  for _ in range(rng.choice([1, 2, 3, 3, 3, 4]))]
        out.append(",".join(fields))
    return end.join(out) + rng.choice(["", end])


def single_reader(text: str) -> list[tuple]:
    rows = [r or [""] for r in csv.reader(io.StringIO(text, newline=""))]
    return [(i, len(r), *[(r[c] or None) if c < len(r) else None for c in range(3)]) for i, r in enumerate(rows, 1)]


def records(df, path):
    return sorted(tuple(r) for r in df.where(F.col("path") == path).select("record_no", "field_count", *NAMES).collect())


def test_ranges_give_the_rows_of_a_single_reader(spark, tmp_path):
    rng = random.Random(3)
    texts = {f"{i}.csv": made_up_csv(rng, 60, end) for i, end in enumerate(["\n", "\r\n", "\r", "\n"])}
    texts["one.csv"] = '"' + "a long field\n" * 200 + '",b,c\nx,y,z'
    texts["stray.csv"] = 'a"b,c\n' * 50 + '5" pipe,"x\ny"\n' * 50  # quotes that open nothing
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode("latin-1"))
    (tmp_path / "empty.csv").write_bytes(b"")
    listing = list_landed(spark, str(tmp_path))
    empty = listing.limit(1).select(F.lit("empty.csv").alias("path"), F.lit(f"file:{tmp_path}/empty.csv").alias("uri"),
                                    F.lit(0).cast("long").alias("length"), "modificationTime")
    got = read_landed(listing.union(empty), NAMES, split_bytes=297).cache()
    for name, text in texts.items():
        assert records(got, name) == single_reader(text), name
    assert [r["record_no"] for r in got.where("path = 'empty.csv'").collect()] == [None]
    assert got.where("path = '0.csv'").select(F.spark_partition_id()).distinct().count() > 5


@pytest.fixture
def archives(tmp_path):
    """Made-up archives: one sound, one with a damaged member, one cut short, one empty."""
    def packed(members: dict[str, bytes]) -> bytearray:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            for name, content in members.items():
                z.writestr(name, content)
        return bytearray(out.getvalue())

    folder = tmp_path / "in"
    folder.mkdir()
    sound = packed({"one.X": b"1,2,3\n4,5,6\n", "dir/": b"", "two.X": b"7,8\n", "note.txt": b"hi"})
    bad = packed({"good.X": b"a,b,c\n", "bad.X": b"spoiled,b,c\n"})
    bad[bad.index(b"spoiled")] = ord("S")
    for name, content in {"sound": sound, "bad": bad, "cut": sound[:60], "none": packed({})}.items():
        (folder / f"{name}.zip").write_bytes(content)
    return str(folder)


def test_members_are_read_and_checked_each_on_its_own(spark, archives):
    listing = list_landed(spark, archives)
    state = {(r["path"], r["member_no"]): (r["member"], r["size_bytes"], r["state"]) for r in checked_members(listing).collect()}
    assert state == {
        ("sound.zip", 1): ("one.X", 12, "ok"), ("sound.zip", 2): ("dir/", 0, "ok"), ("sound.zip", 3): ("two.X", 4, "ok"),
        ("sound.zip", 4): ("note.txt", 2, "ok"), ("bad.zip", 1): ("good.X", 6, "ok"), ("bad.zip", 2): ("bad.X", 12, "damaged"),
        ("cut.zip", 0): (None, None, "unreadable"), ("none.zip", 0): (None, None, "empty")}
    assert archive_members(listing.where("path like '%.csv'")).count() == 0
    rows = read_landed(listing, NAMES, member_pattern=r"X$").cache()
    kept = sorted(tuple(r) for r in sound_records(rows).select("path", "member", "record_no", "a").collect())
    assert kept == [("bad.zip", "good.X", 1, "a"), ("sound.zip", "one.X", 1, "1"), ("sound.zip", "one.X", 2, "4"), ("sound.zip", "two.X", 1, "7")]
    assert {r["path"] for r in rows.where("error is not null").collect()} == {"bad.zip", "cut.zip", "none.zip"}


def test_an_archive_over_four_gib_is_read_through_its_directory(spark, tmp_path):
    """The made-up archive is mostly a hole in the file, so it takes no disk."""
    target = tmp_path / "huge.zip"
    hole = (4 << 30) + 5
    with open(target, "wb") as out:
        out.seek(hole)  # an archive may follow any other bytes
        with zipfile.ZipFile(out, "w") as z:
            z.writestr("late.X", b"1,2,3\n")
            z.writestr("later.X", b"4,5,6\n")
    rows = read_landed(list_landed(spark, str(tmp_path)), NAMES)
    assert sorted((r["member"], r["a"]) for r in rows.collect()) == [("late.X", "1"), ("later.X", "4")]
