"""Landed-file reading: the CSV reader's defaults and the archive expansion, on files built here."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from bizreg.layout import ESTABLISHMENT_COLUMNS
from bizreg.operators.clean import name_columns
from bizreg.sources import landing


def write_latin1(path, text):
    path.write_bytes(text.encode("latin-1"))
    return str(path)


def test_raw_csv_keeps_text_exactly(spark, tmp_path):
    f = write_latin1(tmp_path / "a.csv", '007,SÃO JOÃO,x\n008,,""\n009, ,"a,b"\n012,"say ""hi"", ok",z\n013,"two\nlines",y\n')
    rows = landing.read_raw_csv(spark, f, names=["a", "b", "c"]).collect()
    assert [tuple(r) for r in rows] == [
        ("007", "SÃO JOÃO", "x"), ("008", None, None), ("009", " ", "a,b"), ("012", 'say "hi", ok', "z"),
        ("013", "two\nlines", "y"),
    ]


def test_raw_csv_pads_and_cuts(spark, tmp_path):
    f = write_latin1(tmp_path / "b.csv", "1,2\n1,2,3,4\n")
    rows = landing.read_raw_csv(spark, f, names=["a", "b", "c"], quoted_multiline=False).collect()
    assert [tuple(r) for r in rows] == [("1", "2", None), ("1", "2", "3")]


def test_name_columns_checks_width(spark):
    df = spark.createDataFrame([("1", "2", "3")], "a string, b string, c string")
    with pytest.raises(ValueError):
        name_columns(df, ["x", "y"])


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def made_up_records(n: int, seed: int) -> str:
    """Invented registry-like lines, 30 fields, with quotes, commas, line breaks and blanks."""
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    for i in range(n):
        fields = [f"{seed:04d}{i:04d}", "0001", f"{i % 97:02d}", "1", f"LOJA {i}, FILIAL" if i % 3 == 0 else "",
                  "02" if i % 2 else " 02"] + [f"v{j}" if (i + j) % 5 else "" for j in range(24)]
        if i % 7 == 0:
            fields[14] = 'RUA "X"\nFUNDOS'
        if i % 11 == 0:
            fields = fields[:27]
        if i % 13 == 0:
            fields = fields + ["extra"]
        w.writerow(fields)
    return out.getvalue()


def expected_rows(path: str, member: str, text: str):
    rows = []
    for no, rec in enumerate(csv.reader(io.StringIO(text, newline="")), start=1):
        vals = [(v or None) for v in rec[:30]] + [None] * max(0, 30 - len(rec))
        rows.append((path, member, no, len(rec), *vals))
    return rows


def test_expand_landing_matches_python_csv(spark):
    a = made_up_records(40, 1)
    b = made_up_records(25, 2)
    c = made_up_records(10, 3)
    good = zip_bytes({"ESTAB1.DADOS": a.encode("latin-1"), "ESTAB2.DADOS": b.encode("latin-1")})
    # The truncated and empty archives are deliberately broken, made up for the test.
    listing = [
        ("landing/zip/good.zip", good),
        ("landing/zip/truncated.zip", good[: len(good) // 2]),
        ("landing/zip/empty.zip", zip_bytes({})),
        ("landing/zip/readme.txt", b"not data\n"),
        ("landing/csv/plain.csv", c.encode("latin-1")),
    ]
    files = spark.createDataFrame(
        [(p, dt.datetime(2025, 12, 1), len(content), bytearray(content)) for p, content in listing],
        "path string, modificationTime timestamp, length bigint, content binary",
    )
    expanded = landing.expand_landing(files).cache()
    got = sorted(tuple(r) for r in landing.landed_records(expanded).drop("error").collect())
    want = sorted(
        expected_rows("landing/zip/good.zip", "ESTAB1.DADOS", a)
        + expected_rows("landing/zip/good.zip", "ESTAB2.DADOS", b)
        + expected_rows("landing/csv/plain.csv", "plain.csv", c)
    )
    assert got == want
    bad = sorted(r["path"] for r in landing.unreadable_archives(expanded).collect())
    assert bad == ["landing/zip/empty.zip", "landing/zip/truncated.zip"]
    malformed = landing.malformed_lines(expanded).where(F.col("member") == "ESTAB1.DADOS").collect()
    assert {r["record_no"] for r in malformed} == {i + 1 for i in range(40) if i % 11 == 0 or i % 13 == 0}
    inventory = landing.landing_inventory(files).groupBy("kind").count().collect()
    assert {r["kind"]: r["count"] for r in inventory} == {"zip": 3, "csv": 1}


def test_bronze_inference_types_columns(spark):
    text = "001,12,1.5,abc\n002,,2,x\n"
    files = spark.createDataFrame([("landing/csv/t.csv", bytearray(text.encode("latin-1")))],
                                  "path string, content binary")
    out = landing.bronze_inferred_table(files, width=4)
    types = dict(out.dtypes)
    assert types["_c0"] == "bigint" and types["_c1"] == "bigint" and types["_c2"] == "double"
    assert types["_c3"] == "string"
    assert sorted(r["_c0"] for r in out.collect()) == [1, 2]


def test_layout_has_thirty_columns():
    assert len(ESTABLISHMENT_COLUMNS) == 30 and len(set(ESTABLISHMENT_COLUMNS)) == 30
