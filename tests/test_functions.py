"""Column expressions, checked on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from bizreg.functions import registry as R
from bizreg.functions.metrics import read_double, read_integer, read_timestamp
from bizreg.operators.profile import printed_row_length
from bizreg.operators.reports import shortest_double_text

AS_OF = dt.date(2025, 11, 28)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_composite_id_skips_nulls(spark):
    df = spark.createDataFrame([("1", None, "3"), (None, None, None)], "a string, b string, c string")
    assert [r[0] for r in df.select(R.composite_id("a", "b", "c")).collect()] == ["13", ""]


def test_compact_dates_lenient(spark):
    values = ["20120229", None, "0", "00000000", "20230230", "2012011", "201201011", "", "2012-01-01", " 20120101"]
    got = [r[0] for r in one_col(spark, values).select(R.parse_compact_date("v")).collect()]
    assert got == [dt.date(2012, 2, 29)] + [None] * 9


def test_compact_dates_strict_fails_on_bad_text(spark):
    with pytest.raises(Exception, match="CANNOT_PARSE|30"):
        one_col(spark, ["20120229", "20230230"]).select(R.parse_compact_date("v", strict=True)).collect()


def test_numeric_profile_edges(spark):
    from bizreg.operators.profile import numeric_profile

    df = spark.createDataFrame([(None, 5), (None, None)], "a bigint, b bigint")
    got = {r["column_name"]: r for r in numeric_profile(df).collect()}
    assert (got["a"]["n"], got["a"]["mean"], got["a"]["stddev"], got["a"]["min"]) == (0, None, None, None)
    assert (got["b"]["n"], got["b"]["mean"], got["b"]["stddev"], got["b"]["max"]) == (1, 5.0, None, 5.0)


def test_age_years_uses_whole_365_day_years(spark):
    dates = [dt.date(2012, 11, 30), dt.date(2024, 11, 28), dt.date(2024, 11, 29), dt.date(2025, 11, 29), None]
    got = [r[0] for r in one_col(spark, dates, "date").select(R.age_years("v", AS_OF)).collect()]
    assert got == [13, 1, 0, -1, None]


def test_status_flag_is_exact(spark):
    got = [r[0] for r in one_col(spark, ["02", "2", "08", None, " 02"]).select(R.status_flag("v")).collect()]
    assert got == [True, False, False, None, False]


def test_email_normalisation(spark):
    # Made-up addresses for the test.
    values = ["  Joao@Mail.COM ", "sem email", "a@b@c", "@x.com", "x@", None, "ok@dominio.com.br", "a b@c.com"]
    got = [r[0] for r in one_col(spark, values).select(R.normalized_email("v")).collect()]
    assert got == ["joao@mail.com", None, None, None, None, None, "ok@dominio.com.br", None]


def test_phone_requires_digits(spark):
    df = spark.createDataFrame([("11", "3333"), ("1a", "3333"), (None, "1"), ("21", "")], "DDD_1 string, TELEFONE_1 string")
    assert [r[0] for r in df.select(R.phone_number()).collect()] == ["113333", None, None, None]


def test_capital_reading(spark):
    values = ["1069,38", "1069.38", "0,00", "1.069,38", "abc", None, " 12 ", "1,2,3"]
    got = [r[0] for r in one_col(spark, values).select(R.capital_value("v")).collect()]
    assert got == [1069.38, 1069.38, 0.0, 1069.38, None, None, 12.0, None]


def test_postcode_classes(spark):
    values = ["01001000", "1001000", None, "0100-100", "", "123456789"]
    got = [r[0] for r in one_col(spark, values).select(R.postcode_class("v")).collect()]
    assert got == ["valid", "short", "missing", "other", "other", "other"]


def python_check_digits(base: str, order: str) -> str:
    digits = [int(c) for c in base + order]

    def digit(ds, weights):
        r = sum(d * w for d, w in zip(ds, weights)) % 11
        return 0 if r < 2 else 11 - r

    first = digit(digits, (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2))
    second = digit(digits + [first], (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2))
    return f"{first}{second}"


def test_check_digits_match_plain_python(spark):
    rng = random.Random(7)
    rows = [(f"{rng.randrange(10**8):08d}", f"{rng.randrange(1, 10**4):04d}") for _ in range(300)]
    rows += [("11222333", "0001"), ("1122233", "0001"), ("1122233x", "0001"), (None, "0001")]
    df = spark.createDataFrame(rows, "CNPJ_BASICO string, CNPJ_ORDEM string")
    got = [r["expected_dv"] for r in R.with_expected_check_digits(df).collect()]
    for (base, order), value in zip(rows, got):
        ok = base is not None and len(base) == 8 and base.isdigit() and order.isdigit()
        assert value == (python_check_digits(base, order) if ok else None)
    assert got[300] == "81"


def test_metric_value_reading(spark):
    df = spark.createDataFrame(
        [(" 2024-01-26T18:26:26.950780",), ("2024-01-26T18:26:26",), ("NaN",), ("2024-02-30T00:00:00",),
         (" 3",), ("-4",), ("3.5",), ("1e-05",), ("inf",), (None,)], "v string")
    got = df.select(read_timestamp(F.col("v")), read_integer(F.col("v")), read_double(F.col("v"))).collect()
    assert got[0][0] == dt.datetime(2024, 1, 26, 18, 26, 26, 950780)
    assert got[1][0] == dt.datetime(2024, 1, 26, 18, 26, 26)
    assert got[2] == (None, None, None)
    assert got[3][0] is None
    assert got[4][1] == 3 and got[5][1] == -4 and got[6][1] is None
    assert got[6][2] == 3.5 and got[7][2] == 1e-05 and got[8][2] is None and got[9] == (None, None, None)


def test_iso_texts(spark):
    df = spark.createDataFrame([(1764350645.5,), (None,)], "s double")
    got = [r[0] for r in df.select(R.iso_from_epoch_seconds("s")).collect()]
    assert got == ["2025-11-28T17:24:05.500000", None]


def test_shortest_double_text_round_trips(spark):
    values = [27.170501677852348, 27.0, 0.1, 1 / 3, -1.5, 12.406113537117903, 1e-05, 123456789.125, 2.5e-30, 1e+20, None]
    got = [r[0] for r in one_col(spark, values, "double").select(shortest_double_text(F.col("v"))).collect()]
    for v, text in zip(values, got):
        if v is None:
            assert text is None
        else:
            assert float(text) == v
            assert len(text) <= max(len(repr(v)), len(f"{v:.5f}"))  # 0.00001 rather than 1e-05
    assert got[1] == "27.0" and got[2] == "0.1" and got[3] == repr(1 / 3) and got[6] == "0.00001"


def test_printed_row_length_matches_python_row_text(spark):
    # Made-up registry-like values, accents and NULLs included.
    rows = [
        ("00000001", "SÃO JOÃO", dt.date(2025, 11, 28), 13, True),
        ("x", None, dt.date(1, 1, 1), -1, False),
        ("", "LOJA, 1", None, None, None),
    ]
    df = spark.createDataFrame(rows, "CNPJ string, NOME string, DATA date, IDADE bigint, ATIVO boolean")
    got = [r[0] for r in df.select(printed_row_length(df)).collect()]
    expected = [len(str(Row(CNPJ=a, NOME=b, DATA=c, IDADE=d, ATIVO=e))) for a, b, c, d, e in rows]
    assert got == expected
