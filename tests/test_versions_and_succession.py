"""Record versions across deliveries, and successors of closed establishments, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.layout import ESTABLISHMENT_COLUMNS
from bizreg.operators.succession import successors
from bizreg.operators.versions import EstablishmentHistory, delivered

TEXT = "path string, member string, record_no long, " + ", ".join(f"{c} string" for c in ESTABLISHMENT_COLUMNS)


def landed(spark, rows):
    """Made-up landed records: (base, trade name, path, record number)."""
    full = []
    for base, name, path, no in rows:
        values = dict.fromkeys(ESTABLISHMENT_COLUMNS) | {
            "CNPJ_BASICO": base, "CNPJ_ORDEM": "0001", "CNPJ_DV": "00", "UF": "SP", "MUNICIPIO": "7107", "NOME_FANTASIA": name}
        full.append((path, "m", no, *values.values()))
    return delivered(spark.createDataFrame(full, TEXT))


def test_versions_start_with_changes_only(spark, tmp_path):
    history = EstablishmentHistory(spark, str(tmp_path / "history"))
    days = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    history.start(landed(spark, [("00000001", "A", "p", 1), ("00000002", "B", "p", 1)]))
    second = landed(spark, [("00000001", "A", "p", 1), ("00000002", "x", "p", 9), ("00000002", "C", "q", 1), ("00000003", None, "p", 1)])
    assert history.add(second, days[1]) == 2
    assert history.add(landed(spark, [("00000002", "B", "p", 1), ("00000003", "SEM_NOME", "p", 1)]), days[2]) == 1
    assert history.add(second, days[1]) == 2  # again: nothing changes

    def rows(df):
        return sorted(((r["CNPJ_BASICO"][-1], r["version"], r["NOME_FANTASIA"], r["valid_from"], r["valid_to"]) for r in df.collect()), key=lambda r: r[:2])

    assert rows(history.read()) == [("1", 1, "A", None, None), ("2", 1, "B", None, days[1]), ("2", 2, "C", days[1], days[2]),
                                    ("2", 3, "B", days[2], None), ("3", 1, "SEM_NOME", days[1], None)]
    assert [r[:3] for r in rows(history.read(as_of=days[0]))] == [("1", 1, "A"), ("2", 1, "B")]
    assert [r[:3] for r in rows(history.read(as_of=days[1]))] == [("1", 1, "A"), ("2", 2, "C"), ("3", 1, "SEM_NOME")]
    with pytest.raises(ValueError):
        history.add(second, days[0])


def test_deliveries_added_at_once_equal_those_added_one_by_one(spark, tmp_path):
    days = [dt.datetime(2026, 1, 1, 5, 6, 7, 89 * d) for d in range(4)]
    names = ["AAB", "ABB", "CBB", "CBA"]  # per delivery, the trade names of three establishments
    single, whole = (EstablishmentHistory(spark, str(tmp_path / x)) for x in ("single", "whole"))
    parts = [landed(spark, [(f"0000000{i}", n, "p", 1) for i, n in enumerate(row)]) for row in names]
    for history in (single, whole):
        history.start(landed(spark, [("00000000", "A", "p", 1)]))
    added = [single.add(part, at) for part, at in zip(parts, days)]
    every = reduce(DataFrame.unionByName, [p.withColumn("landed_at", F.lit(at).cast("timestamp_ntz")) for p, at in zip(parts, days)])
    assert added == [2, 1, 1, 1] and whole.add_all(every) == sum(added)
    expected = sorted(map(str, single.read().collect()))
    assert sorted(map(str, whole.read().collect())) == expected
    for again in (every, every.where(F.col("landed_at") == F.lit(days[1]).cast("timestamp_ntz"))):
        whole.add_all(again)
        assert sorted(map(str, whole.read().collect())) == expected
    assert whole.add(parts[3], days[3]) == 1  # in the same folder as before
    assert sorted(map(str, whole.read().collect())) == expected


def test_successors_match_a_plain_search(spark):
    rng, day = random.Random(5), dt.date(2020, 1, 1)
    rows = []
    for i in range(400):
        base = f"{rng.randrange(60):08d}"
        closed = (day + dt.timedelta(rng.randrange(1500))).strftime("%Y%m%d") if rng.random() < 0.9 else rng.choice([None, "00000000"])
        rows.append((base, f"{base}{i:06d}", rng.choice(["1", "2", None]), rng.choice(["08", "08", "02", None]), closed,
                     rng.choice([None, day + dt.timedelta(rng.randrange(1500)), day + dt.timedelta(rng.randrange(1500))]),
                     rng.choice([None, " A@x ", "a@X", "b@y", "no email"]), rng.choice(["11", "", None]), rng.choice(["5", "6", "x"])))
    names = "CNPJ_BASICO CNPJ_COMPLETO CNAE_FISCAL_PRINCIPAL SITUACAO_CADASTRAL DATA_SITUACAO_CADASTRAL DATA_ABERTURA CORREIO_ELETRONICO DDD_1 TELEFONE_1"
    schema = ", ".join(f"{n} {'date' if n == 'DATA_ABERTURA' else 'string'}" for n in names.split())

    def contacts(r):
        email = (r[6] or "").strip().lower()
        return {email} & {"a@x", "b@y"} | ({"11" + r[8]} if r[7] == "11" and r[8] != "x" else set())

    expected = []
    for r in rows:
        if r[3] != "08" or r[4] in (None, "00000000"):
            continue
        closed = dt.datetime.strptime(r[4], "%Y%m%d").date()
        found = [(s[5], s[1]) for s in rows if s[5] and s[0] != r[0] and r[2] and s[2] == r[2] and contacts(r) & contacts(s)
                 and 0 <= (s[5] - closed).days <= 365]
        if found:
            expected.append((r[1], closed, min(found)[1], min(found)[0]))
    assert len(expected) > 50
    assert sorted(map(tuple, successors(spark.createDataFrame(rows, schema)).collect())) == sorted(expected)
