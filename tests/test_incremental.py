"""Releases and incremental loads: all or nothing, each file once, the same rows as one full load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizreg.layout import ESTABLISHMENT_COLUMNS
from bizreg.plans import incremental
from bizreg.sources.landed import list_landed
from bizreg.sources.releases import ReleaseStore


def line(base: str, uf: str = "SP", opened: str = "20200101", status: str = "02", order: str = "0001", dv: str = "00") -> str:
    """A made-up establishment record."""
    fields = dict.fromkeys(ESTABLISHMENT_COLUMNS, "")
    fields |= {"CNPJ_BASICO": base, "CNPJ_ORDEM": order, "CNPJ_DV": dv, "UF": uf, "MUNICIPIO": "7107",
               "DATA_INICIO_ATIVIDADE": opened, "SITUACAO_CADASTRAL": status}
    return ",".join(fields.values()) + "\n"


def bases(store: ReleaseStore, table: str, release: int | None = None) -> list[str]:
    return sorted(r[0] for r in store.read(table, release).select("CNPJ_BASICO").collect())


def test_a_stopped_publication_changes_nothing_and_releases_stay_readable(spark, tmp_path):
    store = ReleaseStore(spark, str(tmp_path / "store"))
    assert store.current() is None and store.folders() == {}
    store.publish({"a": spark.range(3), "b": spark.range(4)})
    spoiled = spark.range(5).select(F.raise_error(F.lit("stopped on purpose")).alias("id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        store.publish({"a": spark.range(9), "b": spoiled})
    again = ReleaseStore(spark, str(tmp_path / "store"))
    assert again.current() == 1 and again.read("a").count() == 3 and again.read("b").count() == 4
    assert again.publish({"a": spark.range(9)}) == 2
    assert {tuple(r) for r in again.counts().collect()} == {(1, "a", 3, False), (1, "b", 4, False), (2, "a", 9, True)}
    again.restore(1)
    assert again.current() == 1 and again.register(prefix="now_") == ["now_a", "now_b"]
    assert spark.sql("SELECT count(*) FROM now_a").first()[0] == 3
    assert again.publish({"a": spark.range(1)}) == 3
    with pytest.raises(LookupError):
        again.folders(7)


def test_loads_read_new_files_only_and_replace_changed_ones(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.csv").write_text(line("00000001") + line("00000001"))
    (inbox / "notes.txt").write_text("not read")
    store = ReleaseStore(spark, str(tmp_path / "store"))

    def load() -> incremental.LoadReport:
        return incremental.refresh_layers(store, list_landed(spark, str(inbox)), "2025-11-28")

    assert load() == incremental.LoadReport(1, 1, 2, 1)
    assert load() == incremental.LoadReport(0, 0, 0, 1)
    (inbox / "b.csv").write_text(line("00000002") + line("00000003", uf=""))
    (inbox / "broken.zip").write_bytes(b"PK made-up and cut short")
    assert load() == incremental.LoadReport(2, 1, 2, 2)
    assert bases(store, "silver_raw") == ["00000001", "00000001", "00000002", "00000003"]
    assert bases(store, "silver_clean") == bases(store, "gold") == ["00000001", "00000001", "00000002"]
    assert [r["path"] for r in store.read("landed").where("error is not null").collect()] == ["broken.zip"]
    (inbox / "a.csv").write_text(line("00000004"))
    assert load() == incremental.LoadReport(1, 1, 1, 3)
    assert bases(store, "gold") == ["00000002", "00000004"]
    assert bases(store, "gold", release=2) == ["00000001", "00000001", "00000002"]
    (inbox / "a.csv").write_text(line("00000004"))  # landed again, the same content
    assert load().files == 0 and store.read("landed_files").count() == 3


def test_a_running_profile_equals_one_over_all_files(spark, tmp_path):
    files = {"jan.csv": (line("1") + line("2", uf=""), 1), "jan2.csv": (line("3"), 1), "mar.csv": (line("3") + line("4", uf="RJ"), 3)}
    listing = []
    for name, (text, month) in files.items():
        (tmp_path / name).write_text(text)
        listing.append((name, f"file:{tmp_path}/{name}", len(text), dt.datetime(2026, month, 5)))
    schema = "path string, uri string, length long, modificationTime timestamp"
    step = ReleaseStore(spark, str(tmp_path / "step"))
    for n in (1, 3, 3):
        profile = incremental.profile_deliveries(step, spark.createDataFrame(listing[:n], schema))
    whole = incremental.profile_deliveries(ReleaseStore(spark, str(tmp_path / "whole")), spark.createDataFrame(listing, schema))
    rows = sorted(map(tuple, profile.collect()))
    assert rows == sorted(map(tuple, whole.collect())) and len(rows) == 60
    jan, mar = dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    assert [r for r in rows if r[1] == "UF"] == [(jan, "UF", 3, 1, 3, 1, 1.0), (mar, "UF", 2, 0, 5, 1, 2.0)]
    assert [r for r in rows if r[1] == "CNPJ_BASICO"] == [(jan, "CNPJ_BASICO", 3, 0, 3, 0, 3.0), (mar, "CNPJ_BASICO", 2, 0, 5, 0, 4.0)]
    assert [r[-1] for r in rows if r[1] == "FAX"] == [0.0, 0.0]


def test_faults_are_counted_per_source_and_kept(spark, tmp_path):
    good = line("00000001", dv="36", status="08")  # fits the modulo-11 rule
    assert good
    text = (good + good + line("00000001", dv="37") + line("00000001", dv="36", uf="") + line("00000001", dv="36", opened="20210230")
            + line("00000001", dv="36", status="2") + good.strip() + ",extra\n" + "\n")
    (tmp_path / "f.csv").write_text(text)
    store = ReleaseStore(spark, str(tmp_path / "store"))
    got = incremental.check_deliveries(store, list_landed(spark, str(tmp_path)).where("path = 'f.csv'")).drop("path", "member").first()
    assert got.asDict() == {"records": 8, "wrong_width": 2, "missing_key": 2, "bad_date": 2, "bad_status": 2, "bad_identity": 2, "sound": 2}
    faults = {r["record_no"]: r["faults"] for r in store.read("faulty_records").collect()}
    assert faults == {3: ["bad_identity"], 4: ["missing_key"], 5: ["bad_date"], 6: ["bad_status"], 7: ["wrong_width"],
                      8: ["wrong_width", "missing_key", "bad_date", "bad_status", "bad_identity"]}
