"""Status history, registry growth, deliveries and company documents on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from bizreg.layout import COMPANY_COLUMNS, ESTABLISHMENT_COLUMNS
from bizreg.operators import deliveries, history, lookups, runlog
from bizreg.operators.current import current_state
from bizreg.plans import layer_jobs, refresh
from bizreg.sources.releases import ReleaseStore


def establishments(spark, *rows: dict, **more: str):
    """Made-up establishments: the given fields, others filled so that cleaning keeps the row."""
    base = {"CNPJ_BASICO": "00000001", "CNPJ_ORDEM": "0001", "CNPJ_DV": "11", "UF": "SP", "MUNICIPIO": "7107"}
    names = [*ESTABLISHMENT_COLUMNS, *more]
    schema = ", ".join(f"{n} {more.get(n, 'string')}" for n in names)
    return spark.createDataFrame([tuple((base | r).get(n) for n in names) for r in rows], schema)


def status(code, day, **fields):
    return {"SITUACAO_CADASTRAL": code, "DATA_SITUACAO_CADASTRAL": day, **fields}


def test_status_periods_merge_equal_neighbours(spark):
    raw = establishments(spark, status("02", "20200101"), status("02", "20200101"), status(None, "20200101"),
                         status("02", "20210101"), status(None, "20220101"), status("08", "20230101"),
                         status("02", "20239999"), status("02", "20240101", CNPJ_DV=None))
    got = sorted(map(tuple, history.status_periods(raw).collect()), key=lambda r: r[2])
    day = lambda year: dt.date(year, 1, 1)
    assert [r[1:] for r in got] == [("02", day(2020), day(2022)), (None, day(2022), day(2023)), ("08", day(2023), None)]


def test_monthly_stock_counts_quiet_months_and_future_closures(spark):
    def row(order, opened, code="02", since="20200101"):
        return status(code, since, CNPJ_ORDEM=order, DATA_INICIO_ATIVIDADE=opened)

    raw = establishments(spark, row("0001", "20250115"), row("0002", "20250331", "08", "20250501"),
                         row("0003", "20250131", "08", "20241231"), row("0004", "20250131", "08", "0"),
                         row("0005", "20250401", "08", "20251129"), row("0006", "20251129"))
    got = sorted(map(tuple, history.monthly_stock(current_state(raw)).collect()))
    assert [(r[1].month, *r[2:]) for r in got] == [
        (1, 1, 0, 1), (2, 0, 0, 1), (3, 1, 0, 2), (4, 1, 0, 3), (5, 0, 1, 2), *[(m, 0, 0, 2) for m in range(6, 12)]]


def test_activity_pairs_count_each_code_once(spark):
    rows = establishments(
        spark, {"CNAE_FISCAL_PRINCIPAL": "B", "CNAE_FISCAL_SECUNDARIA": " A,B,,A"}, {"CNAE_FISCAL_PRINCIPAL": "A"},
        {"CNAE_FISCAL_SECUNDARIA": "C,B"}, {})
    got = sorted(map(tuple, lookups.activity_pairs(rows).collect()))
    assert got == [("A", "B", 1, 1.0), ("B", "C", 1, 2.0)]


def test_landed_changes_name_the_columns_that_differ(spark):
    old = current_state(establishments(spark, status("02", "20200101"), status("02", "20200101", CNPJ_ORDEM="0002", FAX="1")))
    landed = {"modificationTime": "int", "path": "string", "member": "string", "record_no": "bigint"}
    place = {"modificationTime": 1, "path": "p", "member": "m"}
    new = establishments(
        spark, status("02", "20200101", record_no=1, **place), status("08", "20210101", CNPJ_ORDEM="0002", record_no=2, **place),
        status("02", "20190101", CNPJ_ORDEM="0002", record_no=3, **place), status("02", None, CNPJ_ORDEM="0003", record_no=4, **place),
        status("02", None, CNPJ_DV=None, record_no=5, **place), **landed)
    got = {r[0][8:12]: tuple(r)[1:] for r in deliveries.landed_changes(old, new).collect()}
    assert got == {
        "0001": ("same", [], "02", "02"),
        "0002": ("changed", ["SITUACAO_CADASTRAL", "DATA_SITUACAO_CADASTRAL", "FAX"], "02", "08"),
        "0003": ("added", [], None, "02"),
    }


def company_archive(**members: str) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in members.items():
            z.writestr(name.replace("_", "."), text.encode("latin-1"))
    return bytearray(out.getvalue())


def test_companies_are_updated_from_semicolon_archives(spark, tmp_path):
    """Made-up companies: the latest archive wins whole, and records of another width are set aside."""
    first = company_archive(K_EMPRECSV='"1";"OLD";"2";"3";"4";"5";"6"\n"2";"A;""B""";"";;"1,5";"01";\n"3";"SHORT"\n;"N";;;;;\n',
                            LEIAUTE_TXT='"9";"x";"x";"x";"x";"x";"x"\n')
    later = company_archive(K_EMPRECSV='"1";"NEW";;;;;\n')
    files = [("a.zip", dt.datetime(2025, 1, 2), later), ("b.zip", dt.datetime(2025, 1, 1), first),
             ("c.zip", dt.datetime(2025, 1, 3), bytearray(b"PK"))]
    spark.createDataFrame(files, "path string, modificationTime timestamp, content binary").write.parquet(
        str(tmp_path / "company_files.parquet"))
    known = [("1", "X", *"abcde"), ("4", "KEPT", *"abcde"), ("4", "KEPT", *"abcde")]
    spark.createDataFrame(known, ", ".join(f"{c} string" for c in COMPANY_COLUMNS)).write.parquet(str(tmp_path / "companies.parquet"))
    for _ in range(2):
        got = sorted(map(tuple, layer_jobs.update_companies(spark, str(tmp_path)).collect()))
        assert got == [("1", "NEW", *[None] * 5), ("2", 'A;"B"', None, None, "1,5", "01", None), ("4", "KEPT", *"abcde")]
    root = spark.conf.get("spark.checkpoint.dir") + "/bizreg/layers/update_companies"
    aside = spark.read.parquet(f"{root}/set_aside").select("path", "member", "record_no").collect()
    assert sorted(map(tuple, aside)) == [("b.zip", "K.EMPRECSV", 3), ("b.zip", "K.EMPRECSV", 4)]
    assert [r["path"] for r in spark.read.parquet(f"{root}/unreadable_archives").collect()] == ["c.zip"]


def test_company_documents_hold_every_establishment(spark, odd):
    documents = layer_jobs.company_documents(spark, odd)
    current = current_state(spark.read.parquet(f"{odd}/establishments.parquet"))
    assert documents.agg(F.sum(F.size("establishments"))).first()[0] == current.count()
    bases = spark.read.parquet(f"{odd}/companies.parquet").select("CNPJ_BASICO").union(current.select("CNPJ_BASICO"))
    assert documents.count() == documents.select("CNPJ_BASICO").distinct().count() == bases.distinct().count()
    lines = spark.read.schema(documents.schema).json(spark.conf.get("spark.checkpoint.dir") + "/bizreg/layers/company_documents/json")
    assert sorted(map(repr, lines.collect())) == sorted(map(repr, documents.collect()))


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_moving_median_is_the_same_for_every_block_size(spark, odd, block):
    events = spark.read.parquet(f"{odd}/metric_events.parquet")
    got = {(r["task"], r["run_id"]): (r["runs"], r["median_seg"]) for r in runlog.stage_duration_trend(events, 5, block).collect()}
    rows = runlog.run_log(events).where("inicio is not null and duracao_seg is not null").collect()
    expected = {}
    for task in {r["task"] for r in rows}:
        own = sorted((r["inicio"], r["run_id"], r["duracao_seg"]) for r in rows if r["task"] == task)
        for i, (_, run_id, _) in enumerate(own):
            seen = sorted(d for _, _, d in own[max(0, i - 4):i + 1])
            expected[task, run_id] = len(seen), seen[(len(seen) - 1) // 2]
    assert got == expected


def landed(spark, opened: str):
    line = ",".join({"CNPJ_BASICO": "00000001", "UF": "SP", "MUNICIPIO": "7107", "DATA_INICIO_ATIVIDADE": opened}.get(c, "")
                    for c in ESTABLISHMENT_COLUMNS)
    return spark.createDataFrame([("a.csv", bytearray(line.encode())), ("empty.csv", bytearray())], "path string, content binary")


def test_strict_refresh_stops_before_gold_and_keeps_tables(spark, tmp_path):
    root = str(tmp_path)

    def run(opened):
        log = refresh.run_pipeline(spark, landed(spark, opened), root, strict_dates=True).run_log.collect()
        return {r["task"]: r for r in log}

    good = run("20200101")
    assert {r["status"] for r in good.values()} == {"done"}
    assert good["extract_bronze"]["registros_processados"] == 2  # a file without records was read too
    assert [good[t]["num_cols"] for t in refresh.STAGES] == [None, 30, 30, 34, 34, 34]
    bad = run("2020-01-01")
    assert [bad[t]["status"] for t in refresh.STAGES] == ["done"] * 3 + ["failed"] + ["skipped"] * 2
    assert "2020-01-01" in bad["transformar_dados"]["error"]
    for kept in (ReleaseStore(spark, root).read("gold"), spark.table("gold"), spark.table("silver_clean")):
        assert [r["DATA_INICIO_ATIVIDADE"] for r in kept.collect()] == ["20200101"]
