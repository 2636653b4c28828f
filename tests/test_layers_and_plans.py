"""Layer invariants, reruns, partitioning, streaming restarts and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from bizreg.layout import ESTABLISHMENT_COLUMNS, FILL_DEFAULTS, REQUIRED_COLUMNS
from bizreg.operators import profile, reports
from bizreg.operators.clean import clean, drop_missing, quarantine
from bizreg.operators.current import merge_into_gold
from bizreg.operators.enrich import enrich
from bizreg.plans import layer_jobs
from bizreg.sources.layers import publish_tables, write_layer
from bizreg.sources.releases import ReleaseStore


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cleaning_invariants(spark, odd):
    raw = spark.read.parquet(f"{odd}/establishments.parquet")
    cleaned = clean(raw)
    n_raw, n_clean, n_quar = raw.count(), cleaned.count(), quarantine(raw).count()
    assert n_clean + n_quar == n_raw
    assert rows_of(clean(cleaned)) == rows_of(cleaned)
    nulls = {r["column_name"]: r["nulls"] for r in profile.null_counts(cleaned).collect()}
    for c in list(FILL_DEFAULTS) + list(REQUIRED_COLUMNS):
        assert nulls[c] == 0
    gold = enrich(cleaned)
    assert gold.count() == n_clean
    states = reports.state_report(drop_missing(raw)).agg(F.sum("count")).first()[0]
    assert states == n_clean


def test_blank_strings_are_kept(spark):
    row = tuple(["", " "] + [None] * 28)
    raw = spark.createDataFrame([row], ", ".join(f"{c} string" for c in ESTABLISHMENT_COLUMNS))
    raw = raw.withColumns({"UF": F.lit(" "), "MUNICIPIO": F.lit("")})
    out = clean(raw).first()
    assert out["CNPJ_BASICO"] == "" and out["CNPJ_ORDEM"] == " " and out["NOME_FANTASIA"] == "SEM_NOME"


def test_null_filter_is_pushed_to_the_scan(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/establishments.parquet")
    text = plan_text(reports.state_report(drop_missing(raw)))
    assert "PushedFilters: [IsNotNull(CNPJ_BASICO), IsNotNull(UF), IsNotNull(MUNICIPIO)]" in text
    assert "ReadSchema: struct<CNPJ_BASICO:string,UF:string,MUNICIPIO:string>" in text


def test_gold_profile_is_one_scan_without_python(spark, sf001):
    gold = enrich(clean(spark.read.parquet(f"{sf001}/establishments.parquet")))
    for df in (profile.profile_columns(gold), profile.profile_table(gold)):
        text = plan_text(df)
        assert text.count("FileScan parquet") == 1
        assert "Python" not in text


def test_summary_report_scans_once(spark, sf001):
    rows = drop_missing(spark.read.parquet(f"{sf001}/establishments.parquet"))
    df = reports.summary_report(rows)
    assert [r["estatistica"] for r in df.collect()] == [
        "total_empresas", "empresas_ativas", "empresas_inativas", "idade_media_empresas", "top_10_cnae",
        "ano_com_mais_aberturas", "quantidade_aberturas_no_top_ano"]
    text = df._jdf.queryExecution().executedPlan().toString()
    # The grouping-sets aggregate was computed once, from one scan; the three parts read its checkpoint.
    assert "FileScan parquet" not in text and "ExistingRDD" in text


def test_publishing_twice_replaces_tables(spark, sf001):
    first = {r["table_name"]: r["row_count"] for r in layer_jobs.publish_layers(spark, sf001).collect()}
    second = {r["table_name"]: r["row_count"] for r in layer_jobs.publish_layers(spark, sf001).collect()}
    assert first == second
    assert first["silver_clean"] == first["gold"] and first["silver_raw"] == 1400


def test_publishing_again_after_the_catalog_forgot_the_tables(spark, sf001):
    layer_jobs.publish_layers(spark, sf001).collect()
    for name in ("silver_raw", "silver_clean", "gold"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    got = {r["table_name"]: r["row_count"] for r in layer_jobs.publish_layers(spark, sf001).collect()}
    assert got == {"silver_raw": 1400, "silver_clean": got["gold"], "gold": got["silver_clean"]}


def test_publish_tables_reports_counts(spark):
    df = spark.range(5).withColumnRenamed("id", "x")
    got = publish_tables(spark, {"tiny_table": df}).collect()
    assert [(r["table_name"], r["row_count"]) for r in got] == [("tiny_table", 5)]


def test_catalog_tables_follow_the_current_release_and_delete_nothing(spark, tmp_path):
    store = ReleaseStore(spark, str(tmp_path / "it's a store"))
    spark.range(7).write.mode("overwrite").saveAsTable("owns_files")
    store.publish({"owns_files": spark.range(2), "moved": spark.range(3), "other": spark.range(1)})
    tables = store.create_tables(only=["owns_files", "moved"])
    assert set(tables) == {"owns_files", "moved"} and not spark.catalog.tableExists("other")
    assert spark.table("owns_files").count() == 2 and spark.table("owns_files_until_1").count() == 7
    assert spark.table("moved").count() == 3
    # Same columns: the table changes its place; other columns: it is created anew.
    store.publish({"owns_files": spark.range(4), "moved": spark.range(5).selectExpr("id", "cast(id as string) as name")})
    assert spark.table("moved").count() == 3
    store.create_tables()
    assert spark.table("owns_files").count() == 4 and spark.table("moved").columns == ["id", "name"]
    store.restore(1)
    store.create_tables()
    assert spark.table("owns_files").count() == 2 and spark.table("moved").columns == ["id"]
    assert store.read("moved", 2).count() == 5


def test_partitioned_gold_has_a_folder_per_state(spark, sf001, tmp_path):
    back = layer_jobs.partitioned_gold_by_state(spark, sf001)
    gold = layer_jobs.enrich_gold(spark, sf001)
    assert rows_of(back) == rows_of(gold)
    pruned = back.where(F.col("UF") == "SP")
    text = plan_text(pruned)
    assert "PartitionFilters: [(coalesce(UF" in text and "DataFilters: []" in text
    assert rows_of(pruned) == rows_of(gold.where(F.col("UF") == "SP"))


def test_write_layer_observes_counts(spark, tmp_path):
    stats = write_layer(spark.range(100).repartition(4), str(tmp_path), "layer")
    assert (stats.rows, stats.columns, stats.partitions) == (100, 1, 4)


def test_merge_is_idempotent(spark):
    cols = ", ".join(f"{c} string" for c in ESTABLISHMENT_COLUMNS)

    def row(base, order, status, date, name):
        values = dict.fromkeys(ESTABLISHMENT_COLUMNS)
        values.update(CNPJ_BASICO=base, CNPJ_ORDEM=order, CNPJ_DV="00", UF="SP", MUNICIPIO="0001",
                      SITUACAO_CADASTRAL=status, DATA_SITUACAO_CADASTRAL=date, NOME_FANTASIA=name)
        return tuple(values[c] for c in ESTABLISHMENT_COLUMNS)

    raw = spark.createDataFrame([row("00000001", "0001", "02", "20200101", "A"), row("00000001", "0001", "02", "20200101", "A"),
                                 row("00000002", "0001", "02", "20200101", "B")], cols)
    gold = enrich(clean(raw))
    t = dt.datetime(2025, 1, 1)
    new = spark.createDataFrame(
        [row("00000002", "0001", "08", "20240101", "B2") + (t, "p1", "m", 1),
         row("00000002", "0001", "08", "20230101", "B3") + (t, "p2", "m", 1),
         row("00000003", "0001", "02", "0", "C") + (t, "p1", "m", 2)],
        cols + ", modificationTime timestamp, path string, member string, record_no bigint")
    once = merge_into_gold(gold, new)
    twice = merge_into_gold(once, new)
    got = sorted((r["CNPJ_COMPLETO"], r["NOME_FANTASIA"]) for r in once.collect())
    assert got == [("00000001000100", "A"), ("00000001000100", "A"), ("00000002000100", "B2"), ("00000003000100", "C")]
    assert rows_of(twice) == rows_of(once)


def test_bucketed_upsert_equals_plain_merge_and_touches_few_buckets(spark, sf001, tmp_path):
    from bizreg.layout import GOLD_COLUMNS
    from bizreg.operators.current import upsert_bucketed_gold, write_bucketed_gold
    from bizreg.sources import landing

    gold = enrich(clean(spark.read.parquet(f"{sf001}/establishments.parquet")))
    files = spark.read.parquet(f"{sf001}/landing_files.parquet")
    records = landing.landed_records(landing.expand_landing(files, carry=("modificationTime",))).cache()
    path = str(tmp_path / "gold")
    write_bucketed_gold(gold, path, 64)
    folders = sorted(p for p in os.listdir(path) if p.startswith("id_bucket="))
    before = {p: os.path.getmtime(os.path.join(path, p)) for p in folders}
    touched = upsert_bucketed_gold(spark, path, records, 64)
    assert 0 < len(touched) < 64
    after = {p: os.path.getmtime(os.path.join(path, p)) for p in folders}
    untouched = [p for p in folders if int(p.split("=")[1]) not in touched]
    assert untouched and all(before[p] == after[p] for p in untouched)
    once = rows_of(spark.read.parquet(path).select(*GOLD_COLUMNS))
    assert once == rows_of(merge_into_gold(gold, records))
    upsert_bucketed_gold(spark, path, records, 64)
    assert rows_of(spark.read.parquet(path).select(*GOLD_COLUMNS)) == once


def test_refresh_all_runs_every_stage(spark, sf001):
    log = layer_jobs.refresh_all(spark, sf001).collect()
    assert [r["task"] for r in log] == ["extract_bronze", "analisar_qualidade", "limpar_dados", "transformar_dados",
                                        "gerar_estatisticas", "load_database"]
    counts = [r["registros_processados"] for r in log]
    assert counts[2] == counts[3] == counts[4] == counts[5] and counts[1] >= counts[2]
    assert all(r["duracao_seg"] >= 0 for r in log)
    store = ReleaseStore(spark, os.path.join(spark.conf.get("spark.checkpoint.dir"), "bizreg", "layers", "refresh_all"))
    first, first_gold = store.current(), rows_of(store.read("gold"))
    again = layer_jobs.refresh_all(spark, sf001).collect()
    assert [r["registros_processados"] for r in again] == counts
    assert store.current() == first + 1
    assert rows_of(store.read("gold")) == rows_of(store.read("gold", first)) == first_gold
    assert spark.table("gold").count() == len(first_gold)
    # The SQL table reads the layer's own files.
    assert {os.path.dirname(f) for f in spark.table("gold").inputFiles()} == {os.path.dirname(f) for f in store.read("gold").inputFiles()}


def test_refresh_from_a_landing_folder(spark, sf001, tmp_path):
    from bizreg.plans.refresh import run_pipeline
    from bizreg.sources import landing

    listing = spark.read.parquet(f"{sf001}/landing_files.parquet").collect()
    for r in listing:
        target = tmp_path / "landed" / r["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(r["content"]))
    files = landing.read_landing_files(spark, str(tmp_path / "landed"))
    assert files.count() == len(listing)
    result = run_pipeline(spark, files, str(tmp_path / "layers"), database=None)
    rows = {r["task"]: r["registros_processados"] for r in result.run_log.collect()}
    batch = layer_jobs.ingest_silver_raw(spark, sf001).count()
    assert rows["analisar_qualidade"] == batch
    assert [p.rsplit("/", 1)[-1] for p in sorted(r["path"] for r in result.unreadable.collect())] == ["Estabelecimentos_p00_parcial.zip", "vazio_p00.zip"]


def test_stage_observation_counts(spark, sf001):
    got = {r["task"]: (r["rows"], r["columns"]) for r in layer_jobs.stage_observation(spark, sf001).collect()}
    assert got["analisar_qualidade"] == (1400, 30) and got["transformar_dados"][1] == 34
    assert got["limpar_dados"][0] == got["transformar_dados"][0]


def test_jobs_write_under_the_checkpoint_folder(spark, sf001):
    layer_jobs.clean_silver(spark, sf001)
    root = spark.conf.get("spark.checkpoint.dir")
    assert os.path.isdir(os.path.join(root, "bizreg", "layers", "clean_silver", "silver_clean"))
