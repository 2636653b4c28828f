"""Small operators of the library, each on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bizreg.operators import profile, runlog
from bizreg.sources import landing


def test_list_landing_and_inferred_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("001,2.5,x\n002,3,y\n".encode("latin-1"))
    (tmp_path / "b.zip").write_bytes(b"PK\x05\x06" + b"\x00" * 18)
    (tmp_path / "notes.txt").write_bytes(b"not data")
    files = landing.read_landing_files(spark, str(tmp_path))
    zips = landing.list_landing(files, ".zip").collect()
    assert [r["path"].rsplit("/", 1)[-1] for r in zips] == ["b.zip"] and zips[0]["length"] == 22
    inferred = landing.read_inferred_csv(spark, str(tmp_path / "a.csv"))
    assert dict(inferred.dtypes) == {"_c0": "int", "_c1": "double", "_c2": "string"}
    assert sorted(r["_c0"] for r in inferred.collect()) == [1, 2]


def test_schema_numeric_and_missing_helpers(spark):
    df = spark.createDataFrame([("a", 1, 2.0, True), (None, None, 3.5, False)],
                               "s string, n bigint, d double, b boolean")
    schema = [tuple(r) for r in profile.schema_profile(df).collect()]
    assert schema == [("s", 1, "StringType()"), ("n", 2, "LongType()"), ("d", 3, "DoubleType()"),
                      ("b", 4, "BooleanType()")]
    assert profile.select_numeric(df).columns == ["n", "d"]
    assert profile.rows_missing(df, "s").count() == 1
    assert profile.row_count(df).first()["rows"] == 2
    table, columns = profile.profile(df)
    assert table.first()["total_registros"] == 2 and table.first()["total_colunas"] == 4
    by_name = {r["column_name"]: r for r in columns.collect()}
    assert by_name["d"]["mean"] == 2.75 and by_name["s"]["nulls"] == 1 and by_name["b"]["n"] is None
    size = profile.approx_size(df).first()
    assert size["chars"] > 0 and abs(size["mib"] - size["chars"] / 1048576) < 1e-12


def test_duration_throughput_and_resource_helpers(spark):
    t0 = dt.datetime(2025, 11, 28, 17, 24, 5, 915953)
    df = spark.createDataFrame(
        [(t0, dt.datetime(2025, 11, 28, 17, 24, 5, 934598), 0, 10.0, 12.5),
         (dt.datetime(2025, 11, 28, 17, 24, 7, 792397), dt.datetime(2025, 11, 28, 17, 24, 23, 629265), 5000, 3.0, 1.0)],
        "inicio timestamp_ntz, fim timestamp_ntz, registros_processados bigint, cpu_before double, cpu_after double")
    out = runlog.with_throughput(runlog.with_duration(df))
    out = runlog.with_resource_deltas(out, {"cpu_percent": ("cpu_before", "cpu_after")}).collect()
    assert abs(out[0]["duracao_seg"] - 0.018645) < 1e-9 and out[0]["throughput_reg_s"] is None
    assert abs(out[1]["duracao_seg"] - 15.836868) < 1e-9
    assert abs(out[1]["throughput_reg_s"] - 315.71899191178454) < 1e-6
    assert out[0]["cpu_percent"] == 2.5 and out[1]["cpu_percent"] == -2.0


def _single_file(folder, suffix):
    import os

    names = [n for n in os.listdir(folder) if n.endswith(suffix)]
    assert len(names) == 1, names
    return os.path.join(folder, names[0])


def test_report_files_have_their_headers_and_order(spark, sf001):
    import json
    import os

    from bizreg.plans import metric_jobs, registry_jobs

    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), "bizreg", "reports")
    states = registry_jobs.state_report(spark, sf001).collect()
    lines = open(_single_file(os.path.join(root, "state_report"), ".csv"), encoding="utf-8").read().splitlines()
    assert lines[0] == "UF,count" and len(lines) == len(states) + 1
    counts = [int(line.rsplit(",", 1)[1]) for line in lines[1:]]
    assert counts == sorted(counts, reverse=True)
    summary = registry_jobs.summary_report(spark, sf001).collect()
    lines = open(_single_file(os.path.join(root, "summary_report_csv"), ".csv"), encoding="utf-8").read().splitlines()
    assert lines[0] == "estatistica,valor" and [line.split(",", 1)[0] for line in lines[1:]] == [
        r["estatistica"] for r in summary]
    records = [json.loads(x) for x in open(_single_file(os.path.join(root, "summary_report_json"), ".json"))]
    assert [r["estatistica"] for r in records] == [r["estatistica"] for r in summary]
    metric_jobs.run_log(spark, sf001).collect()
    lines = open(_single_file(os.path.join(root, "run_log"), ".csv"), encoding="utf-8").read().splitlines()
    assert lines[0].startswith("run_id,task,inicio,fim,")
    assert any("T" in line.split(",")[2] and len(line.split(",")[2]) == 26 for line in lines[1:])


def test_jobs_leave_their_side_outputs(spark, sf001):
    import os

    from bizreg.plans import layer_jobs, metric_jobs, registry_jobs

    layers = os.path.join(spark.conf.get("spark.checkpoint.dir"), "bizreg", "layers")
    quarantined = registry_jobs.quarantine_dropped_rows(spark, sf001).count()
    assert spark.read.parquet(os.path.join(layers, "quarantine")).count() == quarantined > 0
    bad = metric_jobs.metric_value_validation(spark, sf001).count()
    assert spark.read.parquet(os.path.join(layers, "metric_quarantine")).count() == bad
    layer_jobs.extract_archives(spark, sf001).collect()
    unreadable = spark.read.parquet(os.path.join(layers, "extract_archives", "unreadable_archives")).collect()
    assert sorted(r["path"].rsplit("/", 1)[-1] for r in unreadable) == ["Estabelecimentos_p00_parcial.zip",
                                                                        "vazio_p00.zip"]
    layer_jobs.ingest_silver_raw(spark, sf001).collect()
    report = spark.read.parquet(os.path.join(layers, "ingest_silver_raw", "extract_report")).first()
    assert report["unreadable_archives"] == 2 and report["records"] == 60 and report["malformed_records"] >= 1


def test_landing_inventory_ignores_other_files(spark):
    rows = [("landing/zip/a.zip", dt.datetime(2025, 12, 1), 10, bytearray(b"x")),
            ("landing/csv/b.csv", dt.datetime(2025, 12, 2), 20, bytearray(b"y")),
            ("landing/zip/readme.txt", dt.datetime(2025, 12, 3), 30, bytearray(b"z")),
            ("landing/zip/c.ZIP", dt.datetime(2025, 12, 4), 40, bytearray(b"w"))]
    files = spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")
    got = {r["path"]: r["kind"] for r in landing.landing_inventory(files).collect()}
    assert got == {"landing/zip/a.zip": "zip", "landing/csv/b.csv": "csv"}
    assert landing.landing_inventory(files).where(F.col("kind") == "zip").first()["length"] == 10
