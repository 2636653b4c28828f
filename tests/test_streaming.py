"""Streaming jobs: results equal the batch jobs, across micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from bizreg.operators import runlog
from bizreg.streaming import landing_stream, overdue_stream, refresh_stream, run_log_stream
from test_runlog import SCHEMA, made_up_pushes


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_run_log_stream_survives_restart_and_late_pushes(spark, tmp_path):
    rows = made_up_pushes(seed=9)
    inbox, table, ckpt = str(tmp_path / "inbox"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    # Later pushes first: the second phase brings earlier, late-arriving ones.
    ordered = sorted(rows, key=lambda r: r[4], reverse=True)
    halves = (ordered[: len(ordered) // 2], ordered[len(ordered) // 2:])
    for half in halves:
        for i in range(3):
            part = half[i::3]
            spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        stream = run_log_stream.read_push_stream(spark, inbox, max_files_per_trigger=1)
        run_log_stream.start_run_log_stream(stream, table, ckpt).awaitTermination()
    got = run_log_stream.read_run_log(spark, table)
    assert rows_of(got) == rows_of(runlog.run_log(spark.createDataFrame(rows, SCHEMA)))
    # A batch about one run writes that run's rows only.
    spark.createDataFrame([(rows[0][0], "load_database", "num_cols", "77", dt.datetime(2030, 1, 1))], SCHEMA).write.mode("append").parquet(inbox)
    stream = run_log_stream.read_push_stream(spark, inbox)
    run_log_stream.start_run_log_stream(stream, table, ckpt).awaitTermination()
    last = max(os.listdir(table), key=lambda name: int(name.partition("=")[2] or -1))
    assert spark.read.parquet(f"{table}/{last}").count() == len(runlog.STAGES)
    after = run_log_stream.read_run_log(spark, table)
    assert after.count() == got.count() and after.where("num_cols = 77").count() == 1


def made_up_zip(lines: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("MEMBER.DADOS", lines.encode("latin-1"))
    return buf.getvalue()


def test_landing_stream_ingests_each_file_once(spark, tmp_path):
    landed = tmp_path / "landed" / "landing"
    out, ckpt = str(tmp_path / "layers"), str(tmp_path / "ckpt")
    row = ",".join(["00000001", "0001", "00"] + [""] * 27)
    # Made-up landed files; broken.zip is deliberately truncated.
    files = {
        "zip/a.zip": made_up_zip(row + "\n" + row.replace("00000001", "00000002") + "\n"),
        "csv/b.csv": ('"00000003","0001","00"' + ",x" * 27 + "\n").encode("latin-1"),
        "zip/broken.zip": b"PK\x03\x04 truncated",
        "zip/c.zip": made_up_zip(row.replace("00000001", "00000004") + "\n"),
    }
    base = dt.datetime(2025, 12, 1).timestamp()
    for phase, names in enumerate((["zip/a.zip", "csv/b.csv"], ["zip/broken.zip", "zip/c.zip"])):
        for i, name in enumerate(names):
            target = landed / name
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(files[name])
            os.utime(target, (base + 10 * phase + i, base + 10 * phase + i))
        stream = landing_stream.read_landing_stream(spark, str(landed / "*"), max_files_per_trigger=1)
        landing_stream.start_landing_ingest(stream, out, ckpt).awaitTermination()
    silver = landing_stream.read_silver_raw(spark, out)
    assert sorted(r["CNPJ_BASICO"] for r in silver.collect()) == ["00000001", "00000002", "00000003", "00000004"]
    assert silver.columns[:3] == ["CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV"] and len(silver.columns) == 30
    unreadable = spark.read.parquet(f"{out}/unreadable_archives").collect()
    assert [r["path"].rsplit("/", 1)[-1] for r in unreadable] == ["broken.zip"]


def test_landing_ingest_takes_old_files_and_starts_with_an_ignored_one(spark, tmp_path):
    inbox, root, ckpt = tmp_path / "inbox", str(tmp_path / "out"), str(tmp_path / "ckpt")
    inbox.mkdir()

    def land(name: str, content: bytes, days_ago: int) -> None:
        (inbox / name).write_bytes(content)
        at = dt.datetime.now().timestamp() - days_ago * 86_400
        os.utime(inbox / name, (at, at))
        files = landing_stream.read_landing_stream(spark, str(inbox))
        landing_stream.start_landing_ingest(files, root, ckpt).awaitTermination()

    land("notes.txt", b"nothing to read", 1)
    assert landing_stream.read_silver_raw(spark, root).count() == 0
    land("new.zip", made_up_zip(",".join(["1"] * 30) + "\n"), 0)
    land("late.zip", made_up_zip(",".join(["2"] * 30) + "\n"), 30)
    assert sorted(r["UF"] for r in landing_stream.read_silver_raw(spark, root).collect()) == ["1", "2"]


def test_refresh_stream_records_every_batch_once(spark, tmp_path):
    inbox, root, ckpt = tmp_path / "inbox", str(tmp_path / "layers"), str(tmp_path / "ckpt")
    inbox.mkdir()

    def refresh() -> None:
        files = landing_stream.read_landing_stream(spark, str(inbox), max_files_per_trigger=1)
        refresh_stream.start_refresh_stream(files, root, ckpt, "2025-11-28").awaitTermination()

    row = ",".join(["1"] * 30) + "\n"
    (inbox / "a.zip").write_bytes(made_up_zip(row * 3))
    (inbox / "b.csv").write_text(row + "," * 29 + "\n")
    refresh()
    (inbox / "c.zip").write_bytes(b"PK made-up and cut short")
    refresh()
    refresh()
    metrics = refresh_stream.batch_metrics(spark, root)
    assert metrics.count() == 9
    got = {r["task"]: (r["registros_processados"], r["num_cols"], r["batches"], r["num_partitions"])
           for r in refresh_stream.refresh_summary(metrics).collect()}
    assert got == {"analisar_qualidade": (5, 30, 3, 1), "limpar_dados": (4, 30, 3, 1), "transformar_dados": (4, 34, 3, 1)}
    assert [refresh_stream.read_refreshed(spark, root, x).count() for x in refresh_stream.LAYERS] == [5, 4, 4]
    assert spark.read.parquet(f"{root}/unreadable_archives").count() == 1


def test_batches_of_the_refresh_stream_follow_bytes_rather_than_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    row = ",".join(["1"] * 30) + "\n"
    for i in range(12):
        (inbox / f"{i}.csv").write_text(row)
    for limit, batches in ((1 << 20, 1), (6 * len(row), 2)):
        root = str(tmp_path / f"layers_{limit}")
        files = landing_stream.read_landing_stream(spark, str(inbox), max_bytes_per_trigger=limit)
        refresh_stream.start_refresh_stream(files, root, f"{root}_ckpt", "2025-11-28").awaitTermination()
        summary = refresh_stream.refresh_summary(refresh_stream.batch_metrics(spark, root)).collect()
        assert {(r["registros_processados"], r["batches"]) for r in summary} == {(12, batches)}


def test_overdue_stages_do_not_depend_on_the_order_of_pushes(spark, tmp_path):
    """Made-up pushes in seconds after midnight, in several orders and splits."""
    start, pushes = dt.datetime(2026, 1, 1), []
    stages = {"in time": [(0, "start_time"), (600, "end_time")], "late": [(5, "start_time"), (606, "end_time"), (900, "end_time")],
              "lost": [(10, "start_time"), (20, "start_time"), (30, "registros")], "running": [(2500, "start_time")],
              "no start": [(50, "end_time")], "due now": [(2400, "start_time"), (3000, "registros")]}
    for task, events in stages.items():
        pushes += [(1, task, key, None, start + dt.timedelta(seconds=s)) for s, key in events]
    at = {s: start + dt.timedelta(seconds=s) for s in (5, 605, 606, 10, 610, 2400, 3000)}
    expected = [("due now", at[2400], at[3000], None), ("late", at[5], at[605], at[606]), ("lost", at[10], at[610], None)]
    orders = [sorted(pushes, key=lambda r: r[4]), sorted(pushes, key=lambda r: r[4], reverse=True)]
    for i, order in enumerate(orders):
        inbox, root, ckpt = (str(tmp_path / f"{name}{i}") for name in ("inbox", "reports", "ckpt"))
        for half in (order[:6], order[6:]):
            for j in range(0, 6, 2):
                spark.createDataFrame(half[j:j + 2] or half[:1], SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
            stream = run_log_stream.read_push_stream(spark, inbox, max_files_per_trigger=1)
            overdue_stream.start_overdue_stream(stream, root, ckpt).awaitTermination()
        alerts = overdue_stream.read_alerts(spark, root)
        assert sorted(tuple(r)[1:] for r in overdue_stream.overdue_stages(alerts).collect()) == expected
        if i == 0:  # in order, each is reported once and each withdrawal comes once
            assert alerts.groupBy("task").count().where("count > 2").count() == 0
