"""Run metrics over invented pushes, checked against a plain-Python reading of the same rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest

from bizreg.layout import RUN_LOG_FIELDS, STAGES
from bizreg.operators import runlog
from bizreg.operators.runlog import RUN_LOG_COLUMNS

T0 = dt.datetime(2025, 1, 1, 8, 0, 0)
SCHEMA = "run_id bigint, task string, key string, value string, pushed_at timestamp_ntz"


def made_up_pushes(seed: int = 3):
    """Invented pushes of 12 runs: ties, repeats, NaN, padding, lost pushes, unknown tasks and keys."""
    rng = random.Random(seed)
    rows = []
    for run in range(1, 13):
        start = T0 + dt.timedelta(days=run)
        for i, task in enumerate(STAGES):
            if run % 5 == 0 and i >= 4:
                continue  # run stopped early
            s = start + dt.timedelta(seconds=30 * i)
            e = s + dt.timedelta(seconds=rng.choice([0, 1.5, 12.25, 40]))
            vals = {
                "start_time": s.isoformat(), "end_time": e.isoformat(), "duration": str((e - s).total_seconds()),
                "cpu_percent": rng.choice(["12.5", " 9.7", "NaN", "-3"]), "memory_mb": rng.choice(["1.25", None]),
                "registros": rng.choice(["100", " 3", None, "0", "x"]), "throughput": "1e-05",
                "num_partitions": rng.choice([None, "8"]), "num_cols": "30",
            }
            for key, value in vals.items():
                if rng.random() < 0.05:
                    continue  # lost push
                at = e + dt.timedelta(seconds=rng.choice([0, 1, 3600]))
                rows.append((run, task, key, value, at))
                if rng.random() < 0.2:
                    rows.append((run, task, key, value, at))  # repeated push
                if rng.random() < 0.1:
                    rows.append((run, task, key, "999", at))  # tie on pushed_at, greater text wins
                if rng.random() < 0.1:
                    rows.append((run, task, key, None, at))  # tie with NULL, NULL loses
    rows.append((1, "unknown_task", "duration", "5", T0))
    rows.append((2, "limpar_dados", "unknown_key", "5", T0))
    return rows


def read(key, text):
    if text is None:
        return None
    t = text.strip(" ")
    if key in ("start_time", "end_time"):
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?", t):
            return None
        return dt.datetime.fromisoformat(t)
    if key in ("registros", "num_partitions", "num_cols"):
        return int(t) if re.fullmatch(r"[+-]?\d+", t) else None
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def python_run_log(rows):
    latest = {}
    for run, task, key, value, at in rows:
        k = (run, task, key)
        rank = (at, value is not None, value or "")
        if k not in latest or rank > latest[k][0]:
            latest[k] = (rank, value)
    runs = sorted({r[0] for r in rows})
    out = []
    for run in runs:
        for task in STAGES:
            vals = [read(key, latest[(run, task, key)][1]) if (run, task, key) in latest else None
                    for _, key in RUN_LOG_FIELDS]
            out.append((run, task, *vals))
    return out


@pytest.fixture(scope="module")
def pushes(spark):
    rows = made_up_pushes()
    return rows, spark.createDataFrame(rows, SCHEMA)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def test_run_log_matches_python(pushes):
    rows, df = pushes
    got = sorted(tuple(r) for r in runlog.run_log(df).collect())
    want = sorted(python_run_log(rows))
    assert len(got) == len(want) == 12 * 6
    for g, w in zip(got, want):
        assert all(close(a, b) for a, b in zip(g, w)), (g, w)
    assert runlog.run_log(df).columns == list(RUN_LOG_COLUMNS)


def test_order_and_batches_do_not_matter(spark, pushes):
    rows, df = pushes
    shuffled = list(rows)
    random.Random(11).shuffle(shuffled)
    other = spark.createDataFrame(shuffled, SCHEMA).repartition(5)
    assert sorted(map(tuple, runlog.run_log(other).collect())) == sorted(map(tuple, runlog.run_log(df).collect()))


def test_durations_throughput_and_compact_log(pushes):
    rows, df = pushes
    log = {(r[0], r[1]): r for r in python_run_log(rows)}
    for r in runlog.stage_durations(df).collect():
        start, end = log[(r["run_id"], r["task"])][2:4]
        assert r["seconds"] == pytest.approx((end - start).total_seconds(), abs=1e-9)
    rates = runlog.stage_throughput(df).collect()
    assert [tuple(r)[2:] for r in rates if r["task"] == "unknown_task"] == [(None, None, None)]  # any task with a push has a row
    for r in (r for r in rates if r["task"] != "unknown_task"):
        n = log[(r["run_id"], r["task"])][7]
        assert r["rows"] == n
        secs = r["seconds"]
        expected = n / secs if n and secs is not None and secs > 0 else None
        assert r["throughput"] == (pytest.approx(expected) if expected is not None else None)
    for r in runlog.compact_run_log(df).collect():
        d = log[(r["run_id"], r["task"])][4]
        assert r["duracao_seg"] == (None if not d else pytest.approx(round(d, 2)))
        assert r["registros_processados"] == (log[(r["run_id"], r["task"])][7] or 0)


def test_completeness(pushes):
    rows, df = pushes
    got = {r["run_id"]: (r["tasks_reported"], r["last_task"]) for r in runlog.run_completeness(df).collect()}
    assert got[5] == (4, "transformar_dados") and got[10] == (4, "transformar_dados")
    assert got[3] == (6, "load_database")


def test_exact_lower_median(spark):
    rng = random.Random(5)
    values = [(t, float(rng.randrange(1000))) for t in ("a", "b") for _ in range(rng.randrange(1, 400))]
    values += [("c", 7.0)]
    df = spark.createDataFrame(values, "task string, d double")
    got = {r["task"]: r["quantile"] for r in runlog.exact_lower_quantile(df, "task", "d", 0.5).collect()}
    for t in ("a", "b", "c"):
        xs = sorted(v for k, v in values if k == t)
        assert got[t] == xs[math.ceil(len(xs) / 2) - 1]


def test_monthly_duration_quantiles_match_ranks(pushes):
    rows, df = pushes
    log = [r for r in python_run_log(rows) if r[4] is not None and r[2] is not None]
    got = runlog.stage_duration_by_month(df).collect()
    assert sum(r["runs"] for r in got) == len(log)
    for r in got:
        xs = sorted(x[4] for x in log if x[1] == r["task"] and x[2].date().replace(day=1) == r["month"])
        assert len(xs) == r["runs"]
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            k = math.ceil(q * len(xs))
            assert xs[max(k - 1, 0)] == v or abs(xs.index(v) + 1 - k) <= max(1, 0.01 * len(xs))


def test_validation_reasons(spark):
    rows = [(1, "limpar_dados", "duration", "NaN", T0), (1, "x", "duration", "1", T0),
            (1, "limpar_dados", "k", "1", T0), (1, "limpar_dados", "registros", " 3", T0),
            (1, "limpar_dados", "end_time", "2025-01-01 10:00:00", T0), (1, "limpar_dados", "memory_mb", None, T0)]
    got = sorted((r["key"], r["reason"]) for r in runlog.metric_value_validation(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("duration", "task"), ("duration", "value"), ("end_time", "value"), ("k", "key")]
