"""A key holding a third of all rows: aggregates collapse it map-side, joins split it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bizreg.layout import ESTABLISHMENT_COLUMNS
from bizreg.operators import lookups, reports, runlog
from bizreg.operators.current import current_state


def skewed_establishments(spark, n: int = 30_000):
    """Made-up rows: company 00000001 holds a third of them, state SP half."""
    ids = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("00000001"))
        .otherwise(F.lpad((F.col("id") % 5000 + 2).cast("string"), 8, "0")).alias("CNPJ_BASICO"),
        F.lpad((F.col("id") % 9999 + 1).cast("string"), 4, "0").alias("CNPJ_ORDEM"),
        F.when(F.col("id") % 2 == 0, F.lit("SP")).otherwise(F.lit("RJ")).alias("UF"),
    )
    fixed = {"MUNICIPIO": "0001", "CNPJ_DV": "00"}
    others = [F.lit(fixed[c]).alias(c) if c in fixed else F.lit(None).cast("string").alias(c)
              for c in ESTABLISHMENT_COLUMNS if c not in ("CNPJ_BASICO", "CNPJ_ORDEM", "UF")]
    return ids.select("CNPJ_BASICO", "CNPJ_ORDEM", "UF", *others).select(*ESTABLISHMENT_COLUMNS)


def test_join_with_a_hot_company_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        est = skewed_establishments(spark)
        companies = spark.range(5002).select(
            F.lpad(F.col("id").cast("string"), 8, "0").alias("CNPJ_BASICO"),
            F.lit("RAZAO").alias("RAZAO_SOCIAL"), F.lit("2062").alias("NATUREZA_JURIDICA"),
            F.lit("01").alias("PORTE_EMPRESA"), F.lit("10,00").alias("CAPITAL_SOCIAL"))
        out = lookups.establishments_with_company(est, companies)
        rows = out.collect()
        assert len(rows) == 30_000 and all(r["RAZAO_SOCIAL"] == "RAZAO" for r in rows)
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "skew=true" in plan
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_lookups_are_broadcast_only_within_their_bound(spark):
    small = spark.range(10).select(F.col("id").cast("string").alias("code"))
    hinted = lookups.bounded_broadcast(small, max_rows=10)
    assert "ResolvedHint" in hinted._jdf.queryExecution().analyzed().toString()
    left_alone = lookups.bounded_broadcast(small, max_rows=9)
    assert "ResolvedHint" not in left_alone._jdf.queryExecution().analyzed().toString()


def test_hot_keys_collapse_before_the_shuffle(spark):
    est = skewed_establishments(spark)
    out = reports.count_by(est, "CNPJ_BASICO")
    assert out.where(F.col("CNPJ_BASICO") == "00000001").first()["count"] == 10_000
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    current = current_state(est)
    expected = len({i % 9999 + 1 for i in range(0, 30_000, 3)})
    assert current.where(F.col("CNPJ_BASICO") == "00000001").count() == expected


def test_repeated_pushes_of_one_run_collapse(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "limpar_dados", "registros", str(i % 7), t) for i in range(5000)] + [(2, "limpar_dados", "registros", "5", t)]
    df = spark.createDataFrame(rows, "run_id bigint, task string, key string, value string, pushed_at timestamp_ntz")
    got = {(r["run_id"], r["task"]): r["registros_processados"] for r in runlog.run_log(df).collect()}
    assert got[(1, "limpar_dados")] == 6 and got[(2, "limpar_dados")] == 5 and len(got) == 12


def test_branches_per_company_reads_each_row_once(spark):
    """Distinct counts of several columns don't multiply the rows."""
    from bizreg.operators.reports import branches_per_company

    rows = [("1", "0001", "1", "SP"), ("1", "0002", "2", "SP"), ("1", "0002", "2", "RJ"), ("1", "0003", None, "SP"), ("1", None, "2", "SP"),
            ("2", None, "2", "EX")]
    found = branches_per_company(spark.createDataFrame(
        rows, "CNPJ_BASICO string, CNPJ_ORDEM string, IDENTIFICADOR_MATRIZ_FILIAL string, UF string"))
    assert sorted(map(tuple, found.collect())) == [("1", 3, 1, 2), ("2", 0, 0, 1)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
