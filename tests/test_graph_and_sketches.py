"""Connected components and sketches against brute force, on graphs and columns built here."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from bizreg.operators.graph import _links_of_keys, component_sizes, connected_components, linked_components
from bizreg.operators.similarity import near_duplicate_names
from bizreg.operators.sketches import approx_distinct, heavy_hitters


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, k in pairs:
        a, b = find(("m", m)), find(("k", k))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for node in list(parent):
        if node[0] == "m":
            groups.setdefault(find(node), []).append(node[1])
    return {m: min(ms) for ms in groups.values() for m in ms}


def test_components_match_union_find(spark):
    rng = random.Random(1)
    pairs = [(f"m{rng.randrange(300):04d}", f"k{rng.randrange(250)}") for _ in range(400)]
    # A chain 60 links long, and one key shared by a large share of members.
    pairs += [(f"c{i:03d}", f"chain{i}") for i in range(60)] + [(f"c{i + 1:03d}", f"chain{i}") for i in range(60)]
    pairs += [(f"h{i:03d}", "hot") for i in range(200)]
    pairs += [("solo", "alone")]
    df = spark.createDataFrame(pairs, "member string, key string")
    expected = union_find(pairs)
    got = {r["member"]: r["component"] for r in connected_components(df).collect()}
    assert got == expected
    # The same with the hot key split off and joined by broadcast.
    split = {r["member"]: r["component"] for r in connected_components(df, hot_share=0.1, hot_min=1).collect()}
    assert split == expected
    sizes = {r["member"]: r["component_size"] for r in component_sizes(connected_components(df)).collect()}
    assert sizes["c000"] == 61 and sizes["h000"] == 200 and sizes["solo"] == 1


def test_size_estimates_dont_multiply_over_rounds(spark):
    """Estimates that grow with every round of a long chain fill the memory of the driver, which plans with them."""
    chain = [(f"c{i + j:03d}", f"k{i}") for i in range(40) for j in (0, 1)]
    labels = connected_components(spark.createDataFrame(chain, "member string, key string"))
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 100


def test_keys_of_one_member_give_no_links(spark):
    """After the first step only links between members are left to shuffle, and each key has one fewer than members."""
    pairs = [(f"m{i}", f"own{i}") for i in range(50)] + [(f"m{i}", "shared") for i in range(5)]
    links = _links_of_keys(spark.createDataFrame(pairs, "m string, k string"), 1e-4, 10_000)
    assert sorted(map(tuple, links.collect())) == [(f"m{i}", "m0") for i in range(1, 5)]


def test_linked_components_leave_out_members_that_share_nothing(spark):
    pairs = [(f"m{i}", f"own{i}") for i in range(9)] + [("m1", "a"), ("m2", "a"), ("m2", "b"), ("m5", "b"), ("m7", "c"), ("m8", "c")]
    labels = linked_components(spark.createDataFrame(pairs, "member string, key string"))
    assert sorted(map(tuple, labels.collect())) == [("m1", "m1"), ("m2", "m1"), ("m5", "m1"), ("m7", "m7"), ("m8", "m7")]


def test_contact_clusters_on_odd_tables_match_union_find(spark, odd):
    import re

    import duckdb

    from bizreg.plans import registry_jobs

    rows = duckdb.sql(
        f"""SELECT concat_ws('', CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV) AS id, lower(trim(CORREIO_ELETRONICO)) AS email,
                   DDD_1, TELEFONE_1
            FROM read_parquet('{odd}/establishments.parquet')
            WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL"""
    ).fetchall()
    pairs = []
    for ident, email, ddd, tel in rows:
        if len(ident) != 14:
            continue
        if email is not None and re.fullmatch(r"[^@\s]+@[^@\s]+", email):
            pairs.append((ident, "e:" + email))
        if ddd and tel and ddd.isascii() and tel.isascii() and ddd.isdigit() and tel.isdigit():
            pairs.append((ident, "p:" + ddd + tel))
    labels = union_find(pairs)
    sizes = {}
    for m, c in labels.items():
        sizes[c] = sizes.get(c, 0) + 1
    expected = {m: (c, sizes[c]) for m, c in labels.items() if sizes[c] >= 2}
    got = {r["CNPJ_COMPLETO"]: (r["cluster_id"], r["cluster_size"])
           for r in registry_jobs.contact_clusters(spark, odd).collect()}
    assert got == expected


def test_heavy_hitters_bounds_on_skewed_column(spark):
    rng = random.Random(2)
    values = ["hot"] * 3000 + ["warm"] * 400 + ["edge"] * 150 + [f"v{rng.randrange(4000)}" for _ in range(6000)]
    values += [None] * 50
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "code string").repartition(7)
    got = {r["code"]: r["approx_count"] for r in heavy_hitters(df, "code").collect()}
    exact = Counter(v for v in values if v is not None)
    n = sum(exact.values())
    for code, f in exact.items():
        if f > 0.02 * n:
            assert code in got
        if f < 0.01 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.005 * n


def test_near_duplicate_names_group_near_copies_only(spark):
    # Invented trade names: two families of near copies and unrelated names.
    names = ["PADARIA SAO JOAO", "Padaria  São João", "PADARIA SAO JOAQ", "MERCADINHO BOA VISTA",
             "MERCADINHO BOA VISTAS", "FARMACIA CENTRAL", "OFICINA DO ZE", "LOJA X", None]
    df = spark.createDataFrame([(n,) for n in names], "NOME_FANTASIA string")
    got = {r["trade_name"]: r["group_id"] for r in near_duplicate_names(df).collect()}
    assert got["PADARIA SAO JOAO"] == got["PADARIA SAO JOAQ"]
    assert got["MERCADINHO BOA VISTA"] == got["MERCADINHO BOA VISTAS"]
    assert got["PADARIA SAO JOAO"] != got["MERCADINHO BOA VISTA"]
    assert "FARMACIA CENTRAL" not in got and "OFICINA DO ZE" not in got and "LOJA X" not in got


def test_approximate_jobs_on_odd_tables(spark, odd):
    import math

    import duckdb

    from bizreg.plans import registry_jobs

    clean = (f"FROM read_parquet('{odd}/establishments.parquet') "
             "WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL")
    exact = dict(duckdb.sql(f"SELECT CNAE_FISCAL_PRINCIPAL, count(*) {clean} AND CNAE_FISCAL_PRINCIPAL IS NOT NULL "
                            "GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r[0]: r[1] for r in registry_jobs.approx_top_activities(spark, odd).collect()}
    assert all(c in got for c, f in exact.items() if f > 0.02 * n)
    assert all(exact[c] >= 0.01 * n and abs(v - exact[c]) <= 0.005 * n for c, v in got.items())
    distinct = duckdb.sql(f"SELECT count(DISTINCT CNPJ_BASICO) {clean}").fetchall()[0][0]
    est = registry_jobs.approx_distinct_companies(spark, odd).first()[0]
    assert abs(est - distinct) / distinct < 0.02
    ages = sorted(a for (a,) in duckdb.sql(
        f"SELECT CAST(floor(date_diff('day', CAST(try_strptime(DATA_INICIO_ATIVIDADE, '%Y%m%d') AS DATE), "
        f"DATE '2025-11-28') / 365.0) AS BIGINT) AS a {clean} AND regexp_full_match(DATA_INICIO_ATIVIDADE, '[0-9]{{8}}')"
    ).fetchall() if a is not None)
    q = registry_jobs.approx_age_quartiles(spark, odd).first()
    for p, v in zip((0.25, 0.5, 0.75), q):
        k = math.ceil(p * len(ages))
        first, last = ages.index(v) + 1, len(ages) - ages[::-1].index(v)
        assert first - 0.01 * len(ages) <= k <= last + 0.01 * len(ages)


def test_cohort_time_to_closure_matches_exact_ranks(spark, odd):
    import math

    import duckdb

    from bizreg.plans import registry_jobs

    rows = duckdb.sql(
        f"""WITH c AS (SELECT * FROM read_parquet('{odd}/establishments.parquet')
                      WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL
                        AND SITUACAO_CADASTRAL = '08'
                        AND regexp_full_match(DATA_INICIO_ATIVIDADE, '[0-9]{{8}}')
                        AND regexp_full_match(DATA_SITUACAO_CADASTRAL, '[0-9]{{8}}')),
               d AS (SELECT CAST(try_strptime(DATA_INICIO_ATIVIDADE, '%Y%m%d') AS DATE) AS o,
                            CAST(try_strptime(DATA_SITUACAO_CADASTRAL, '%Y%m%d') AS DATE) AS e FROM c)
            SELECT year(o), date_diff('day', o, e) / 365.0 FROM d WHERE o IS NOT NULL AND e IS NOT NULL"""
    ).fetchall()
    by_year = {}
    for y, v in rows:
        by_year.setdefault(y, []).append(v)
    got = registry_jobs.cohort_time_to_closure(spark, odd).collect()
    assert {r["year"]: r["closed"] for r in got} == {y: len(v) for y, v in by_year.items()}
    for r in got:
        xs = sorted(by_year[r["year"]])
        k = math.ceil(0.5 * len(xs))
        pos = [i + 1 for i, x in enumerate(xs) if abs(x - r["median_years"]) < 1e-9]
        assert pos and min(abs(p - k) for p in pos) <= max(1, 0.01 * len(xs))


def test_approx_distinct_within_two_percent(spark):
    df = spark.range(0, 50_000).select((F.col("id") % 20_000).cast("string").alias("v"))
    est = approx_distinct(df, "v").first()[0]
    assert abs(est - 20_000) / 20_000 < 0.02
