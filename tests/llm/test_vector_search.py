"""Top-k search against comparing everything with everything."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from bizreg.llm import vector_search
from bizreg.llm.vector_search import top_inner_products


def expected(rows, k):
    whole = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, q in whole:
        if i % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i and len(v) == len(q))
            out |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:k])}
    return out


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 90)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 10)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.2 + i % 7) for _ in range(24)]) for i in range(400)]
    rows += [(i, rows[i % 400][1]) for i in range(400, 440)]  # ties
    rows += [(450, None), (460, [None] * 24), (461, [math.nan] * 24), (462, [math.inf] + [0.0] * 23), (470, [1.0, 2.0]), (471, [3.0, 4.0]), (480, []), (490, [0.0] * 24)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = {tuple(r) for r in top_inner_products(df, F.col("vec_id") % 10 == 0, 7).collect()}
    assert got == expected(rows, 7)
    assert top_inner_products(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_real_vectors(spark, sf001):
    df = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    assert {tuple(r) for r in top_inner_products(df, F.col("vec_id") % 10 == 0, 10).collect()} == expected(rows, 10)
