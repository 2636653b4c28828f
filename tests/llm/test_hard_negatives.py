"""Hard negatives against a brute-force search over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizreg.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def brute_force(rows):
    usable = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, _ in rows
              if i is not None and y is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, y in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in usable if j != i and len(w) == len(v))
        for ps, p, _ in [s for s in scored if s[2] == y][:5]:
            inside = [(s, j) for s, j, z in scored if z != y and 80 * -ps <= 100 * -s <= 100 * -ps][:5]
            out += [(i, p, r, j, -ps, -s) for r, (s, j) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(32_768, 16_384), (70, 9)])
def test_equals_brute_force(spark, monkeypatch, blocks):
    """Made-up vectors in loose groups, with many copies of one, ties, and rows that take no part."""
    monkeypatch.setattr(H, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(H, "BLOCK_ANCHORS", blocks[1])
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1, (6, 8))
    rows = [(i, (centres[rng.integers(6)] + rng.normal(0, 0.3, 8)).tolist(), int(rng.integers(4)), "x") for i in range(400)]
    rows += [(i, centres[0].tolist(), int(rng.integers(4)), "x") for i in range(400, 600)]
    rows += [(600, None, 1, "x"), (610, [1.0] * 7 + [None], 1, "x"), (620, [float("nan")] * 8, 1, "x"), (630, [float("inf")] * 8, 1, "x"),
             (640, [1.0] * 8, None, "x"), (None, [1.0] * 8, 1, "x"), (650, [], 1, "x"), (660, [1.0, 2.0], 1, "x"), (661, [1.0, 2.0], 1, "x"),
             (662, [1.0, 1.9], 2, "x"), (670, [0.0] * 8, 1, "x"), (680, [3.0], 1, "x"), (681, [3.0], 1, "x"), (682, [2.9], 3, "x")]
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    expected = brute_force(rows)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 500


def test_empty_table(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
