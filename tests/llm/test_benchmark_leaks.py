"""Benchmark leaks: items planted into documents are found, documents without them stay clean."""

from __future__ import annotations

import random
import re

from bizreg.llm import benchmark_leaks
from bizreg.llm.benchmark_leaks import find_leaks


def words(text: str | None) -> str:
    return f" {' '.join(re.findall('[^\\W_]+', (text or '').lower()))} "


def test_finds_every_whole_item(spark, sf001, monkeypatch):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = {r["item_id"]: words(r["text"]) for r in items.collect()}
    some = docs.limit(40).collect()
    planted = [(10_000 + i, f"{d['text']}\n{t.replace(' ', ' ,')} {d['text']}") for i, (d, t) in enumerate(zip(some, texts.values()))]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(planted, "doc_id long, text string"))
    expected = {r["doc_id"]: sorted(i for i, t in texts.items() if t in words(r["text"])) for r in rows.collect()}
    assert {r["doc_id"]: r["items"] for r in find_leaks(rows, items).collect()} == expected
    monkeypatch.setattr(benchmark_leaks, "INDEX_ITEMS", 70)
    assert {r["doc_id"]: r["items"] for r in find_leaks(rows, items).collect()} == expected


def test_a_benchmark_in_parts_gives_the_same_result(spark, sf001, monkeypatch):
    """Copies with ever more words changed lie on both sides of the threshold; all rows share two ids."""
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    rng = random.Random(2)
    docs = []
    for i, r in enumerate(items.orderBy("item_id").collect()):
        changed = [w if rng.random() > (i % 12) / 16 else f"z{rng.randrange(99)}" for w in r["text"].split(" ")]
        docs.append((i % 2, " ".join(changed)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    whole = sorted((r["doc_id"], r["items"]) for r in find_leaks(docs, items).collect())
    monkeypatch.setattr(benchmark_leaks, "INDEX_ITEMS", 40)
    assert sorted((r["doc_id"], r["items"]) for r in find_leaks(docs, items).collect()) == whole
    assert 0.2 < sum(bool(found) for _, found in whole) / len(whole) < 0.9


def test_finds_long_items(spark):
    def text(name: str, n: int) -> str:
        return " ".join(f"{name}{i}" for i in range(n))

    sizes = [65, 96, 97, 250, 400, 1000]
    items = [(n, f"{text(f'q{n}x', n - 20)}? {text(f'a{n}x', 20)}.") for n in sizes]
    docs = [(n, f"{text('before', 7 * k)} {t} {text('after', 300)}") for k, (n, t) in enumerate(items)]
    docs += [(-n, f"{text('before', 50)} {text(f'q{n}x', n // 3)} {text('after', 300)}") for n in sizes]  # a third of the question only
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: r["items"] for r in got} == {n: [n] for n in sizes} | {-n: [] for n in sizes}


def test_odd_rows(spark):
    item = "What is the capital of France? It is Paris on the river Seine."
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (None, "x y z"), (4, "?!"), (5, "Blue whales eat small krill daily")],
                                  "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "so: " + item), (3, "so: " + item), (4, "the cat sat " * 30_000 + item), (5, "What is the capital of Spain? Madrid."),
         (None, "krill"), (6, "BLUE whales eat\nsmall krill daily")], "doc_id long, text string")
    got = sorted(((r["doc_id"] or 0), r["items"]) for r in find_leaks(docs, items).collect())
    assert got == [(0, []), (1, []), (2, []), (3, [1]), (3, [1]), (4, [1]), (5, []), (6, [5])]
    assert all(r["items"] == [] for r in find_leaks(docs, items.limit(0)).collect())
    assert find_leaks(docs.limit(0), items).count() == 0
