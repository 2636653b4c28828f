"""The corpus pipeline as a whole, on small tables with every reason to drop a document."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_rows_without_an_own_id(spark, tmp_path):
    """A missing or repeated doc_id neither loses a clean row nor saves a copy."""
    leak, a, b, c = (" ".join(f"{k}{i}" for i in range(40)) for k in ("leak", "a", "b", "c"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, a), (None, "12 34"), (7, b), (7, "56 !!"), (7, leak), (8, c), (8, c), (None, leak)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.in_known_language, corpus_pipeline.one_of_each_group, corpus_pipeline.without_benchmark_items):
        docs = stage(spark, docs, str(tmp_path))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == [(0, a), (7, b), (8, c)]


def test_without_labels_or_rows(spark, sf001, tmp_path):
    """No document is lost for want of a language to learn from, and empty tables pass through."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.in_known_language(spark, unlabelled, sf001).count() == docs.count()
    half = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    named = corpus_pipeline.in_known_language(spark, half, sf001)
    assert named.where("lang is null").count() == 0 and named.count() > 0.9 * docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf001).count() == 0


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no tokenizer files")
def test_each_stage_drops_what_it_should(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/documents.parquet").limit(60)
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    leak = items.first()["text"]
    own = " ".join(f"w{i}" for i in range(60))
    rows = [(9001, "12 34 !!", None, "s", 8), (9002, None, None, "s", 0), (9003, own, "en", "s", 1), (9004, own + " more", "en", "s", 1),
            (9005, f"{own[::-1]} {leak}", "en", "s", 1), (9006, "x one\nx two\nx three\nonly here", "en", "s", 1), (9007, "x one\nx two\nx three\nrest", "en", "s", 1)]
    source.unionByName(spark.createDataFrame(rows, source.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r["decoded"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {d for d in got if d > 9000} == {9003, 9006, 9007}
    assert got[9007] == "rest"
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
