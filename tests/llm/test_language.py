"""Language identification: held-out accuracy and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from bizreg.llm.language import held_out, learn_languages, predict_language


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    test = held_out(3, 1)
    found = predict_language(docs, learn_languages(docs, ~test)).join(docs.where(test).select("doc_id", "lang"), "doc_id")
    right, rows = found.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("lang")).first()
    assert rows > 40 and right / rows > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "", "fr"), (5, "12 + 34!", None),
         (6, "the dog " * 50_000, None), (7, "le chien", None), (7, "le chien", None), (None, "the cat", None)],
        "doc_id long, text string, lang string")
    learned = learn_languages(docs, F.lit(True))
    got = {(r["doc_id"], r["lang_pred"]) for r in predict_language(docs, learned).collect()}
    assert got == {(1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (7, "fr"), (None, "en")}
    assert {r["lang_pred"] for r in predict_language(docs, {}).collect()} == {"und"}
    assert learn_languages(docs.limit(0), F.lit(True)) == {}
