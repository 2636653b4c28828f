"""Text quality: held-out accuracy on the small tables, and whole texts of any length."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizreg.llm.quality import learn_quality, score_quality


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    folder = f"{data_root}/sf0.1"
    return spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select(
        "doc_id", "text", "quality", F.lit("kept").alias("score"))


@pytest.fixture(scope="module")
def network(labelled):
    return learn_quality(labelled.select("doc_id", "text"), labelled.where("doc_id % 4 != 2"))


def test_unseen_texts_are_told_apart(labelled, network):
    rows = score_quality(labelled.where("doc_id % 4 = 2"), network).select("quality", "score").collect()
    good = np.array([r["quality"] for r in rows]) == 1
    passed = np.array([r["score"] for r in rows]) >= 0.7
    assert passed[good].mean() > 0.98 and passed[~good].mean() < 0.08


def test_whole_texts_count_and_odd_rows_have_a_score(spark, labelled, network):
    clean = labelled.where("quality = 1 and length(text) > 3000").first()["text"]
    junk = " ".join(["ARE!!", "THE!!", "OF!!", "IT!!"] * 20)  # made up
    texts = [clean, (clean + "\n") * 400 + junk, (clean + "\n") * 400, None, "", "x", junk, junk]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, raw string")
    rows = {r["doc_id"]: r for r in score_quality(df, network).collect()}
    score = {i: r["score"] for i, r in rows.items()}
    assert score[0] == pytest.approx(score[2], abs=0.05) and score[0] > 0.7 and score[1] < score[2] - 0.01 and score[6] == score[7] < 0.7
    assert score[3] == score[4] and all(0 <= s <= 1 for s in score.values()) and rows[1]["text"] == texts[1]
    assert score_quality(df.limit(0), network).count() == 0


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 1)], "doc_id int, text string, quality int")
    assert learn_quality(df, df) is None
    assert [r["score"] for r in score_quality(df, None).collect()] == [0.5, 0.5]
