"""Text scores: the word model against plain Python, the trigram model against a recursive one and on held-out texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from bizreg.llm.jobs import document_scores
from bizreg.llm import text_scores
from bizreg.llm.text_scores import DISCOUNT, score_texts


def words(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "<end>"]


def check_base(rows: list[tuple[int, str | None]], learned: set[int], got) -> None:
    count = Counter(w for i, t in rows if i in learned for w in words(t))
    total, kinds = sum(count.values()), len(count)
    for r, (_, text) in zip(sorted(got, key=lambda r: r["doc_id"]), sorted(rows)):
        own = words(text)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in count for w in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in own), rel_tol=1e-9, abs_tol=1e-9)


def test_documents(spark, sf001, monkeypatch):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    learned = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 7 != 2}
    for share in (1 << 20, 1 << 8):  # with and without words left to the join
        monkeypatch.setattr("bizreg.llm.text_scores.WORD_SHARE", share)
        got = document_scores(spark, sf001).collect()
        check_base(rows, learned, got)
        assert {r["doc_id"] for r in got if r["held_out"]} == {i for i, _ in rows} - learned
        test = [r for r in got if r["held_out"]]
        assert sum(r["score"] for r in test) > sum(r["base_score"] for r in test)


def test_odd_rows(spark):
    rows = [(1, "the cat  The\tdog"), (2, None), (3, ""), (4, " \n"), (5, "é" * 70_000), (6, "zebra the")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double")
    got = score_texts(docs, F.col("doc_id") != 6).collect()
    check_base(rows, {1, 2, 3, 4, 5}, got)
    assert all(r["score"] < 0 for r in got)
    nothing = {r["doc_id"]: r for r in score_texts(docs, F.lit(None).cast("boolean")).collect()}
    assert {(r["base_score"], r["score"], r["n_known"]) for r in nothing.values()} == {(0, 0, 0)}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_scores_are_chances(spark):
    """Every continuation of a text by one word, among the known ones, the end and an unknown one, adds up to certainty."""
    texts = ["a b c a b", "a b a c", "b a b c c", "a b", "c a b c"] * 4
    heads = ["", "a", "a b", "b c", "zz a", "a b c a"]
    ends = [f"{h} {w}".strip() for h in heads for w in ("a", "b", "c", "unknown")]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(100 + i, t, False) for i, t in enumerate(heads + ends)]
    got = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, l boolean"), F.col("l")).collect()}
    model = plain_model([[*t.split(), "<end>"] for t in texts])
    for i, text in enumerate(heads + ends):
        assert math.isclose(got[100 + i], model(text.split()), rel_tol=1e-9)


def test_rare_words_are_contexts_too(spark):
    """What follows a word counts even if the word is one in thousands."""
    texts = [f"w{i} x{i} y{i} z{i}" for i in range(20) for _ in range(2)] + ["f " * 9000]
    heads = ["w7 x7 y7 z7", "x9 y9 w3", "w7 x8 y8"]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(10_000 + i, t, False) for i, t in enumerate(heads)]
    got = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, l boolean"), F.col("l")).collect()}
    model = plain_model([[*t.split(), "<end>"] for t in texts])
    for i, text in enumerate(heads):
        assert math.isclose(got[10_000 + i], model(text.split()), rel_tol=1e-9)


def test_blocks_and_buckets_share_one_model(spark, monkeypatch):
    """Texts score alike in one block or in several, with runs in one bucket or in many; NULL and repeated ids are rows like others."""
    texts = [f"the w{i % 7} the x{i % 5} y{i % 3} the" for i in range(60)] + [None, "", "the the the"]
    rows = [(None if i == 5 else i // 2, t, i % 4 != 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, l boolean")

    def scores(part) -> list[tuple]:
        return sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_tokens"], r["n_known"], round(r["base_score"], 9), round(r["score"], 9))
                      for r in score_texts(part, F.col("l")).collect())

    whole = scores(docs.coalesce(1))
    assert len(whole) == len(rows)
    model = plain_model([words(t) for _, t, learned in rows if learned])
    assert math.isclose(sum(r[5] for r in whole), sum(model(words(t)[:-1]) for t in texts), rel_tol=1e-6)
    monkeypatch.setattr("bizreg.llm.text_scores.BLOCK_TOKENS", 20)
    assert scores(docs.repartition(6)) == whole


def test_frequent_pairs_dont_fill_a_bucket(spark, monkeypatch):
    """Two words that often stand together, before ever other ones, are counted in many buckets of even size."""
    monkeypatch.setattr(text_scores, "BLOCK_TOKENS", 1 << 11)
    texts = spark.range(16_000).select("id", F.concat(F.lit("on top w"), "id").alias("text"), F.lit(True).alias("l")).repartition(8)
    blocks = texts.mapInArrow(text_scores._pack, text_scores._BLOCK).localCheckpoint()
    tokens = 4 * 16_000
    buckets = tokens // text_scores.BLOCK_TOKENS
    frequent = text_scores._frequent(blocks, tokens, buckets)
    rows = blocks.select("block", "learned", "lengths", "words", "tokens").mapInArrow(
        text_scores._list_runs(frequent, buckets, None), text_scores._RUNS)
    sizes = [r[1] for r in rows.groupBy("bucket").agg(F.sum(F.size("triples"))).collect()]
    assert sum(sizes) >= 3 * 16_000 and max(sizes) < 2 * text_scores.BLOCK_TOKENS


def plain_model(texts: list[list[str]]):
    """The same model, looked up recursively."""
    one = Counter(w for t in texts for w in t)
    led = [["<end>", *t] for t in texts]
    more = Counter(tuple(t[i - k:i + 1]) for t in led for i in range(1, len(t)) for k in (1, 2) if k <= i)
    total = sum(one.values())

    def chance(context: tuple[str, ...], word: str) -> float:
        if not context:
            return (one[word] - DISCOUNT) / total if word in one else DISCOUNT * len(one) / total
        after = {g[-1]: n for g, n in more.items() if g[:-1] == context}
        if not after:
            return chance(context[1:], word)
        size = sum(after.values())
        left = 1 - sum(n - DISCOUNT for n in after.values()) / size
        return max(after.get(word, 0) - DISCOUNT, 0) / size + left * chance(context[1:], word)

    for context in ((), ("a",), ("a", "b"), ("zz",)):
        assert math.isclose(sum(chance(context, w) for w in [*one, "unknown"]), 1)

    def score(words: list[str]) -> float:
        line = ["<end>", *words, "<end>"]
        return sum(math.log10(chance(tuple(line[max(i - 2, 0):i]), line[i])) for i in range(1, len(line)))

    return score
