"""Piece encoding and decoding against the sentencepiece library itself."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from bizreg.llm.pieces import PieceCoder, encode_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")
ODD = ["", " ", "  ", "     x", "a", " a", "a ", "a  b   c    d", "\n\n a\n", "\t x", "aaaaaaaaaaaaa", "ééé ñ", "日本語 テキスト", "😀 x▁y", "<s> </s> <unk> <0x41>",
       "\x00\x01", "é", " " * 70, "x" * 3000, "hello world, the cat's hat"]


def check(texts: list[str]) -> None:
    coder, library = PieceCoder(open(MODEL, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    ids, sizes = coder.encode(texts)
    decoded = coder.decode(ids, sizes).to_pylist()
    start = 0
    for text, size, back in zip(texts, sizes.tolist(), decoded):
        own, start = ids[start:start + size].tolist(), start + size
        assert own == library.encode(text), repr(text[:80])
        assert back == library.decode(own), repr(text[:80])


def test_odd_texts():
    check(ODD)


def test_random_texts():
    rng = random.Random(1)
    check(["".join(rng.choices("ab the  \n.é in-ing1", k=rng.randrange(60))) for _ in range(3000)])


def test_documents(spark, sf001):
    check([r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()])


def test_table_with_nulls(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "the cat", 5), (2, "the cat", 5), (None, "", 5)], "doc_id long, text string, ids int")
    got = {(r["doc_id"], len(r["ids"]), r["decoded"]) for r in encode_texts(docs, MODEL).collect()}
    assert got == {(1, 0, ""), (2, 2, "the cat"), (None, 0, "")}
    assert encode_texts(docs.limit(0), MODEL).count() == 0
