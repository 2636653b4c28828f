"""Word-piece counts against a greedy matcher that builds the pieces."""

from __future__ import annotations

import random

from tokenizers import Tokenizer, models

from bizreg.llm.piece_counts import WORD, PieceCounter, count_pieces

VOCABULARY = ["a", "ab", "abc", "##b", "##c", "##cd", "##bcde", "##d", "abcdx", "é", "##", "x", "##a", "##ab", ","]


def library_counts(vocabulary: list[str], words: list[str]) -> list[int]:
    pieces = {p: i for i, p in enumerate(dict.fromkeys(["[UNK]", *vocabulary]))}
    model = Tokenizer(models.WordPiece(pieces, unk_token="[UNK]", max_input_chars_per_word=10**9))
    return [0 if (t := model.encode(w).tokens) == ["[UNK]"] else len(t) for w in words]


def test_words_match_the_library():
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abcdexé", k=rng.randrange(1, 12))) for _ in range(4000)}) + ["ab" * 5000]
    assert PieceCounter(VOCABULARY).word_pieces(words).tolist() == library_counts(VOCABULARY, words)


def test_documents(spark, sf001):
    texts = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    words = sorted({w for t in texts for w in WORD.findall(t)})
    rng = random.Random(4)
    vocabulary = sorted({w[:rng.randrange(1, 6)] for w in words} | {"##" + w[a:a + rng.randrange(1, 5)] for w in words for a in (1, 2, 3) if len(w) > a})
    assert PieceCounter(vocabulary).word_pieces(words).tolist() == library_counts(vocabulary, words)


def test_table(spark):
    docs = spark.createDataFrame([(1, "abcd, abcd qq", 1), (2, None, 1), (3, "", 1), (3, "", 1), (None, "a" * 100_000, 1)], "doc_id long, text string, n_words int")
    got = sorted(tuple(r)[1:] for r in count_pieces(docs, VOCABULARY).collect())
    assert got == [(0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 100_000, 0), (4, 6, 1)]
    assert {r["n_pieces"] for r in count_pieces(docs, []).collect()} == {0, 1, 4}
