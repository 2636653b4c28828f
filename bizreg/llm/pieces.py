"""SentencePiece byte-pair encoding and decoding, vectorised over many words.

The vocabulary comes from a model file; the merging is done here. Texts fall into
words that no piece crosses, and each distinct word is encoded once: all words'
symbols lie in one flat array, and every round finds each word's best-ranked
pair of neighbours and merges all its places at once, from the left. Words
without a pair left drop out. What is still no piece becomes UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Distinct words remembered between texts; beyond that the memory starts anew.
REMEMBERED_WORDS = 200_000
_SLICE_CHARS = 1 << 20
_NONE = np.int64(1 << 40)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start, as many as its size says."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class PieceCoder:
    """Encodes and decodes texts with the pieces of a byte-pair SentencePiece model (given as its bytes)."""

    def __init__(self, model: bytes):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = vocabulary.get_piece_size()
        pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        special = [vocabulary.is_control(i) or vocabulary.is_unknown(i) for i in range(size)]
        is_byte = [vocabulary.is_byte(i) for i in range(size)]
        plain = {p: i for i, p in enumerate(pieces) if not special[i] and not is_byte[i]}
        self._bytes = np.array([i for i, b in enumerate(is_byte) if b], dtype=np.int64)
        self._unknown = vocabulary.unk_id()
        # Symbols are piece ids, or the size of the vocabulary plus the code point of a character that is no piece.
        self._letters = np.arange(0x110000, dtype=np.int64) + size
        for p, i in plain.items():
            if len(p) == 1:
                self._letters[ord(p)] = i
        scores = np.array([-vocabulary.get_score(i) for i in range(size)])
        self._rank = np.unique(scores, return_inverse=True)[1].astype(np.int64)
        pairs = {}
        for p, i in plain.items():
            for k in range(1, len(p)):
                parts = [plain.get(x, size + ord(x) if len(x) == 1 else None) for x in (p[:k], p[k:])]
                if None not in parts:
                    pairs[parts[0] << 21 | parts[1]] = i
        self._keys = np.array(sorted(pairs), dtype=np.int64)
        self._merged = np.array([pairs[k] for k in self._keys.tolist()], dtype=np.int64)
        # A piece may be merged in all its places at once if no better or equal merge can follow from it.
        self._at_once = np.ones(size, dtype=bool)
        for part in (self._keys >> 21, self._keys & (1 << 21) - 1):
            own = part < size
            early = self._rank[self._merged[own]] <= self._rank[part[own]]
            self._at_once[part[own][early]] = False
        inner = "".join(p for p in plain if len(p) > 1)
        crossed = any(SPACE in p.lstrip(SPACE) for p in plain)
        self._words = re.compile(r"(?s).+" if crossed or "\n" in inner else r"\n| *[^ \n]+| +")
        texts = [bytes([self._bytes.searchsorted(i)]) if is_byte[i] else b"" if special[i] else p.replace(SPACE, " ").encode()
                 for i, p in enumerate(pieces)]
        self._text = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self._text_size = np.array([len(t) for t in texts], dtype=np.int64)
        self._text_start = np.cumsum(self._text_size) - self._text_size
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece that each pair of symbols merges to, or -1."""
        keys = left << 21 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._merged[at], -1)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, sizes): the ids of all words one after another, and how many each has."""
        codes = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), dtype=np.uint32)
        symbols = self._letters[codes]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        piece = np.full(len(symbols), -1, dtype=np.int64)  # of a symbol and its right neighbour
        near = np.flatnonzero(word[:-1] == word[1:])
        piece[near] = self._pairs(symbols[near], symbols[near + 1])
        while len(symbols):
            rank = np.where(piece >= 0, self._rank[piece], _NONE)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(word)))
            active = np.repeat(best < _NONE, sizes)
            if not active.all():
                done.append((word[~active], symbols[~active]))
                symbols, word, piece, rank = symbols[active], word[active], piece[active], rank[active]
                sizes, best = sizes[best < _NONE], best[best < _NONE]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            first = np.concatenate(([True], word[at][1:] != word[at][:-1]))
            # Of touching places (as in "aaa"), every other one from the left is merged.
            apart = np.concatenate(([True], np.diff(at) > 1)) | first
            run = np.maximum.accumulate(np.where(apart, np.arange(len(at)), 0))
            at = at[np.where(self._at_once[piece[at]], (np.arange(len(at)) - run) % 2 == 0, first)]
            symbols[at] = piece[at]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, piece = symbols[keep], word[keep], piece[keep]
            changed = place[at]
            changed = np.concatenate((changed, changed[changed > 0] - 1))
            piece[changed] = -1
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            piece[changed] = self._pairs(symbols[changed], symbols[changed + 1])
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        odd = np.flatnonzero(symbols >= self.size)
        if len(odd):
            codes = [chr(c).encode() for c in (symbols[odd] - self.size).tolist()]
            fallback = [self._bytes[list(c)].tolist() if len(self._bytes) == 256 else [self._unknown] for c in codes]
            sizes = np.ones(len(symbols), dtype=np.int64)
            sizes[odd] = [len(f) for f in fallback]
            symbols, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
            symbols[symbols >= self.size] = [x for f in fallback for x in f]
        return symbols.astype(np.int32), np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, sizes) of whole texts."""
        split = [self._words.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        fresh = list({w for words in split for w in words if w not in self._known})
        if fresh:
            self._known.update(zip(fresh, range(len(self._known), len(self._known) + len(fresh))))
            ids, sizes = self.merge(fresh)
            self._ids = [np.concatenate((*self._ids, ids))]
            self._ends = [np.concatenate((*self._ends, self._ends[-1][-1] + np.cumsum(sizes)))]
        known, ends = self._known, self._ends[0]
        words = np.fromiter((known[w] for words in split for w in words), np.int64)
        sizes = ends[words + 1] - ends[words]
        totals = np.concatenate(([0], np.cumsum(sizes)))
        return self._ids[0][_ranges(ends[words], sizes)], np.diff(totals[np.cumsum([0, *map(len, split)])])

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Texts of ids that ``encode`` made; the space it puts before a text goes again."""
        starts, lengths = self._text_start[ids], self._text_size[ids]
        firsts = (np.cumsum(sizes) - sizes)[sizes > 0]
        spaced = firsts[self._text[starts[firsts]] == 0x20]
        starts[spaced] += 1
        lengths[spaced] -= 1
        data = self._text[_ranges(starts, lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(sizes)))]
        return pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def encode_texts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs``: its whole text's piece ids, and the text they decode to.

    NULL counts as empty; an empty text has no ids and decodes to an empty text.
    ``model_file`` is read once on the driver.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model.value)
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                texts, chars, end = [], 0, start
                while end < batch.num_rows and (end == start or chars < _SLICE_CHARS):
                    texts.append(batch.column(1)[end].as_py() or "")
                    chars += len(texts[-1])
                    end += 1
                ids, sizes = coder.encode(texts)
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), coder.decode(ids, sizes)],
                    ["doc_id", "ids", "decoded"])
                start = end

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
