"""Counts greedy word pieces without building them.

The vocabulary becomes a trie with failure links. A state's link leads to the state
that is left when the longest pieces matched so far are taken off, and the state
holds how many pieces that takes. So each word is read once from left to right, and
its number of greedy longest-match pieces is the sum of the counts on the links it
follows. All new words of a batch are read side by side, one character at a time.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks pieces that continue a word.
INNER = "##"
#: Runs of letters and digits, and single other characters, are words.
WORD = re.compile(r"[^\W_]+|[^\w\s]|_")
REMEMBERED_WORDS = 500_000


class PieceCounter:
    """The automaton of a vocabulary in which pieces that continue a word start with ``##``."""

    def __init__(self, vocabulary: list[str]):
        children: list[dict[str, int]] = [{}, {}]  # state 0 starts a word, state 1 continues it
        is_piece = [False, False]
        for piece in vocabulary:
            state, rest = (1, piece[len(INNER):]) if piece.startswith(INNER) and piece != INNER else (0, piece)
            for c in rest:
                if c not in children[state]:
                    children[state][c] = len(children)
                    children.append({})
                    is_piece.append(False)
                state = children[state][c]
            is_piece[state] = state > 1
        link, popped = [-1] * len(children), [0] * len(children)
        queue = deque([0, 1])
        while queue:
            state = queue.popleft()
            for c, child in children[state].items():
                queue.append(child)
                if is_piece[child]:
                    link[child], popped[child] = 1, 1
                    continue
                back, count = link[state], popped[state]
                while back >= 0 and c not in children[back]:
                    count += popped[back]
                    back = link[back]
                if back >= 0:
                    link[child], popped[child] = children[back][c], count
        self._link, self._popped = np.array(link), np.array(popped)
        arcs = sorted((s << 21 | ord(c), t) for s, x in enumerate(children) for c, t in x.items())
        self._keys = np.array([k for k, _ in arcs] or [-1], dtype=np.int64)
        self._to = np.array([t for _, t in arcs] or [-1], dtype=np.int64)
        self._known: dict[str, int] = {}

    def _step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        keys = states << 21 | codes
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._to[at], -1)

    def word_pieces(self, words: list[str]) -> np.ndarray:
        """Pieces of each (not empty) word; 0 if pieces can't make it up."""
        order = np.argsort([-len(w) for w in words], kind="stable")
        lengths = np.array([len(words[i]) for i in order], dtype=np.int64)
        codes = np.frombuffer("".join(words[i] for i in order).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        state, count = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        for i in range(int(lengths[0]) if len(words) else 0):
            live = np.flatnonzero(state[:np.searchsorted(-lengths, -i, side="left")] >= 0)  # the longer words come first
            while len(live):
                onward = self._step(state[live], codes[starts[live] + i])
                state[live[onward >= 0]] = onward[onward >= 0]
                live = live[onward < 0]
                count[live] += self._popped[state[live]]
                state[live] = self._link[state[live]]
                live = live[state[live] >= 0]
        live = np.flatnonzero(state > 1)
        while len(live):  # what is left of each word falls back to the state where nothing is pending
            count[live] += self._popped[state[live]]
            state[live] = self._link[state[live]]
            live = live[state[live] > 1]
        out = np.zeros(len(words), dtype=np.int64)
        out[order] = np.where(state == 1, count, 0)
        return out

    def count(self, texts: list[str]) -> list[tuple[int, int, int]]:
        """(words, pieces, unknown words) of each text; an unknown word counts as one piece."""
        split = [WORD.findall(t) for t in texts]
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        known = self._known
        fresh = list({w for words in split for w in words if w not in known})
        known.update(zip(fresh, self.word_pieces(fresh).tolist()))
        out = []
        for words in split:
            sizes = [known[w] for w in words]
            unknown = sizes.count(0)
            out.append((len(words), sum(sizes) + unknown, unknown))
        return out


def count_pieces(docs: DataFrame, vocabulary: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, n_pieces, n_unknown) for every row of ``docs``, over its whole text.

    NULL and blank texts have no words. The vocabulary is a tokenizer's, so small
    enough to send to every task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                rows = counter.count([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3))],
                                                 ["doc_id", "n_words", "n_pieces", "n_unknown"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_words long, n_pieces long, n_unknown long")
