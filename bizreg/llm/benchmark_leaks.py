"""Finds training documents that contain items of a benchmark.

The items form a BM25 inverted index, each item's term weights scaled so that the
item itself scores 1. Of an item longer than ``PART`` words, overlapping parts of
that length stand in the index too, each with weights of its own, so that a passage
can hold one whole. Every passage of every document (``PASSAGE`` words, a new
one every ``STEP`` words) is a query. The index keeps, per term, the highest
weight in each block of ``ITEM_BLOCK`` items; frequent terms count with the most
an item of the block can get from all of them. A block whose summed maxima stay
below the threshold is skipped, as in block-max WAND; the others' items are
scored in full. All items that score ``THRESHOLD`` or more are then verified on
the words around the passage, as far as the item is long: enough three-word runs of the question (all but
the last sentence) and of the answer (the last sentence) must occur there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.llm.links import stored
from bizreg.llm.words import NOT_ALPHANUMERIC, WordHasher, distinct, mix

PASSAGE = 96
STEP = 32
#: However a text is cut into passages, one of them holds any so many words in a row.
PART = PASSAGE - STEP
THRESHOLD = 0.5
OVERLAP = 0.6
ITEM_BLOCK = 4
#: A term that more than this share of the items have is frequent.
FREQUENT = 0.03
#: Items in one index; a larger benchmark is searched with one index after another.
INDEX_ITEMS = 20_000
_K1, _B = 1.2, 0.75


def _runs(words: np.ndarray) -> np.ndarray:
    """Hashes of three-word runs; of all words together where there are fewer."""
    n = min(3, len(words))
    if not n:
        return words
    last = len(words) - n + 1
    return distinct(mix(sum(words[i:i + last] * np.uint64(2 * i + 3) for i in range(n)) + np.uint64(n)))


class ItemIndex:
    """Inverted index of benchmark items with block maxima.

    If these are a part of the items, ``counts`` has (terms, items that hold each, number of all items, their
    mean length) over all of them, as term rarity and length count among all.
    """

    def __init__(self, items: list[tuple[int, str]], counts: tuple[np.ndarray, np.ndarray, int, float] | None = None):
        items = [(i, t) for i, t in items if t and t.strip()]
        hasher = WordHasher(NOT_ALPHANUMERIC)

        def split(texts: list[str]) -> list[np.ndarray]:
            return [h[a:b] for _, h, at in hasher.slices(pa.array(texts, pa.string())) for a, b in zip(at[:-1], at[1:])]

        # The last sentence is the answer; what has one sentence is all question.
        cuts = [re.fullmatch(r"(.*[.!?:])\s+(\S.*)", t.strip(), re.DOTALL) for _, t in items]
        words = split([t for _, t in items])
        full = [i for i, w in enumerate(words) if len(w)]
        questions = split([m[1] if m else t for m, (_, t) in zip(cuts, items)])
        answers = split([m[2] if m else "" for m in cuts])
        self.ids = np.array([items[i][0] for i in full], dtype=np.int64)
        self.parts = [(_runs(questions[i]), _runs(answers[i])) for i in full]
        words = [words[i] for i in full]
        self.terms = distinct(np.concatenate([*words, np.zeros(0, np.uint64)]))
        n = len(words)
        have = np.bincount(np.concatenate([np.searchsorted(self.terms, distinct(w)) for w in words]), minlength=len(self.terms)) if n else np.zeros(0)
        mean = np.mean([len(w) for w in words]) if n else 1
        if counts:
            have, n, mean = counts[1][np.searchsorted(counts[0], self.terms)], *counts[2:]
        rarity = np.log(1 + (n - have + 0.5) / (have + 0.5))
        self.lengths = [len(w) for w in words]
        # What is searched for: each item, and the parts of long ones; owner has the item of each.
        entries = [(i, w[a:a + size]) for i, w in enumerate(words) for a, size in
                   [(0, len(w)), *((min(a, len(w) - PART), PART) for a in range(0, len(w) - PART + STEP, STEP) if len(w) > PART)]]
        self.owner = [i for i, _ in entries]
        self.weights = []
        for _, w in entries:
            terms, tf = np.unique(np.searchsorted(self.terms, w), return_counts=True)
            x = rarity[terms] * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * len(w) / mean))
            self.weights.append((terms, (x / x.sum()).astype(np.float32)))
        # Block maxima: of rare terms by (term, block), of frequent ones their sum in the block's richest item.
        self.frequent = have > max(2, FREQUENT * n)
        for terms, x in self.weights:  # no item may reach the threshold by frequent terms alone: its rarer ones get lists
            order = terms[np.argsort(-have[terms], kind="stable")]
            reach = np.cumsum(np.where(self.frequent[order], x[np.searchsorted(terms, order)], 0))
            self.frequent[order[reach >= 0.9 * THRESHOLD]] = False
        self.blocks = -(-len(entries) // ITEM_BLOCK)
        self.common = np.zeros(self.blocks, dtype=np.float32)
        best: dict[tuple[int, int], float] = {}
        for i, (terms, x) in enumerate(self.weights):
            block, often = i // ITEM_BLOCK, self.frequent[terms]
            self.common[block] = max(self.common[block], x[often].sum())
            for t, v in zip(terms[~often].tolist(), x[~often].tolist()):
                best[t, block] = max(best.get((t, block), 0), v)
        keys = sorted(best)
        self.list_block = np.array([b for _, b in keys], dtype=np.int64)
        self.list_max = np.array([best[k] for k in keys], dtype=np.float32)
        self.list_start = np.searchsorted(np.array([t for t, _ in keys], dtype=np.int64), np.arange(len(self.terms) + 1))
        # Most words are in no item: a small table of their low bits rules them out.
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.terms & np.uint64((1 << 20) - 1)] = True

    def _lookup(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of words that items have, and their terms."""
        at = np.flatnonzero(self.maybe[words & np.uint64((1 << 20) - 1)])
        terms = np.minimum(np.searchsorted(self.terms, words[at]), len(self.terms) - 1)
        hit = self.terms[terms] == words[at]
        return at[hit], terms[hit]

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """(row, item id) for the texts whose words are ``words[bounds[row]:bounds[row + 1]]``."""
        if not len(self.ids) or not len(words):
            return
        at, terms = self._lookup(words)
        rare = ~self.frequent[terms]
        at, terms = at[rare], terms[rare]
        row = np.searchsorted(bounds, at, side="right") - 1
        # Passages are numbered through all texts: those of a text start at first[row].
        first = np.concatenate(([0], np.cumsum(np.diff(bounds) // STEP + 1)))
        last = first[row] + (at - bounds[row]) // STEP
        back = np.arange(PASSAGE // STEP)
        passage = (last[:, None] - back).ravel()
        fits = passage >= np.repeat(first[row], len(back))
        pairs = passage[fits] * len(self.terms) + np.repeat(terms, len(back))[fits]
        pairs = distinct(pairs)  # a term counts once in a passage
        passage, terms = np.divmod(pairs, len(self.terms))
        sizes = self.list_start[terms + 1] - self.list_start[terms]
        lists = np.repeat(self.list_start[terms] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
        keys = np.repeat(passage, sizes) * self.blocks + self.list_block[lists]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else keys
        if not len(starts):
            return
        bound = np.add.reduceat(self.list_max[lists][order], starts) + self.common[keys[starts] % self.blocks]
        found: set[tuple[int, int]] = set()
        for key in keys[starts][bound >= THRESHOLD - 1e-4].tolist():
            p, block = divmod(key, self.blocks)
            r = int(np.searchsorted(first, p, side="right")) - 1
            begin = int(bounds[r]) + (p - int(first[r])) * STEP
            end = min(begin + PASSAGE, int(bounds[r + 1]))
            here = np.zeros(len(self.terms), dtype=bool)
            here[self._lookup(words[begin:end])[1]] = True
            for entry in range(block * ITEM_BLOCK, min((block + 1) * ITEM_BLOCK, len(self.owner))):
                i, (terms_i, x) = self.owner[entry], self.weights[entry]
                if (r, i) not in found and x[here[terms_i]].sum() >= THRESHOLD - 1e-4:
                    reach = max(PASSAGE, self.lengths[i])
                    around = words[max(int(bounds[r]), begin - reach):min(int(bounds[r + 1]), end + reach)]
                    runs = [distinct(mix(sum(around[k:len(around) - n + 1 + k] * np.uint64(2 * k + 3) for k in range(n)) + np.uint64(n)))
                            for n in (1, 2, 3) if len(around) >= n]
                    held = np.concatenate(runs)
                    if all(not len(part) or np.isin(part, held).mean() >= OVERLAP for part in self.parts[i]):
                        found.add((r, i))
                        yield r, int(self.ids[i])


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(NOT_ALPHANUMERIC)
    for batch in batches:
        words = [h[a:b] for _, h, at in hasher.slices(batch.column(1)) for a, b in zip(at[:-1], at[1:])]
        terms = pa.array([distinct(w).view(np.int64) for w in words], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(w) for w in words], pa.int64()), terms], ["part", "length", "terms"])


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, items) for every row of ``docs``: the sorted ids of benchmark items that its text contains.

    Texts that are NULL or blank contain nothing, and so do all texts where
    ``items`` (item_id, text) is empty; items without words are never found. The driver
    and a task hold at most ``INDEX_ITEMS`` items. A larger benchmark is searched part by
    part, with the same result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.lower(text_column).alias("text"))
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.lower("text").alias("text")).distinct()
    parts = max(1, -(-items.count() // INDEX_ITEMS))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("long"))
    if parts > 1:
        docs = stored(docs.withColumn("row", F.monotonically_increasing_id()))  # rows may share an id
        terms = stored(items.select("part", "text").mapInArrow(_item_terms, "part long, length long, terms array<long>").where("length > 0"))
        each = terms.select("part", F.explode("terms").alias("term"))
        held = stored(each.groupBy("term").agg(F.count(F.lit(1)).alias("n")))
        totals = tuple(terms.agg(F.count(F.lit(1)), F.avg("length")).first())

    def searched(part: int) -> DataFrame:
        own, counts = [tuple(r) for r in items.where(F.col("part") == part).orderBy("item_id", "text").select("item_id", "text").collect()], None
        if parts > 1:
            found = each.where(F.col("part") == part).select("term").distinct().join(held, "term").toArrow()
            names = found["term"].to_numpy().view(np.uint64)
            order = np.argsort(names)
            counts = (names[order], found["n"].to_numpy()[order], *totals)
        # Built once here; cloudpickle takes the class along.
        shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(ItemIndex(own, counts)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, hasher = cloudpickle.loads(shared.value), WordHasher(NOT_ALPHANUMERIC)
            for batch in batches:
                found: list[set[int]] = [set() for _ in range(batch.num_rows)]
                for start, words, bounds in hasher.slices(batch.column(1)):
                    for row, item in index.search(words, bounds):
                        found[start + row].add(item)
                yield pa.RecordBatch.from_arrays(
                    [*(c for c, n in zip(batch.columns, batch.schema.names) if n != "text"), pa.array([sorted(f) for f in found], pa.list_(pa.int64()))],
                    [*(n for n in batch.schema.names if n != "text"), "items"])

        return docs.mapInArrow(search, "doc_id long, row long, items array<long>" if parts > 1 else "doc_id long, items array<long>")

    found = searched(0)
    if parts == 1:
        return found
    for part in range(1, parts):
        found = found.unionByName(searched(part))
    return found.groupBy("row", "doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("row")
