"""Scores texts with a weighted backoff automaton over runs of up to three words.

A text is its words in lower case and an end. All words that training doesn't have
count as one further word, so the model spreads its chances over the training
words and that one. After one or two words, each word seen there in training has a
discounted share, and the rest falls to the shorter context.

All runs of the training texts count, however rare, so the model is as large as the
corpus, and no task holds it:

1. Texts are packed into blocks of about ``BLOCK_TOKENS`` tokens.
2. Every block lists its distinct runs, cut into buckets by their first word. A bucket
   adds up what all blocks have of it and answers each block with the counts of its own runs.
   The runs of a frequent word or pair of words are spread over as many buckets as they would
   fill, so a bucket stays as small as a block however large the corpus is.
3. From these counts a block builds its part of the automaton. States are the last two words,
   the last one, or none; an arc reads a word that training has after them, and a failure
   arc leads to the shorter state. Each text is walked once from left to right.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.llm.links import shuffles_freed, stored
from bizreg.llm.words import WordHasher, mix

#: Tokens in a block of texts (a longer text is a block of its own) and, on average, in a bucket of runs.
BLOCK_TOKENS = 1 << 20
#: Words and pairs of words that are at least one in so many of all tokens, or would fill a good part of a
#: bucket, have their runs spread over several buckets.
WORD_SHARE = 1 << 10
#: A bucket's share of the tokens is spread over so many buckets.
SPREAD = 4
#: Buckets are counted in so many rounds; Spark frees the disk space of a round's shuffle before the next.
ROUNDS = 4
DISCOUNT = 0.75
#: The hash that stands for a text's end, and for what is before its first word.
END = 0
_PAIR, _TRIPLE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BLOCK = "block long, ids array<long>, learned array<boolean>, lengths array<int>, words array<long>, seen array<long>, tokens array<int>"
_RUNS = "bucket long, block long, words array<long>, pairs_of array<int>, pairs array<long>, triples_of array<int>, triples array<int>, seen array<int>"
_COUNTS = "block long, bucket long, words array<long>, counts binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its texts' ids, and their tokens as places in the block's distinct words, frequent ones first.

    Each text's tokens are an END and its words; ``seen`` counts a word's tokens in learned texts.
    """
    hasher, held, size, number = WordHasher(), [], 0, TaskContext.get().partitionId() << 32

    def block() -> pa.RecordBatch:
        ids, learned, lengths, tokens = (np.concatenate(c) for c in zip(*held))
        words, places, uses = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-uses, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        seen = np.bincount(places, weights=np.repeat(learned, lengths), minlength=len(words)).astype(np.int64)
        ids = pa.array(ids, pa.int64(), from_pandas=True)
        columns = [ids, learned.astype(bool), lengths.astype(np.int32), words[order].view(np.int64), seen[order], rank[places]]
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns)],
            ["block", "ids", "learned", "lengths", "words", "seen", "tokens"])

    for batch in batches:
        ids, learned = (np.array(batch.column(i).to_pylist(), object) for i in (0, 2))
        for first, words, bounds in hasher.slices(batch.column(1)):
            rows = slice(first, first + len(bounds) - 1)
            held.append((ids[rows], learned[rows].astype(np.int64), np.diff(bounds) + 1, np.insert(words, bounds[:-1], END)))
            size += len(held[-1][3])
            if size >= BLOCK_TOKENS:
                yield block()
                held, size, number = [], 0, number + 1
    if held:
        yield block()


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of two tokens each, none of them that of a single token: without the 1, two ENDs would be an END."""
    return mix(first * _PAIR + second + np.uint64(1))


class Frequent(NamedTuple):
    """Frequent words and pairs of words, by hash in ascending order."""

    context: np.ndarray
    #: Over how many buckets the runs of each are spread.
    width: np.ndarray
    #: Of a pair, where its first word is among these; -1 for a word.
    first: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which of ``hashes`` are frequent, their places)."""
        hashes = hashes.view(np.int64)
        at = np.searchsorted(self.context, hashes)
        found = np.flatnonzero(np.append(self.context, 0)[at] == hashes) if len(self.context) else at[:0]
        found = found[at[found] < len(self.context)]
        return found, at[found]

    def widths(self, hashes: np.ndarray) -> np.ndarray:
        """Over how many buckets the runs of each are spread, 0 where it isn't frequent."""
        out = np.zeros(len(hashes), np.uint64)
        found, at = self.find(hashes)
        out[found] = self.width[at]
        return out


def _frequent_in_block(share: int):
    """The words and pairs of words that are at least one in ``share`` of a block's tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words, tokens = (c[i].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                uses = np.bincount(tokens, minlength=len(words))
                hot = np.flatnonzero(uses * share >= len(tokens))
                place = np.flatnonzero(np.isin(tokens, hot))
                first, second = (words.view(np.uint64)[tokens[(place + k) % len(tokens)]] for k in (0, 1))
                pairs, at, n = np.unique(_pair_hashes(first, second).view(np.int64), return_index=True, return_counts=True)
                often = n * share >= len(tokens)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate((words[hot], pairs[often]))),
                    pa.array(np.concatenate((words[hot], first.view(np.int64)[at[often]]))),
                    pa.array(np.repeat([False, True], [len(hot), often.sum()])),
                    pa.array(np.concatenate((uses[hot], n[often])).astype(np.int64))], ["context", "word", "pair", "n"])
    return count


def _frequent(blocks: DataFrame, tokens: int, buckets: int) -> Frequent:
    """What is frequent in all blocks together.

    Blocks name only what is frequent in them, so what is left out has less than two in ``share`` of
    all tokens. A pair's first word has at least the pair's count in every block, so it is frequent too.
    """
    share = max(WORD_SHARE, SPREAD * buckets)
    named = blocks.select("words", "tokens").mapInArrow(_frequent_in_block(share), "context long, word long, pair boolean, n long")
    found = named.groupBy("context", "word", "pair").agg(F.sum("n").alias("n")).where(F.col("n") * share >= tokens)
    rows = sorted(tuple(r) for r in found.collect())  # at most two in a share: some for each bucket
    context = np.array([r[0] for r in rows], np.int64)
    width = [min(buckets, math.ceil(SPREAD * buckets * r[3] / tokens)) for r in rows]
    first = np.where([r[2] for r in rows], np.searchsorted(context, np.array([r[1] for r in rows], np.int64)), -1)
    return Frequent(context, np.array(width, np.uint64), first.astype(np.int64))


class Runs(NamedTuple):
    """The runs of three tokens that start at each token of a block, sorted by bucket, first word, first two words and all three."""

    order: np.ndarray
    bucket: np.ndarray
    pair: np.ndarray
    triple: np.ndarray
    #: Where in that order a new first word, new first two words and a new run begin.
    word_at: np.ndarray
    pair_at: np.ndarray
    triple_at: np.ndarray

    def places(self, starts: np.ndarray) -> np.ndarray:
        """Per token of the block, which of the groups that begin at ``starts`` it is in."""
        out = np.empty(len(self.order), np.int64)
        out[self.order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(out))))
        return out


def sorted_runs(words: np.ndarray, tokens: np.ndarray, frequent: Frequent, buckets: int, part: int | None = None) -> Runs:
    """Runs of a block, or those of one round's buckets. A run that meets its text's end after the first word has no third."""
    words = words.view(np.uint64)
    first = words[tokens]
    second = np.append(first[1:], np.uint64(END))  # a text's last word is followed by the END that leads the next one
    pair = _pair_hashes(first, second)
    triple = (mix(pair * _TRIPLE + np.append(second[1:], np.uint64(END))) >> np.uint64(32)).astype(np.uint32)
    triple[second == END] = 0
    width = frequent.widths(words)[tokens]
    hot = np.flatnonzero(width)
    bucket = first % np.uint64(buckets)
    bucket[hot] += pair[hot] % width[hot] + triple[hot] % np.maximum(frequent.widths(pair[hot]), np.uint64(1))
    bucket %= np.uint64(buckets)
    order = np.arange(len(tokens)) if part is None else np.flatnonzero(bucket % np.uint64(ROUNDS) == part)
    order = order[np.lexsort([c[order] for c in (triple, pair, tokens, bucket)])]
    bucket, place, pair, triple = bucket[order], tokens[order], pair[order], triple[order]

    def changes(*columns: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0)))[:len(order)])

    return Runs(order, bucket, pair, triple, changes(bucket, place), changes(bucket, place, pair), changes(bucket, place, pair, triple))


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def _flat(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """(values, ends) of a list column."""
    column = table[name].combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values, np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))))


def _sums(groups: np.ndarray, n: int, values: np.ndarray) -> np.ndarray:
    return np.bincount(groups, weights=values, minlength=n).astype(np.int64)


def _packed(columns: list[np.ndarray]) -> bytes:
    return zlib.compress(np.concatenate([[len(c) for c in columns], *columns]).astype(np.int64).tobytes(), 1)


def _unpacked(data: bytes, n: int) -> list[np.ndarray]:
    """The ``n`` columns that were packed."""
    values = np.frombuffer(zlib.decompress(data), np.int64)
    return np.split(values[n:], np.cumsum(values[:n - 1]))


def _list_runs(frequent: Frequent, buckets: int, part: int):
    """Per block and bucket of a round, the distinct runs as a tree: first words, their second words and the third words of those."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, learned, lengths, words, tokens = (c[i].as_py() if c.type == pa.int64() else c[i].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                r = sorted_runs(words, tokens, frequent, buckets, part)
                if not len(r.order):
                    continue
                cuts = np.append(np.flatnonzero(np.append(True, r.bucket[1:] != r.bucket[:-1])), len(r.order))
                w, p, t = (np.searchsorted(at, cuts) for at in (r.word_at, r.pair_at, r.triple_at))
                seen = np.add.reduceat(np.repeat(learned, lengths)[r.order].astype(np.int32), r.triple_at).astype(np.int32)
                pairs_of = np.diff(np.append(np.searchsorted(r.pair_at, r.word_at), len(r.pair_at))).astype(np.int32)
                triples_of = np.diff(np.append(np.searchsorted(r.triple_at, r.pair_at), len(r.triple_at))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(r.bucket[cuts[:-1]].astype(np.int64)), pa.array(np.full(len(cuts) - 1, block)),
                    _lists(w, words[tokens[r.order[r.word_at]]]), _lists(w, pairs_of), _lists(p, r.pair[r.pair_at].view(np.int64)),
                    _lists(p, triples_of), _lists(t, r.triple[r.triple_at].view(np.int32)), _lists(t, seen)],
                    ["bucket", "block", "words", "pairs_of", "pairs", "triples_of", "triples", "seen"])
    return run


def _count_runs(frequent: Frequent):
    """Adds up a bucket's runs over all blocks and answers each block in the order of its own.

    A context's size is the number of tokens that training has after it, its kinds that of different ones.
    Frequent words and pairs are in several buckets, so their parts are returned apart, as block -1; a frequent
    pair is not among its word's kinds there, as every bucket would count it anew. Counts are mostly ones, so
    they are compressed: sizes and kinds of first words, those of first two words, and numbers of whole runs.
    """
    def count(table: pa.Table) -> pa.Table:
        (words, word_ends), (pairs, pair_ends), (triples, triple_ends) = (_flat(table, c) for c in ("words", "pairs", "triples"))
        word, own_word = np.unique(words, return_inverse=True)
        pair, own_pair = np.unique(pairs, return_inverse=True)
        runs = np.repeat(own_pair, _flat(table, "triples_of")[0]) << 32 | triples.view(np.uint32).astype(np.int64)
        run, own_run = np.unique(runs, return_inverse=True)
        run_size, run_pair = _sums(own_run, len(run), _flat(table, "seen")[0]), run >> 32
        pair_size, pair_kinds = _sums(run_pair, len(pair), run_size), _sums(run_pair, len(pair), run_size > 0)
        pair_word = np.zeros(len(pair), np.int64)
        pair_word[own_pair] = np.repeat(own_word, _flat(table, "pairs_of")[0])
        shared, split = frequent.find(word)[0], frequent.find(pair)[0]
        whole = pair_size > 0
        whole[split] = False
        word_size, word_kinds = _sums(pair_word, len(word), pair_size), _sums(pair_word, len(word), whole)
        sizes = ((word_size[own_word], word_ends), (word_kinds[own_word], word_ends), (pair_size[own_pair], pair_ends),
                 (pair_kinds[own_pair], pair_ends), (run_size[own_run], triple_ends))
        packed = [_packed([c[ends[i]:ends[i + 1]] for c, ends in sizes]) for i in range(table.num_rows)]
        parts = [np.concatenate((w[shared], p[split])) for w, p in ((word, pair), (word_size, pair_size), (word_kinds, pair_kinds))]
        return pa.table({
            "block": pa.array(np.append(table["block"].to_numpy(), -1)), "bucket": pa.array(np.append(table["bucket"].to_numpy(), -1)),
            "words": pa.array([[]] * table.num_rows + [parts[0]], pa.list_(pa.int64())),
            "counts": pa.array([*packed, _packed(parts[1:])], pa.binary())})
    return count


def _context(size: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(size, chance left for the shorter context); all of it where training has nothing after the context."""
    return np.maximum(size, 1), np.where(size > 0, DISCOUNT * kinds / np.maximum(size, 1), 1.0)


def _walk(frequent: Frequent, frequent_size: np.ndarray, frequent_kinds: np.ndarray, buckets: int, total: int, kinds: int):
    """Builds a block's part of the automaton from its runs' counts and walks its texts."""
    def walk(block: pa.Table, counts: pa.Table) -> pa.Table:
        learned, lengths, words, tokens, ids = (block[c].combine_chunks().flatten() for c in ("learned", "lengths", "words", "tokens", "ids"))
        lengths, words, tokens = (c.to_numpy(zero_copy_only=False) for c in (lengths, words, tokens))
        answers = [_unpacked(c.as_py(), 5) for c in counts.sort_by("bucket")["counts"]]
        word_size, word_kinds, pair_size, pair_kinds, triple_size = (np.concatenate(c) for c in zip(*answers))
        r = sorted_runs(words, tokens, frequent, buckets)
        pair, triple = r.places(r.pair_at), r.places(r.triple_at)
        after = np.append(tokens[1:], tokens[0])  # the first token of a block is an END
        heads, sizes, follow = tokens[r.order[r.word_at]], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        sizes[heads], follow[heads] = word_size, word_kinds
        hot, at = frequent.find(words)
        sizes[hot], follow[hot] = frequent_size[at], frequent_kinds[at]
        hot, at = frequent.find(r.pair[r.pair_at])
        pair_size[hot], pair_kinds[hot] = frequent_size[at], frequent_kinds[at]

        # Arcs hold a word's whole chance, failure arcs what a state leaves to the shorter one.
        with np.errstate(divide="ignore"):  # words, pairs and runs that training lacks have no arc
            one = np.where(sizes > 0, sizes - DISCOUNT, DISCOUNT * kinds) / total if total else np.ones(len(words))
            size, left_one = _context(sizes, follow)
            start = r.order[r.pair_at]
            two = np.where(pair_size > 0, (pair_size - DISCOUNT) / size[tokens[start]] + left_one[tokens[start]] * one[after[start]], 0)
            size, left_two = _context(pair_size, pair_kinds)
            start = r.order[r.triple_at]
            state, shorter = pair[start], pair[(start + 1) % len(tokens)]
            three = np.where(triple_size > 0, (triple_size - DISCOUNT) / size[state] + left_two[state] * two[shorter], 0)
            one, two, three, left_one, left_two = (np.log10(x) for x in (one, two, three, left_one, left_two))

        # A state is the last two words, so where every text stands at each token is known and all walk at once.
        firsts = np.cumsum(lengths) - lengths
        longer = np.ones(len(tokens), bool)
        longer[firsts] = False  # a text's first token has one token before it
        last = np.arange(len(tokens)) - 1
        score = np.where(longer, three[triple[last]], -np.inf)
        fails = np.isneginf(score)
        score[fails] = np.where(longer, left_two[pair[last]], 0)[fails] + two[pair[fails]]
        fails = np.isneginf(score)
        score[fails] = (np.where(longer, left_two[pair[last]], 0) + left_one[tokens])[fails] + one[after[fails]]
        n = sizes[after]
        known, base, score = (np.add.reduceat(x, firsts) for x in ((n > 0).astype(np.int64), np.log10(n + 1.0), score))
        return pa.table({"doc_id": ids, "learned": learned, "n_tokens": pa.array(lengths.astype(np.int64)), "n_known": known,
                         "train_tokens": np.full(len(lengths), total), "base_score": base - lengths * math.log10(total + kinds + 1), "score": score})
    return walk


def _frequent_sums(counts: DataFrame, frequent: Frequent) -> tuple[np.ndarray, np.ndarray]:
    """Sizes and kinds of the frequent words and pairs over all buckets."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, data in zip(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_arrays([words.values, *map(pa.array, _unpacked(data.as_py(), 2))], ["word", "size", "kinds"])

    parts = counts.where("block = -1").select("words", "counts").mapInArrow(unpack, "word long, size long, kinds long")
    sums = {r[0]: r[1:] for r in parts.groupBy("word").agg(F.sum("size"), F.sum("kinds")).collect()}  # a row for each of ``frequent``
    size, kinds = (np.array([sums[w][i] for w in frequent.context.tolist()], np.int64) for i in (0, 1))
    np.add.at(kinds, frequent.first[(frequent.first >= 0) & (size > 0)], 1)
    return size, kinds


def score_texts(docs: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Learns from the rows where ``may_learn`` holds. Tokens are the words and one end per
    text; ``n_known`` of them occur in training. ``score`` is the log10 probability of the
    whole text, ``base_score`` the same by single words with add-one smoothing. NULL and
    blank texts are an end alone, and rows with a NULL or repeated id are scored like others.
    With nothing to learn from, every score is 0: all words are the one unknown word.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), F.coalesce(may_learn, F.lit(False)).alias("learned"))
    packing = {"compression": "zstd", "parquet.block.size": 16 << 20}  # a reader holds few blocks at a time
    with shuffles_freed(docs.sparkSession):
        blocks = stored(rows.mapInArrow(_pack, _BLOCK), **packing)
        words = stored(blocks.select(F.explode(F.arrays_zip("words", "seen")).alias("w")).groupBy("w.words").agg(F.sum("w.seen").alias("n")))
        total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
        tokens = blocks.agg(F.sum(F.size("tokens"))).first()[0] or 0
        buckets = max(1, math.ceil(tokens / BLOCK_TOKENS))
        frequent = _frequent(blocks, tokens, buckets)
        listed = blocks.select("block", "learned", "lengths", "words", "tokens")
        counts = reduce(DataFrame.unionByName, [
            stored(listed.mapInArrow(_list_runs(frequent, buckets, part), _RUNS).groupBy("bucket").applyInArrow(_count_runs(frequent), _COUNTS), **packing)
            for part in range(min(ROUNDS, buckets))])
    size, follow = _frequent_sums(counts, frequent)
    walk = _walk(frequent, size, follow, buckets, total, kinds)
    return blocks.drop("seen").groupBy("block").cogroup(counts.where("block >= 0").select("block", "bucket", "counts").groupBy("block")).applyInArrow(
        walk, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
