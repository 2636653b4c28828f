"""Near-duplicate documents: groups linked by the Jaccard similarity of their five-word shingles.

Every document becomes a set of hashed shingles, and the set a bottom-k sketch:
its ``SKETCH`` smallest hashes under one hash function.

1. Documents with equal sets collapse to the one with the smallest id.
2. Inverted lists of retained hashes find overlaps. Two sets as similar as asked
   share at least ``SHARED`` retained hashes (but for about one pair in ten
   million at the threshold itself), so it is enough that a document enters the
   lists of its rarest ``SKETCH - SHARED + 1`` hashes: passages that very many
   documents share seldom get a list. Documents connected by lists form a pool.
3. Inside a pool, union sketches estimate the similarity of documents, and
   those not clearly below the threshold are compared on their full sets. A large
   pool is compared block by block, each pair of blocks in a task of its own. A
   task returns only links that join what it has not joined yet, so their number
   follows the number of documents, not of pairs.
4. Groups are the connected components of these links.

Documents without words have an empty set and stay alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.llm.links import connected, stored
from bizreg.llm.words import WordHasher, distinct, mix

SHINGLE_WORDS = 5
PERCENT = 75
SKETCH = 64
SHARED = 29
#: Documents in one block of a pool, if their sets hold no more shingles than this.
BLOCK = 512
BLOCK_SHINGLES = 1 << 19
_COLUMNS = 4096
_ODD = np.array([(0x9E3779B97F4A7C15 * (2 * i + 3)) % 2**64 | 1 for i in range(SHINGLE_WORDS + 1)], dtype=np.uint64)


def shingle_sets(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Per text its sorted distinct shingle hashes; fewer than five words count as one shingle."""
    for _, words, bounds in hasher.slices(texts):
        n = len(words) - SHINGLE_WORDS + 1
        runs = np.zeros(max(n, 0), dtype=np.uint64)
        for i in range(SHINGLE_WORDS if n > 0 else 0):
            runs += words[i:i + n] * _ODD[i]
        runs = mix(runs).view(np.int64)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield distinct(runs[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                whole = (words[a:b] * _ODD[:b - a]).sum(keepdims=True) + _ODD[-1] * np.uint64(b - a)
                yield mix(whole).view(np.int64)
            else:
                yield np.zeros(0, dtype=np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum([len(a) for a in arrays], out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays) if arrays else np.zeros(0, np.int64)))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        sizes, marks, sketches = [], [], []
        for s in shingle_sets(batch.column(1), hasher):  # one set at a time: only these few numbers of it are kept
            sizes.append(len(s))
            marks.append(mix(s.view(np.uint64) + np.uint64(1)).sum().view(np.int64) if len(s) else 0)
            sketches.append(s[:SKETCH].copy())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()), _lists(sketches)], ["id", "n", "mark", "sketch"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            part = batch.slice(i, 256)
            sets = _lists(list(shingle_sets(part.column(2), hasher)))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), sets], ["id", "pool", "shingles"])


def _shared(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes between the sets of ``a`` and those of ``b``."""
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    left, right = np.concatenate(a), np.concatenate(b)
    common = distinct(left)
    common = common[np.isin(common, right)]
    if not len(common):
        return out

    def places(values: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(common, values), len(common) - 1)
        hit = common[at] == values
        order = np.argsort(at[hit], kind="stable")
        return rows[hit][order], at[hit][order]

    (ra, ca), (rb, cb) = places(left, a), places(right, b)
    for c in range(0, len(common), _COLUMNS):
        x = np.zeros((len(a), _COLUMNS), dtype=np.float32)
        y = np.zeros((len(b), _COLUMNS), dtype=np.float32)
        for m, r, k in ((x, ra, ca), (y, rb, cb)):
            part = slice(*np.searchsorted(k, (c, c + _COLUMNS)))
            m[r[part], k[part] - c] = 1
        out += x @ y.T
    return out


def _maybe_similar(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Pairs whose union sketch doesn't rule the similarity out.

    Up to the smaller of two sketches' largest hashes, both sketches are complete: what they
    hold there is a sketch of the union, and its shared part estimates the similarity.
    """
    def top(s: list[np.ndarray]) -> np.ndarray:
        return np.array([x[SKETCH - 1] if len(x) >= SKETCH else np.iinfo(np.int64).max for x in s])

    sa, sb = [x[:SKETCH] for x in a], [x[:SKETCH] for x in b]
    ta, tb = top(a), top(b)
    shared = _shared(sa, sb)
    in_a = np.stack([np.searchsorted(x, np.minimum(t, tb), side="right") for x, t in zip(sa, ta)])
    in_b = np.stack([np.searchsorted(x, np.minimum(t, ta), side="right") for x, t in zip(sb, tb)], axis=1)
    return shared * SKETCH >= SHARED * (in_a + in_b - shared)


def _links(ids_a: np.ndarray, a: list[np.ndarray], ids_b: np.ndarray, b: list[np.ndarray]) -> list[tuple[int, int]]:
    """Similar pairs between two blocks, as few as join all that such pairs join."""
    maybe = _maybe_similar(a, b)
    rows, cols = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
    if not len(rows):
        return []
    a, b = [a[i] for i in rows], [b[i] for i in cols]
    shared = _shared(a, b).astype(np.int64)
    sizes = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b])[None, :]
    similar = maybe[np.ix_(rows, cols)] & (100 * shared >= PERCENT * (sizes - shared))
    links, left_a, left_b = [], np.ones(len(rows), bool), np.ones(len(cols), bool)
    for start in range(len(rows)):  # walks each connected part of the block pair once
        todo = [start] if left_a[start] else []
        left_a[start] = False
        while todo:
            i = todo.pop()
            for j in np.flatnonzero(similar[i] & left_b):
                left_b[j] = False
                links.append((int(ids_a[rows[i]]), int(ids_b[cols[j]])))
                for k in np.flatnonzero(similar[:, j] & left_a):
                    left_a[k] = False
                    links.append((int(ids_a[rows[k]]), int(ids_b[cols[j]])))
                    todo.append(k)
    return [(x, y) for x, y in links if x != y]


def _compare(table: pa.Table) -> pa.Table:
    pools, ids, block = (table[c].to_numpy() for c in ("pool", "id", "block"))
    column = table["shingles"].combine_chunks()
    ends, flat = column.offsets.to_numpy(), column.values.to_numpy()
    order = np.lexsort((ids, pools))
    found: list[tuple[int, int]] = []
    for part in np.split(order, np.flatnonzero(np.diff(pools[order])) + 1):
        halves = [part[block[part] == x] for x in np.unique(block[part])]
        x, y = halves[0], halves[-1]
        found += _links(ids[x], [flat[ends[i]:ends[i + 1]] for i in x], ids[y], [flat[ends[i]:ends[i + 1]] for i in y])
    return pa.table({"member": pa.array([a for a, _ in found], pa.int64()), "key": pa.array([b for _, b in found], pa.int64())})


def _pools(sets: DataFrame) -> DataFrame:
    """(id, pool) of the documents that share one of their rare retained hashes with another."""
    entries = sets.select("id", F.size("sketch").alias("k"), F.explode("sketch").alias("v"))
    held = entries.groupBy("v").agg(F.count(F.lit(1)).alias("f")).where("f > 1")
    needed = F.least(F.lit(SHARED), F.ceil(F.col("k") * PERCENT / 100)).cast("int")
    # Hashes of no other document are the rarest of all: they take the first places and need no list.
    listed = F.size("vs") - needed + 1
    rare = (
        entries.join(held, "v").groupBy("id", "k").agg(F.sort_array(F.collect_list(F.struct("f", "v"))).alias("vs"))
        .where(listed > 0).select("id", F.explode(F.slice("vs", F.lit(1), listed)).alias("e"))
        .select("id", F.col("e.v").alias("v"))
    )
    rare = stored(rare)
    heads = rare.groupBy("v").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("f")).where("f > 1")
    return connected(rare.join(heads, "v").select("id", "head"), "id", "head").withColumnsRenamed({"node": "id", "root": "pool"})


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable), ``kept``.

    NULL and blank texts have no shingles, link with nothing and are kept. A
    repeated id counts as copies of one document if the texts are alike. Other
    columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = stored(texts.mapInArrow(_sketch_batches, "id long, n long, mark long, sketch array<long>"))
    same = sets.where("n > 0").groupBy("mark", "n").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    heads = sets.where("n > 0").join(same.select(F.col("first").alias("id"), "mark", "n"), ["id", "mark", "n"], "left_semi")
    pools = _pools(heads.dropDuplicates(["id"]))
    weighed = pools.join(heads.select("id", F.greatest(F.col("n") / BLOCK_SHINGLES, F.lit(1 / BLOCK)).alias("load")).dropDuplicates(["id"]), "id")
    members = stored(weighed.join(weighed.groupBy("pool").agg(F.sum("load").alias("loads")), "pool"))
    tasks = max(1, math.ceil(members.agg(F.sum("load")).first()[0] or 0))
    cuts = F.ceil("loads").cast("int")
    own = F.pmod(F.xxhash64("id"), cuts).cast("int")
    placed = members.select("id", "pool", cuts.alias("cuts"), own.alias("block"))
    # A pool of one block shares a task with others; block pairs of a larger pool get one each.
    keys = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))).select(
        "id", "block",
        F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("pool"), F.lit(tasks))).otherwise(F.col("pool")).alias("place"),
        F.when(F.col("cuts") == 1, -1).otherwise(F.least("block", "other")).alias("low"),
        F.when(F.col("cuts") == 1, -1).otherwise(F.greatest("block", "other")).alias("high"),
    )
    chosen = texts.join(members.select("id", "pool"), "id").select("id", "pool", "text")
    full = chosen.mapInArrow(_set_batches, "id long, pool long, shingles array<long>")
    links = full.join(keys, "id").groupBy("place", "low", "high").applyInArrow(_compare, "member long, key long")
    groups = connected(links, "member", "key")
    return (
        sets.select("id", "n", "mark")
        .join(same.where("copies > 1").select("mark", "n", "first"), ["mark", "n"], "left")
        .withColumn("head", F.coalesce("first", "id"))
        .join(groups.select(F.col("node").alias("head"), F.col("root").alias("component")), "head", "left")
        .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                F.coalesce("component", "head").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
