"""The prefix trie of conversations: which turns they share, and what sharing them saves.

Every conversation is a path of turns, each turn a 16-byte digest of its role and text, so
paths sort as bytes and conversations with a common start lie side by side. They are cut into
sorted shards at splitters, (path, conversation) pairs from a sample. Only nodes on the path
of a splitter can have conversations in several shards. These nodes form the skeleton, whose
size the number and length of splitters bound; every task gets a copy. A task walks its shard once,
finishes all other nodes, and sums up its part of skeleton nodes, whose parts are then reduced.

As splitters also hold a conversation's id, even very many equal conversations are dealt to
several shards. Walking a shard keeps the open path and the finished children of its nodes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.llm.links import stored

DIGEST = 16
#: Turns that a shard should hold, and the most shards.
SHARD_TURNS, MOST_SHARDS = 200_000, 4096
#: Keys looked at for each splitter, and a splitter's longest path in turns.
SAMPLE, SPLITTER_TURNS = 20, 64
#: Conversation ids whose text a task gathers before it hands them on.
_IDS = 50_000
_WALKED = """skeleton int, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, ends_sha256 string, last_bytes long, ends string"""
_NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, sizes): each conversation's digests in order of its turns, and their texts' bytes."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    each = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn"), digest.alias("digest"), F.octet_length(text).alias("size")).alias("t"))
    rows = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("ts")).select(
        "conv_id", F.unhex(F.array_join(F.transform("ts", lambda t: F.hex(t["digest"])), "")).alias("path"), F.col("ts.size").alias("sizes"))
    if conversations is None:
        return rows
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    return ids.join(rows, "conv_id", "left").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes"))


class _Skeleton:
    """The trie of the splitters' paths. Node 0 is the root, and a node's number is above its parent's."""

    def __init__(self, paths: list[bytes]):
        self.child: dict[tuple[int, bytes], int] = {}
        self.parent, self.depth = [-1], [0]
        for path in paths:
            node = 0
            for i in range(0, len(path), DIGEST):
                step = (node, path[i:i + DIGEST])
                if step not in self.child:
                    self.child[step] = len(self.parent)
                    self.parent.append(node)
                    self.depth.append(self.depth[node] + 1)
                node = self.child[step]


class _Open:
    """A node on the path being walked."""

    __slots__ = ("skeleton", "size", "first", "convs", "children", "leaves", "saved", "ends", "held", "end_ids")

    def __init__(self, skeleton: int | None, size: int):
        self.skeleton, self.size, self.first = skeleton, size, None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends, self.held, self.end_ids = None, [], []


def _walk(rows: Iterator[tuple[int, int, bytes, list[int]]], skeleton: _Skeleton) -> Iterator[tuple]:
    """Rows of ``_WALKED`` for sorted (shard, conv_id, path, sizes).

    A finished node has its own values; ``skeleton`` then names its parent if that is part of the
    skeleton. Parts of skeleton nodes have no ``parent_conv_id`` but ``last_bytes`` or ``ends``.
    """
    open_nodes: list[_Open] = []

    def close() -> Iterator[tuple]:
        node = open_nodes.pop()
        above = open_nodes[-1] if open_nodes else None
        if above and (above.first is None or node.first < above.first):
            above.first = node.first
        if above:
            above.convs += node.convs
        for child in node.held:  # their parent's smallest conversation is known now
            yield (None, *child[:2], node.first, *child[3:])
        if node.skeleton is not None:
            yield from hand_on(node)
            yield (node.skeleton, node.first, len(open_nodes), None, node.convs, node.children, node.leaves, node.saved, None, node.size, None)
            return
        saved = node.saved + (node.convs - 1) * node.size
        leaves = node.leaves if node.children else 1
        done = (node.first, len(open_nodes), None, node.convs, node.children, leaves, saved,
                node.ends.hexdigest() if node.ends else _NO_ENDS, None, None)
        above.children += 1
        above.leaves += leaves
        above.saved += saved
        if above.skeleton is None:
            above.held.append(done)
        else:
            yield (above.skeleton, *done)

    def hand_on(node: _Open) -> Iterator[tuple]:
        if node.end_ids:
            yield (node.skeleton, node.end_ids[0], None, None, None, None, None, None, None, None, ",".join(map(str, node.end_ids)))
            node.end_ids = []

    before, shard_before = b"", None
    for shard, conv, path, sizes in rows:
        shared = 0
        if shard == shard_before:
            most = min(len(path), len(before)) // DIGEST
            while shared < most and path[shared * DIGEST:(shared + 1) * DIGEST] == before[shared * DIGEST:(shared + 1) * DIGEST]:
                shared += 1
        while len(open_nodes) > (shared + 1 if shard == shard_before else 0):
            yield from close()
        if not open_nodes:
            open_nodes.append(_Open(0, 0))
        for d in range(shared, len(path) // DIGEST):
            above = open_nodes[-1].skeleton
            known = None if above is None else skeleton.child.get((above, path[d * DIGEST:(d + 1) * DIGEST]))
            open_nodes.append(_Open(known, sizes[d]))
        node = open_nodes[-1]
        node.convs += 1
        node.first = conv if node.first is None else min(node.first, conv)
        if node.skeleton is not None:
            node.end_ids.append(conv)
            if len(node.end_ids) >= _IDS:
                yield from hand_on(node)
        elif node.ends is None:
            node.ends = hashlib.sha256(str(conv).encode())
        else:
            node.ends.update(f",{conv}".encode())
        before, shard_before = path, shard
    while open_nodes:
        yield from close()


def _frames(rows: Iterator[tuple], columns: list[str], size: int = 20_000) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield pd.DataFrame(held, columns=columns, dtype=object)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns, dtype=object)


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(skeleton, ends_sha256) of sorted pieces of id lists, one list after the other."""
    done, node, digest = [], None, None
    for pdf in batches:
        for skeleton, ends in zip(pdf["skeleton"], pdf["ends"]):
            if skeleton == node:
                digest.update(b"," + ends.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = skeleton, hashlib.sha256(ends.encode())
    if digest:
        done.append((node, digest.hexdigest()))
    yield pd.DataFrame(done, columns=["skeleton", "ends_sha256"])


def _finish(skeleton: _Skeleton, parts: dict[int, tuple], ends: dict[int, str]) -> list[tuple]:
    """The skeleton's nodes: a node comes after its parent, so children are added up from the last to the first."""
    count = len(skeleton.parent)
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for i in reversed(range(count)):
        _, convs, own_children, own_leaves, own_saved, size = parts[i]
        children[i] += own_children
        leaves[i] = leaves[i] + own_leaves if children[i] else 1
        saved[i] += own_saved + (convs - 1) * size
        if i:
            above = skeleton.parent[i]
            children[above] += 1
            leaves[above] += leaves[i]
            saved[above] += saved[i]
    return [(i, parts[i][0], skeleton.depth[i], parts[skeleton.parent[i]][0] if i else None, parts[i][1], children[i], leaves[i], saved[i],
             ends.get(i, _NO_ENDS)) for i in range(count)]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie: each distinct sequence of first turns, from the root without any.

    ``turns`` has conv_id, turn, role and text; turns count in order of ``turn`` (NULL first,
    equal ones in a fixed order), a NULL role or text is empty, and rows without a conv_id take no part.
    ``conversations`` may name further conv_ids, which have no turns.

    A node has its smallest conversation ``conv_id``, its ``depth`` in turns, its parent's
    ``parent_conv_id``, its ``n_convs`` conversations, ``n_children``, and ``n_leaves`` and
    ``saved_tokens`` of its subtree: the bytes of last turns that needn't be repeated. ``ends_sha256`` is
    the digest of the ids of conversations that end with it. No conversations: no rows.
    """
    spark = turns.sparkSession
    paths = stored(_paths(turns, conversations))
    rows, total = paths.agg(F.count(F.lit(1)), F.sum(F.size("sizes") + 1)).first()
    if not rows:
        return spark.createDataFrame([], _NODE)
    shards = min(MOST_SHARDS, -(-total // shard_turns))
    splitters: list[tuple[bytes, int]] = []
    if shards > 1:
        # A path too long for a splitter is cut; its id would then misplace conversations with the same start.
        most = SPLITTER_TURNS * DIGEST
        chosen = paths.sample(min(1.0, SAMPLE * shards / rows), seed=3).select(
            F.substring("path", 1, most).alias("p"), F.when(F.length("path") <= most, F.col("conv_id")).otherwise(-2**63).alias("c"))
        keys = sorted((bytes(r["p"]), r["c"]) for r in chosen.collect())
        splitters = sorted({keys[len(keys) * i // shards] for i in range(1, shards)}) if keys else []
    skeleton = _Skeleton([path for path, _ in splitters])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf["shard"] = [bisect_right(splitters, (bytes(p), c)) for p, c in zip(pdf["path"], pdf["conv_id"])]
            yield pdf

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((s, c, bytes(p), z) for pdf in batches for s, c, p, z in zip(pdf["shard"], pdf["conv_id"], pdf["path"], pdf["sizes"]))
        yield from _frames(_walk(rows, skeleton), [f.split()[0] for f in _WALKED.split(",")])

    placed = paths.mapInPandas(place, "conv_id long, path binary, sizes array<int>, shard int")
    sorted_shards = placed.repartitionById(len(splitters) + 1, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
    walked = stored(sorted_shards.mapInPandas(walk, _WALKED))

    parts = walked.where("last_bytes is not null").groupBy("skeleton").agg(
        F.min("conv_id"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"), F.max("last_bytes"))
    ends = walked.where("ends is not null").select("skeleton", "conv_id", "ends").repartition("skeleton").sortWithinPartitions(
        "skeleton", "conv_id").mapInPandas(_hash_ends, "skeleton int, ends_sha256 string")
    whole = spark.createDataFrame(
        _finish(skeleton, {r[0]: tuple(r)[1:] for r in parts.collect()}, dict(map(tuple, ends.collect()))), f"skeleton int, {_NODE}")
    columns = whole.columns[1:]
    above = F.broadcast(whole.select("skeleton", F.col("conv_id").alias("above")))
    finished = walked.where("last_bytes is null and ends is null").join(above, "skeleton", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return finished.select(*columns).unionByName(whole.select(*columns))
