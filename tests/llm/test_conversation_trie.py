"""The conversation trie against a plain dictionary of prefixes, in one shard and in many."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from bizreg.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, skeleton string"


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        kids = [below(k) for k in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(k[0] for k in kids) or 1, own + sum(k[1] for k in kids)

    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *below(node),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard_turns", [10**6, 40, 7])
def test_equals_a_plain_trie(spark, shard_turns):
    """Made-up chat turns: a third of all conversations are equal, others share starts of any length."""
    rng, talks = random.Random(shard_turns), {}
    common = [("user", "hello"), ("assistant", "hé!"), ("user", "")]
    for c in range(0, 400, 2):
        talks[c] = list(common) if rng.random() < 0.33 else common[:rng.randrange(4)] + [
            (rng.choice(["user", "assistant"]), rng.choice("abc") * rng.randrange(3)) for _ in range(rng.randrange(5))]
    talks[401] = [("user", "long")] * 100
    talks[403] = [("user", "long")] * 101
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    assert sorted(map(tuple, conversation_trie(turns, ids, shard_turns).collect()), key=repr) == plain_trie(talks)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    only = conversation_trie(spark.createDataFrame([(None, 1, "user", "x", "x")], SCHEMA), spark.range(1).selectExpr("id + 5 AS conv_id"))
    assert [tuple(r)[:7] for r in only.collect()] == [(5, 0, None, 1, 0, 1, 0)]
