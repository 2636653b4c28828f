"""Near-duplicate groups against exact comparison of all pairs on small, awkward sets."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from bizreg.llm import near_duplicates
from bizreg.llm.near_duplicates import near_duplicate_groups
from bizreg.llm.words import WordHasher


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets, group = {d: shingles(t) for d, t in rows}, {d: d for d, _ in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            same = len(sets[a] & sets[b])
            if a < b and same and 100 * same >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


@pytest.mark.parametrize("block", [512, 16])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(900)]
    base = rng.choices(vocabulary, k=150)
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One two"), (1004, "one  TWO"), (1005, "one two three")]
    for i in range(90):  # copies at every distance from the base, on both sides of the threshold
        copy = list(base)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        rows.append((i, " ".join(copy)))
    for i in range(200, 260):
        rows.append((i, " ".join(rng.choices(vocabulary, k=rng.randrange(3, 90)) + base[:40])))
    rows += [(300, "z " * 40_000), (301, "Z " * 50_000)]
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, component_id int")
    got = near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicate_groups(docs).collect()] == [(1, 2, 1, True)] * 2
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_words_never_cross_texts():
    hasher = WordHasher()
    texts = pa.array(["ab", "cd ab", None, "", " AB", "abcd"]).slice(1)
    words = [h[a:b].tolist() for _, h, at in hasher.slices(texts) for a, b in zip(at[:-1], at[1:])]
    assert [len(w) for w in words] == [2, 0, 0, 1, 1]
    assert words[0][1] == words[3][0] != words[4][0]
