"""Secret scans against plain-Python patterns, and what the randomness tests tell apart. All secrets are made up."""

from __future__ import annotations

import hashlib
import random
import re

from bizreg.llm.jobs import document_secrets
from bizreg.llm.secrets import find_secrets, spans_text

PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


def expected(text: str | None) -> list[str]:
    found = [(m.start(), i, m.end(), kind) for i, (kind, (p, group, least)) in enumerate(PATTERNS.items())
             for m in p.finditer(text or "") if len(m[group]) >= least]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


def check(rows, got) -> None:
    for doc, text in rows:
        base = expected(text)
        assert got[doc][:3] == tuple(sum(s.startswith(k) for s in base) for k in PATTERNS), doc
        assert got[doc][3] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [s for s in got[doc][4].split(",") if s and not s.startswith("random")] == base


def test_documents_and_odd_texts(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rng = random.Random(1)
    parts = ["password", "Token", "=", ":", " ", '"', "é😀", "AKIA", "ABCDEFGH1234", "0123456789abcdef" * 2, "abcdef12", "api_key", "SECRET", "\n", "AKI", "x.y=z"]
    odd = [(10_000 + i, "".join(rng.choices(parts, k=rng.randrange(25)))) for i in range(1500)] + [(20_000, None), (20_001, ""), (20_002, "token=abcdefgh1 " * 800)]
    docs.unionByName(spark.createDataFrame(odd, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = [tuple(r) for r in docs.collect()] + odd
    check(rows, {r["doc_id"]: tuple(r)[1:] for r in document_secrets(spark, str(tmp_path)).collect()})


def test_random_strings_are_added_and_others_are_not(spark):
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    secret = ["".join(rng.choices(letters, k=40)) for _ in range(60)]
    plain = [f"Report2024/Section{i}/aaaaaaaaaaaaaaaaaaaaaaaa" for i in range(60)] + ["Abc1" * 12] * 60 + ["internationalisationofeverything"] * 60
    rows = [(i, f"see {t} there") for i, t in enumerate(secret + plain)]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "added").collect()
    hits = {r["doc_id"] for r in got if r["added"]}
    assert len(hits & set(range(60))) >= 55 and not hits - set(range(60))
    nothing = find_secrets(spark.createDataFrame([], "doc_id long, text string"))
    assert nothing.select(spans_text(nothing["base"])).count() == 0


def test_few_ordinary_names_are_among_the_added_strings(spark):
    """Made-up secrets beside made-up names of the kind that programs and files have, of 24 characters and more."""
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    words = "annual budget client delivery export factor global handler index journal kernel ledger market number order product query report status table update vendor window yield".split()
    names = ["".join(w.capitalize() for w in rng.sample(words, 5)) + str(rng.randrange(10, 9999)) for _ in range(1500)]
    secret = ["".join(rng.choices(letters, k=rng.randrange(24, 50))) for _ in range(500)]

    def added(texts):
        docs = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(texts)], "doc_id long, text string")
        return {r["doc_id"] for r in find_secrets(docs).where("size(added) > 0").collect()}

    found = added(secret + names)
    false = len([i for i in found if i >= len(secret)])
    # The aim is a share of 0.05 in the long run; the luck of one sample may double it.
    assert false <= 0.1 * len(found) and len(found) - false >= 0.8 * len(secret)
    assert len(added(names)) <= 0.02 * len(names)


def test_repeated_rows_and_rows_without_an_id_stay(spark):
    rows = [(None, "password=abcdefgh1"), (None, None), (7, "secret: 12345678"), (7, "secret: 12345678")]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).selectExpr("doc_id", "size(base)").collect()
    assert sorted(map(tuple, got), key=repr) == [(7, 1), (7, 1), (None, 0), (None, 1)]
