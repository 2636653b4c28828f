"""Line deduplication against a plain-Python version of its definition."""

from __future__ import annotations

from collections import defaultdict

from bizreg.llm.repeated_lines import LONG_LINE, LONG_WORDS, WINDOW_LINES, remove_repeated_lines

LONG = "long " * LONG_LINE


def expected(rows: list[tuple[int, str | None]]) -> dict[int, str | None]:
    places = defaultdict(set)
    for doc, text in rows:
        lines = (text or "").split("\n")
        for i in range(len(lines)):
            if i + WINDOW_LINES <= len(lines):
                places[tuple(lines[i:i + WINDOW_LINES])].add((doc, i))
            for run in (lines[i:i + 1], lines[i:i + 2]):
                if len(" ".join(run).split()) > LONG_WORDS or len(run) == 1 and len(run[0]) >= LONG_LINE:
                    places[tuple(run)].add((doc, i))
    gone = {(doc, i + k) for run, found in places.items() for doc, i in sorted(found)[1:] for k in range(len(run))}
    return {doc: None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (doc, i) not in gone)
            for doc, text in rows}


def test_matches_plain_python(spark):
    rows = [
        (5, "a\nb\nc\nd"), (1, "x\na\nb\nc\ny"), (2, "a\nb\nc\nd"), (3, "q\na\nb"), (4, "z\nz\nz\nz\nz\nz"),
        (6, None), (7, ""), (8, f"{LONG}\nown"), (9, f"other\n{LONG}"), (10, "b\nc\nd\nb\nc\nd\n"), (11, "\n\n\n\n"), (12, "x\n" * 3000),
    ]
    docs = spark.createDataFrame([(d, t, "kept", 1) for d, t in rows], "doc_id long, text string, mark string, n_lines int")
    got = remove_repeated_lines(docs).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected(rows)
    assert {r["mark"] for r in got} == {"kept"}
    assert {r["doc_id"]: r["n_lines"] for r in got}[5] == 4


def test_passages_of_over_fifty_words_in_one_or_two_lines(spark):
    half, short = " ".join(f"word{i}" for i in range(26)), " ".join("abc"[i % 3] for i in range(51))
    rows = [(1, f"one\n{half}\n{half} b\ntwo"), (2, f"three\n{half}\n{half} b\nfour"), (3, f"{half}\n{half} b"), (4, f"five\n{half}"),
            (5, f"{short}\nsix"), (6, f"seven\n {short}"), (7, f"eight\n{short}"), (8, f"{short[2:]}\nnine"), (9, f"{short[2:]}\nten")]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected(rows)
    assert (got[2], got[3], got[4], got[7], got[9]) == ("three\nfour", "", f"five\n{half}", "eight", f"{short[2:]}\nten")


def test_repeated_rows_and_null_ids_keep_their_text(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "k\nl\nm")], "doc_id long, text string")
    assert sorted(r["text"] for r in remove_repeated_lines(docs).collect()) == ["a\nb\nc", "a\nb\nc", "k\nl\nm"]
    assert remove_repeated_lines(docs.limit(0)).count() == 0
