"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. A trigram's vector binds
(multiplies) its three letters' vectors, rotated by their place in it, so order
matters; a text's vector bundles (adds) the vectors of all its trigrams; a
language's prototype bundles its training texts. A text gets the language whose
prototype has the highest cosine with it.

Training reads at most ``TRAINING_TEXTS`` labelled texts per language, those with
the smallest hash of their id; predictions cover every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DIMENSIONS = 512
TRAINING_TEXTS = 1000
UNKNOWN = "und"
#: Vectors of letters: 0 is a word's edge; ASCII and Latin-1 letters have their own, all others share the rest.
LETTERS = 128
_OWN = 1 + 26 + 32
_CHUNK = 128
_CHUNK_LETTERS = 1 << 19


_TABLES: dict[str, object] = {}  # what a worker has set up


def letter_numbers() -> np.ndarray:
    """Number of the letter vector for every code point; 0 for what isn't a letter."""
    if "letters" in _TABLES:
        return _TABLES["letters"]
    numbers = _TABLES["letters"] = np.zeros(0x110000, dtype=np.int32)
    for c in range(0x110000):
        x = chr(c)
        if not x.isalpha():
            continue
        low = ord(x.lower()[0])
        if 97 <= low <= 122:
            numbers[c] = low - 96
        elif 0xDF <= low <= 0xFE:
            numbers[c] = low - 0xDF + 27
        else:
            numbers[c] = _OWN + low % (LETTERS - _OWN)
    return numbers


def _rotated() -> tuple[np.ndarray, ...]:
    letters = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), size=(LETTERS, DIMENSIONS))
    return tuple(np.roll(letters, k, axis=1) for k in (2, 1, 0))


def _bundle(texts: list[str]) -> np.ndarray:
    """One vector per text; all zero for a text without letters."""
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    rows = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    x = letter_numbers()[codes]
    grams = (x[:-2] * LETTERS + x[1:-1]) * LETTERS + x[2:]
    rows = rows[:len(grams)]
    inside = x[1:-1] > 0  # the middle is a letter: texts and words never mix
    grams, rows = grams[inside], rows[:len(inside)][inside]
    seen = np.zeros(LETTERS ** 3, dtype=bool)
    seen[grams] = True
    kinds = np.flatnonzero(seen)
    places = np.zeros(LETTERS ** 3, dtype=np.int32)
    places[kinds] = np.arange(len(kinds))
    counts = np.bincount(rows * len(kinds) + places[grams], minlength=len(texts) * len(kinds)).reshape(len(texts), -1)
    first, second, third = _rotated()
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for k in range(0, len(kinds), 8192):
        g = kinds[k:k + 8192]
        vectors = first[g // LETTERS ** 2] * second[g // LETTERS % LETTERS] * third[g % LETTERS]
        out += counts[:, k:k + 8192].astype(np.float32) @ vectors.astype(np.float32)
    return out


def text_vectors(texts: list[str]) -> np.ndarray:
    """Bundled trigram vectors scaled to length 1, a few texts at a time."""
    out, start = [np.zeros((0, DIMENSIONS), dtype=np.float32)], 0
    while start < len(texts):
        end, letters = start, 0
        while end < len(texts) and end - start < _CHUNK and (end == start or letters + len(texts[end]) < _CHUNK_LETTERS):
            letters += len(texts[end])
            end += 1
        out.append(_bundle(texts[start:end]))
        start = end
    vectors = np.concatenate(out)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _prototype(table: pa.Table) -> pa.Table:
    total = text_vectors([t or "" for t in table["text"].to_pylist()]).sum(axis=0)
    return pa.table({"lang": table["lang"][:1], "prototype": pa.array([total.astype(float).tolist()])})


def learn_languages(docs: DataFrame, may_learn: Column) -> dict[str, np.ndarray]:
    """A prototype per language, from the rows of ``docs`` (doc_id, text, lang) where ``may_learn`` holds.

    The texts with the smallest hashes of their ids are taken, up to ``TRAINING_TEXTS`` of each language.
    """
    labelled = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    hashed = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    # Counts tell how small a hash must be about, so that few rows of a common language are ranked.
    share = F.least(F.lit(1.0), 2.0 * TRAINING_TEXTS / F.col("texts"))
    limits = hashed.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")).select("lang", ((share - 0.5) * 2.0 ** 64).alias("most"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id"))
    few = hashed.join(F.broadcast(limits), "lang").where(F.col("hash").cast("double") <= F.col("most"))
    chosen = few.withColumn("place", place).where(F.col("place") <= TRAINING_TEXTS).select("doc_id", "lang")
    texts = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = texts.select("lang", "text").groupBy("lang").applyInArrow(_prototype, "lang string, prototype array<double>").collect()
    return {r["lang"]: np.array(r["prototype"]) for r in found}


def with_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, told from each whole text alone; columns of these names are replaced.

    Texts that are NULL or have no letter get ``und`` with score 0, as all do when
    nothing was learned. Equal cosines go to the first language by name.
    """
    names = sorted(prototypes)
    profile = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), DIMENSIONS)
    profile = profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)
    docs = docs.drop("lang_pred", "lang_score")
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                vectors = text_vectors([t or "" for t in part.column(at).to_pylist()])
                if names:
                    cosines = vectors @ profile.T
                    best = cosines.argmax(axis=1)
                    known = vectors.any(axis=1)
                    langs = [names[b] if k else UNKNOWN for b, k in zip(best, known)]
                    scores = np.where(known, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0)
                else:
                    langs, scores = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs, pa.string()), pa.array(scores.astype(float))],
                                                 [*part.schema.names, "lang_pred", "lang_score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(score, ", ".join([*fields, "lang_pred string", "lang_score double"]))


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``; see ``with_language``."""
    found = with_language(docs.select(F.col("doc_id").cast("long"), "text"), prototypes)
    return found.select("doc_id", "lang_pred", F.col("lang_score").alias("score"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept from learning: crc32 of its id, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))
