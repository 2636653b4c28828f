"""Text quality by a byte-level convolutional network.

A text's bytes are cut into overlapping chunks that cover all of it. Every byte counts as
a symbol that also tells whether its word repeats the one before, as repetition can't be
seen in single bytes. Learned filters score each chunk, each filter keeps its highest value
over the text, and these values give one probability. So texts of any length are read
piece by piece with a few numbers kept of each.

The network is learned with numpy from a sample of labelled texts: up to
``SAMPLE_TEXTS`` texts, chosen by a hash of their ids, but for those of over ``SAMPLE_BYTES``
bytes. Scoring has no such limits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.llm.words import WordHasher

SAMPLE_TEXTS = 3000
SAMPLE_BYTES = 16_384
WIDTH, STRIDE = 32, 16
SYMBOL_NUMBERS, FILTERS = 6, 24
EPOCHS, BATCH, RATE = 6, 64, 0.01
_PAD = 512
_CHUNKS = 1 << 14


@dataclass(frozen=True)
class QualityNetwork:
    """``symbols`` (513, numbers), ``filters`` (width * numbers, filters) with ``bias``, and the ``output`` weights, bias last."""

    symbols: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    def chunk_values(self, chunks: np.ndarray) -> np.ndarray:
        return np.maximum(self.symbols[chunks].reshape(len(chunks), -1) @ self.filters + self.bias, 0)

    def probability(self, highest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(highest @ self.output[:-1] + self.output[-1], -30, 30)))


def _symbols(raw: np.ndarray, bounds: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """Per byte its value, plus 256 if its word repeats the one before it in the same text."""
    starts, ends = hasher.spans(raw, bounds)
    words = hasher.hash(raw, starts, ends)
    text = np.searchsorted(bounds, starts, side="right")
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    change = np.zeros(len(raw) + 1, dtype=np.int8)
    change[starts[again]] += 1
    np.subtract.at(change, ends[again], 1)
    return raw + (np.cumsum(change[:-1]).astype(np.uint16) << 8)


def _chunks(symbols: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text of each chunk, its symbols), a bounded number of chunks at a time; short ones are padded."""
    counts = np.maximum(-(-(np.diff(bounds) - WIDTH) // STRIDE), 0) + 1
    first = np.concatenate(([0], np.cumsum(counts)))
    for a in range(0, int(first[-1]), _CHUNKS):
        number = np.arange(a, min(a + _CHUNKS, int(first[-1])))
        text = np.searchsorted(first, number, side="right") - 1
        places = (bounds[text] + (number - first[text]) * STRIDE)[:, None] + np.arange(WIDTH)
        inside = places < bounds[text + 1][:, None]
        found = np.full(places.shape, _PAD, dtype=np.uint16)
        found[inside] = symbols[places[inside]]
        yield text, found


def _highest(network: QualityNetwork, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    out = np.zeros((len(bounds) - 1, network.filters.shape[1]), dtype=np.float32)
    for text, chunks in _chunks(symbols, bounds):
        starts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
        np.maximum.at(out, text[starts], np.maximum.reduceat(network.chunk_values(chunks), starts, axis=0))
    return out


def _fit(texts: list[str], labels: np.ndarray, seed: int = 7) -> QualityNetwork:
    """Gradient descent (Adam) on the log loss; through a highest value, only the chunk that gave it learns."""
    rng, hasher = np.random.default_rng(seed), WordHasher()
    encoded = []
    for text in texts:
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        bounds = np.array([0, len(raw)])
        encoded.append(np.concatenate([c for _, c in _chunks(_symbols(raw, bounds, hasher), bounds)]))
    share = np.clip(labels.mean(), 0.01, 0.99)
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))  # both labels count alike
    values = [rng.normal(0, 0.5, (_PAD + 1, SYMBOL_NUMBERS)), rng.normal(0, 0.1, (WIDTH * SYMBOL_NUMBERS, FILTERS)), np.zeros(FILTERS),
              np.append(rng.normal(0, 0.3, FILTERS), 0.0)]
    values = [v.astype(np.float32) for v in values]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(encoded))
        for batch in np.array_split(order, max(1, len(order) // BATCH)):
            network = QualityNetwork(*values)
            best = []
            for i in batch:
                scores = network.chunk_values(encoded[i])
                at = scores.argmax(axis=0)
                best.append((encoded[i][at], scores[at, np.arange(FILTERS)]))
            highest = np.stack([b[1] for b in best])
            error = ((network.probability(highest) - labels[batch]) * weights[batch] / len(batch)).astype(np.float32)
            through = error[:, None] * network.output[:-1] * (highest > 0)  # text, filter
            chunks = np.stack([b[0] for b in best])  # text, filter, place
            inputs = network.symbols[chunks].reshape(len(batch), FILTERS, -1)
            to_symbols = (through[:, :, None] * network.filters.T).reshape(-1, SYMBOL_NUMBERS)
            of_symbols = np.zeros_like(network.symbols)
            np.add.at(of_symbols, chunks.reshape(-1), to_symbols)
            slopes = [of_symbols, np.einsum("tf,tfi->if", through, inputs), through.sum(axis=0), np.append(error @ highest, error.sum())]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                values[k] = (values[k] - RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return QualityNetwork(*values)


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> QualityNetwork | None:
    """A network learned from texts whose label is 1 (good) or 0; None if there are none to learn from.

    Only a bounded sample reaches the driver: the texts of the labelled ids with the smallest hashes.
    NULL ids, texts or labels take no part; of several labels of an id, the lowest counts.
    """
    label = F.col(label_column).cast("int")
    known = labels.where(F.col(id_column).isNotNull() & label.isin(0, 1)).groupBy(id_column).agg(F.min(label).alias("_label"))
    chosen = known.orderBy(F.xxhash64(id_column), id_column).limit(SAMPLE_TEXTS)
    texts = docs.where(F.octet_length(text_column) <= SAMPLE_BYTES).select(id_column, F.col(text_column).alias("_text"))
    sample = texts.join(F.broadcast(chosen), id_column).select("_text", "_label").limit(2 * SAMPLE_TEXTS).collect()  # an id may repeat
    sample.sort()
    return _fit([r["_text"] for r in sample], np.array([r["_label"] for r in sample])) if sample else None


def score_quality(docs: DataFrame, network: QualityNetwork | None, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good; an existing ``score_column`` is replaced.

    NULL counts as an empty text. Without a network every text scores 0.5.
    """
    if network is None:
        return docs.withColumn(score_column, F.lit(0.5))
    others = [c for c in docs.columns if c not in (text_column, score_column)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, raw, bounds in hasher.cuts(batch.column(0)):
                scores[row:row + len(bounds) - 1] = network.probability(_highest(network, _symbols(raw, bounds, hasher), bounds))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_column])

    selected = docs.select(text_column, *others)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in selected.schema]
    return selected.mapInArrow(score, ", ".join([*fields, f"`{score_column}` double"])).select(*docs.drop(score_column).columns, score_column)


def is_good(score: Column | str = "score", least: float = 0.7) -> Column:
    """1 where a score reaches ``least``, else 0."""
    return ((F.col(score) if isinstance(score, str) else score) >= least).cast("int")
