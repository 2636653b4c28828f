"""Hard negatives: for an anchor and a row like it, rows of other labels that score almost as high.

Rows lie in blocks, each searched through an inverted multi-index: vectors are cut in two halves,
each half has a codebook of its own, and a pair of codewords is a cell. For an anchor, a half's
codeword has an upper bound of its share of the score, from the inner product with the codeword and
the radius of the vectors around it. A heap visits cells in order of the two bounds' sum. The search
ends when no cell left can change the result: either enough rows are found above the next cell's
bound, or that bound lies below the scores asked for. So results are exact.

One search finds each anchor's positives, and a second one its negatives, as the scores asked for follow
from the positives'. Each compares blocks of anchors with blocks of rows; a block's best rows are
few, and their best over all blocks is the answer.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizreg.llm.links import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
#: A negative's score lies between these shares (in percent) of its positive's.
LEAST_PERCENT, MOST_PERCENT = 80, 100
BLOCK_ROWS, BLOCK_ANCHORS = 32_768, 16_384
CODEWORDS, ROUNDS = 32, 6
#: Rows whose scores are worked out at once during a visit.
_AT_ONCE = 256


def _codebook(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codewords, code of each row, largest distance of a row from its codeword), by a few rounds of k-means."""
    if not x.shape[1]:  # the first half of a single component
        return np.zeros((1, 0)), np.zeros(len(x), dtype=int), np.zeros(1)
    words = np.unique(x[np.linspace(0, len(x) - 1, min(CODEWORDS, len(x))).astype(int)], axis=0)
    for turn in range(ROUNDS + 1):
        codes = (x @ words.T - (words ** 2).sum(axis=1) / 2).argmax(axis=1)
        if turn < ROUNDS:
            sizes = np.bincount(codes, minlength=len(words))
            sums = np.stack([np.bincount(codes, weights=x[:, j], minlength=len(words)) for j in range(x.shape[1])], axis=1)
            words = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], words)
    radii = np.zeros(len(words))
    np.maximum.at(radii, codes, np.linalg.norm(x - words[codes], axis=1))
    return words, codes, radii


class MultiIndex:
    """Rows (``ids``, ``labels``, integer ``vectors``) in the cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        cut = vectors.shape[1] // 2
        self._halves = [_codebook(h.astype(np.float64)) for h in (vectors[:, :cut], vectors[:, cut:])]
        self._cut, second = cut, len(self._halves[1][0])
        cells = self._halves[0][1] * second + self._halves[1][1]
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self._starts = np.searchsorted(cells[order], np.arange(len(self._halves[0][0]) * second + 1)).tolist()
        self._second = second

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """(bound, rows): cells from the highest bound to the lowest, several at once. No later row scores above ``bound``."""
        bounds = []
        for half, (words, _, radii) in zip((anchor[:self._cut], anchor[self._cut:]), self._halves):
            half = half.astype(np.float64)
            bounds.append(words @ half + radii * np.linalg.norm(half))
        orders = [np.argsort(-b) for b in bounds]
        (first, second), (a, b) = [[o.tolist() for o in orders], [x[o].tolist() for x, o in zip(bounds, orders)]]
        slack = 1e-6 * (abs(a[0]) + abs(b[0]) + 1)  # of the bounds' rounding
        # A row of cells is entered once the one before it has been: its first cell can't come earlier.
        heap, gathered, held = [(-a[0] - b[0], 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            cell = first[i] * self._second + second[j]
            start, stop = self._starts[cell], self._starts[cell + 1]
            if stop > start:
                gathered.append(np.arange(start, stop))
                held += stop - start
            if held >= _AT_ONCE or not heap:
                yield (-heap[0][0] + slack if heap else -np.inf), np.concatenate(gathered or [np.zeros(0, int)])
                gathered, held = [], 0


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def positives_in(index: MultiIndex, anchor_id: int, label: int, anchor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best other rows with the anchor's label: (ids, scores)."""
    ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for bound, rows in index.visit(anchor):
        rows = rows[(index.labels[rows] == label) & (index.ids[rows] != anchor_id)]
        ids, scores = _best(np.concatenate([ids, index.ids[rows]]), np.concatenate([scores, index.vectors[rows] @ anchor]), k)
        if len(ids) == k and bound < scores[-1]:
            break
    return ids, scores


def negatives_in(index: MultiIndex, label: int, anchor: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (least, most) of scores, the k best rows in it with another label: (ids, scores)."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
    open_windows = {i for i, (least, most) in enumerate(windows) if least <= most}
    for bound, rows in index.visit(anchor) if open_windows else ():
        rows = rows[index.labels[rows] != label]
        ids, scores = index.ids[rows], index.vectors[rows] @ anchor
        for i in list(open_windows):
            least, most = windows[i]
            inside = (scores >= least) & (scores <= most)
            if inside.any():
                found[i] = _best(np.concatenate([found[i][0], ids[inside]]), np.concatenate([found[i][1], scores[inside]]), k)
            # The window is certain once nothing left can reach it, or its k-th score.
            if bound < least or len(found[i][0]) == k and bound < found[i][1][-1]:
                open_windows.discard(i)
        if not open_windows:
            break
    return found


def _vectors(table: pa.Table) -> np.ndarray:
    return table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], search: Callable, schema: str) -> DataFrame:
    """``search(index, anchors)`` over every pair of a block of anchors and a block of rows."""
    places = [max(1, -(-n // most)) for n, most in zip(sizes, (BLOCK_ROWS, BLOCK_ANCHORS))]

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["length", "row_block", "anchor_block"]
    rows = rows.select(*[F.col(c).alias(c) for c in rows.columns])  # columns of their own, as anchors come from the same rows
    held = rows.withColumn("row_block", own(places[0])).withColumn("anchor_block", every(places[1]))
    asked = anchors.withColumn("anchor_block", own(places[1])).withColumn("row_block", every(places[0]))

    def compare(asking: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(candidates):
            index = MultiIndex(candidates["id"].to_numpy(), candidates["label"].to_numpy(), _vectors(candidates))
            found = list(search(index, asking))
        names = [part.split()[0] for part in schema.split(",")]
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(names)})

    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows where ``is_anchor`` holds.

    Components x count as floor(256 * x), so scores are integers. An anchor's positives are its best
    ``positives`` other rows with its label; for each, the best ``negatives`` rows of other labels with
    80% to 100% of the positive's score are returned. Ties go to the smaller id. Rows with a NULL id,
    label or vector, or a component that is NULL, infinite or not a number, take no part; only vectors
    of one length meet. A repeated anchor is answered once; a repeated row may count twice.
    """
    v = F.col(vector_column)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = stored(vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & v.isNotNull() & (F.size(v) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.size(v).alias("length"),
        F.transform(v, lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("v"), is_anchor.alias("asks")))
    anchors = rows.where("asks").drop("asks").dropDuplicates(["id"])
    rows = rows.drop("asks")
    sizes = rows.count(), anchors.count()

    def find_positives(index: MultiIndex, asking: pa.Table) -> Iterator[tuple]:
        for own, label, anchor in zip(asking["id"].to_pylist(), asking["label"].to_pylist(), _vectors(asking)):
            for found, score in zip(*positives_in(index, own, label, anchor, positives)):
                yield own, found, score

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = _search(anchors, rows, sizes, find_positives, "anchor_id long, positive_id long, positive_score long")
    near = stored(near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives))

    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("p"))
    wanted = anchors.join(wanted.select("id", F.col("p.place").alias("places"), F.col("p.positive_score").alias("tops")), "id")

    def find_negatives(index: MultiIndex, asking: pa.Table) -> Iterator[tuple]:
        columns = [asking[c].to_pylist() for c in ("id", "label", "places", "tops")]
        for own, label, places, tops, anchor in zip(*columns, _vectors(asking)):
            windows = [(-(-LEAST_PERCENT * t // 100), MOST_PERCENT * t // 100) for t in tops]
            for place, (ids, scores) in zip(places, negatives_in(index, label, anchor, windows, negatives)):
                for found, score in zip(ids, scores):
                    yield own, place, found, score

    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    hard = _search(wanted, rows, sizes, find_negatives, "anchor_id long, place long, negative_id long, negative_score long")
    ranked = hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
