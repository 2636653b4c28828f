"""Exact top-k search by inner product, pruned with segment statistics of growing resolution.

Vectors are cut into segments, and each segment is summed up by its mean and
deviation. From these follows a lower bound of the distance between two vectors,
and so an upper bound of their inner product. Bounds are checked from one segment
to many; only vectors that might still be among a query's best are compared in full.

Rows are dealt to cells and queries to blocks; each pair of a cell and a block is a
task group of bounded size, and a query's best of all cells meet at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELL_ROWS = 8192
BLOCK_QUERIES = 16_384
SEGMENTS = (1, 4, 16)
SCALE = 1024


def _statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per row the segments' means and deviations, weighted so that products of them add up to the bound."""
    cuts = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    sizes = np.diff(cuts)
    means = np.add.reduceat(x, cuts[:-1], axis=1) / sizes
    squares = np.add.reduceat(x * x, cuts[:-1], axis=1) / sizes
    deviations = np.sqrt(np.maximum(squares - means ** 2, 0))
    return np.concatenate([means, deviations], axis=1) * np.sqrt(np.tile(sizes, 2))


def _best(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, id, score) of each query's k best rows here, ties to the smaller id."""
    out = []
    qf, xf = q.astype(np.float64), x.astype(np.float64)
    levels = [(_statistics(qf, s), _statistics(xf, s)) for s in SEGMENTS]
    slack = 1e-9 * (np.linalg.norm(qf, axis=1).max(initial=0) * np.linalg.norm(xf, axis=1).max(initial=0)) + 1e-6
    for i, own in enumerate(q_ids):
        left, least = np.flatnonzero(ids != own), -np.inf
        for of_query, of_rows in levels:
            if len(left) <= k:
                break
            bounds = of_rows[left] @ of_query[i]
            likely = left[np.argpartition(-bounds, k - 1)[:k]]
            least = max(least, (x[likely] @ q[i]).min())  # k rows reach this score: what can't is out
            left = left[bounds >= least - slack]
        scores = x[left] @ q[i]
        order = np.lexsort((ids[left], -scores))[:k]
        out += zip([int(own)] * len(order), ids[left][order].tolist(), scores[order].tolist())
    return out


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, the k best other rows.

    Components x count as floor(1024 * x), scores are integers. Rows with a NULL id,
    a NULL vector, or components that are NULL, infinite or not a number take no
    part; only vectors of the same length meet. Rows with a query's id count as the
    query itself; a repeated query is answered once, a repeated row may rank twice.
    """
    finite = F.forall(vector_column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite & (F.size(vector_column) > 0)).select(
        F.col(id_column).cast("long").alias("id"), is_query.alias("asks"),
        F.transform(vector_column, lambda v: F.floor(v.cast("double") * SCALE).cast("long")).alias("v"), F.size(vector_column).alias("length"))
    sizes = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    cells, blocks = max(1, -(-sizes[0] // CELL_ROWS)), max(1, -(-sizes[1] // BLOCK_QUERIES))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def place(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")

    held = rows.select("length", place(cells, 1).alias("cell"), each(blocks).alias("block"), "id", "v")
    asked = rows.where("asks").select("length", "id", "v").distinct().select("length", each(cells).alias("cell"), place(blocks, 2).alias("block"), "id", "v")

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(candidates):
            (qi, q), (ci, c) = ((t["id"].to_numpy(), t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)) for t in (queries, candidates))
            found = _best(qi, q, ci, c, k)
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(("query_id", "vec_id", "score"))})

    keys = ["length", "cell", "block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
