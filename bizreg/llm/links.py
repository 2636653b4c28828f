"""Connected components of links between ids, and tables stored between the steps of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.session import scratch_path


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes a query's shuffle files as soon as the query ends, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, **options: str | int) -> DataFrame:
    """Writes ``df`` once as Parquet under the shared checkpoint folder and reads it back.

    It cuts the lineage as a checkpoint does, outlives lost executors, and computes the rows once.
    ``options`` are those of the Parquet writer.
    """
    path = scratch_path(df.sparkSession, "corpus")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _join_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the links of a batch by as few that connect the same ids, each to the smallest."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.get(x, x)) != x:
                parent[x] = parent.get(up, up)
                x = up
            return x

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        nodes = np.fromiter(parent, np.int64, len(parent))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array([root(x) for x in nodes.tolist()], pa.int64())], ["a", "b"])


def connected(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every id in a link with another; root is the smallest id of its component.

    Each batch of links first joins what it can alone. Then every node points to
    its smallest neighbour's own neighbour, and its other links move to that
    neighbour, until all links of a component end in its smallest id. A round
    costs a few aggregates and joins over the links that are left, and their
    number never grows.
    """
    links = links.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b")).where("a != b")
    while True:
        edges = (links.mapInArrow(_join_locally, "a long, b long").where("a != b")
                 .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct())
        edges = stored(edges)
        lowest = edges.groupBy("node").agg(F.min("up").alias("root"), F.count(F.lit(1)).alias("ups"))
        above = lowest.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = stored(lowest.join(above, "root", "left"))
        if not jumped.where("ups > 1 or next is not null").limit(1).count():
            return jumped.select("node", "root").unionByName(jumped.select(F.col("root").alias("node"), "root").distinct())
        moved = edges.join(lowest.where("ups > 1").select("node", "root"), "node").select(F.col("up").alias("a"), F.col("root").alias("b"))
        links = jumped.select(F.col("node").alias("a"), F.coalesce("next", "root").alias("b")).unionByName(moved)
