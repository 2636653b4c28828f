"""Parquet layers, report files and SQL tables.

Writes are observed: the row count, column count and number of non-empty
partitions of a layer are gathered by an ``Observation`` while the write runs,
so no second pass counts what was just written.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LayerStats:
    """What a write observed: rows, columns (None for files of records) and non-empty partitions written."""

    rows: int
    columns: int | None
    partitions: int


def layer_path(root: str, layer: str) -> str:
    return root.rstrip("/") + "/" + layer.strip("/")


def read_layer(spark: SparkSession, root: str, layer: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, layer))


def observe_stage(df: DataFrame, name: str | None = None, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Attaches row and non-empty-partition counters, and any further named aggregates, to
    ``df``; read them after an action."""
    obs = Observation(name or f"stage_{uuid.uuid4().hex}")
    part_col = "__bizreg_partition"
    observed = df.withColumn(part_col, F.spark_partition_id()).observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set(F.col(part_col))).alias("partitions"),
        *metrics,
    ).drop(part_col)
    return observed, obs


def write_observed(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (),
                   fmt: str = "parquet") -> LayerStats:
    """Writes ``df`` and returns what the write observed."""
    observed, obs = observe_stage(df)
    writer = observed.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    got = obs.get
    return LayerStats(rows=int(got.get("rows", 0) or 0), columns=len(df.columns),
                      partitions=int(got.get("partitions", 0) or 0))


def write_layer(df: DataFrame, root: str, layer: str, partition_by: Sequence[str] = ()) -> LayerStats:
    """Replaces an unpartitioned (or partitioned) Parquet layer; returns its observed counts.

    Rows of a partitioned layer are first brought together by partition, so that a folder gets a
    few large files rather than one from every task; Spark splits partitions that hold very many rows.
    """
    if partition_by:
        df = df.hint("rebalance", *map(F.col, partition_by))
    return write_observed(df, layer_path(root, layer), partition_by=partition_by)


def write_report_csv(df: DataFrame, path: str) -> None:
    """A small report as one CSV file with a header, rows in the DataFrame's order.

    ``coalesce(1)`` is a narrow merge after the final ordering, so the single
    writing task receives the sorted rows in order; use it only for reports whose
    size is bounded by their keys (states, tasks, a handful of statistics).
    """
    (df.coalesce(1).write.mode("overwrite").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_report_json(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each of ``tables``."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def publish_tables(spark: SparkSession, layers: Mapping[str, DataFrame], database: str | None = None,
                   jdbc_url: str | None = None, jdbc_properties: Mapping[str, str] | None = None) -> DataFrame:
    """Copies each layer into an SQL table, replacing it, and reports each table's row count as read back.

    Tables go to the session catalog (optionally a database), or over JDBC when
    a URL is given. Each write overwrites, so publishing twice never doubles rows.
    Layers that lie in a :class:`~bizreg.sources.releases.ReleaseStore` become catalog
    tables without a copy.
    """
    published = {}
    for name, df in layers.items():
        if jdbc_url:
            properties = dict(jdbc_properties or {})
            df.write.jdbc(jdbc_url, name, mode="overwrite", properties=properties)
            published[name] = spark.read.jdbc(jdbc_url, name, properties=properties)
        else:
            full = f"{database}.{name}" if database else name
            df.write.mode("overwrite").format("parquet").saveAsTable(full)
            published[name] = spark.table(full)
    return table_counts(published)
