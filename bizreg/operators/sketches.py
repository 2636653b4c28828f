"""Approximate aggregates in one bounded-memory pass.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and quantiles the
Greenwald-Khanna summaries behind ``percentile_approx``; both merge partial
states map-side, so memory is fixed by the accuracy, not by the data. Heavy
hitters use the frequent-items sketch behind ``approx_top_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.operators.reports import with_age


def approx_distinct(df: DataFrame, column: str, lg_config_k: int = 16, name: str = "distinct") -> DataFrame:
    """Estimated distinct non-NULL values with a HyperLogLog sketch of 2^lg_config_k buckets.

    The sketch is one compact binary buffer per task, merged map-side; at the
    default size its relative standard error is about 0.4%.
    """
    sketch = F.hll_sketch_agg(F.col(column), lg_config_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def approx_quartiles(df: DataFrame, column: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles (rank error at most n / accuracy)."""
    q = F.percentile_approx(column, [0.25, 0.5, 0.75], accuracy)
    return df.agg(q.alias("q")).select(*[F.col("q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def approx_age_quartiles(df: DataFrame, as_of=None) -> DataFrame:
    aged = with_age(df) if as_of is None else with_age(df, as_of)
    return approx_quartiles(aged, "IDADE_EM_ANOS").select(*[F.col(c).cast("bigint").alias(c) for c in ("q25", "q50", "q75")])


def heavy_hitters(df: DataFrame, column: str, report_share: float = 0.015, counters: int = 10_000) -> DataFrame:
    """Values holding more than ``report_share`` of the non-NULL rows, with estimated counts.

    Spark's frequent-items sketch keeps at most ``counters`` items per task and
    merges them, so memory is fixed by the accuracy, not by the data.
    """
    most = int(1 / report_share) + 1
    top = df.where(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(`{column}`, {most}, {counters})").alias("top"))
    return top.select("n", F.inline("top")).where(F.col("count") > report_share * F.col("n")).select(
        F.col("item").alias(column), F.col("count").cast("bigint").alias("approx_count"))
