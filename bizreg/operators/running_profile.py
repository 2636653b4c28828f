"""A column profile that grows with each delivery.

A file's profile is a small state per column: counts, and a sketch of its distinct
values. States add up, so all deliveries together are profiled from the stored states,
in any order and without reading a file twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizreg.layout import ESTABLISHMENT_COLUMNS

# Base-2 logarithm of a sketch's registers: an error of about 0.8%, in 16 KB at most.
SKETCH_SIZE = 14


def column_states(records: DataFrame, columns: Sequence[str] = ESTABLISHMENT_COLUMNS) -> DataFrame:
    """Per file and column: ``records``, ``nulls`` and the ``sketch`` of its non-NULL values."""
    aggregates = []
    for c in columns:
        aggregates += [F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"), F.hll_sketch_agg(c, F.lit(SKETCH_SIZE)).alias(f"{c}_sketch")]
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_nulls").alias("nulls"), F.col(f"{c}_sketch").alias("sketch"))
                     for c in columns])
    return records.groupBy("path").agg(F.count(F.lit(1)).alias("records"), *aggregates).select(
        "path", "records", F.inline(each))


def running_profile(states: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivery (the files of a calendar month) and column: its counts, and those of all deliveries up to it."""
    months = files.select("path", F.trunc(F.col("modificationTime").cast("date"), "month").alias("month"))
    delivery = states.join(months, "path").groupBy("month", "column_name").agg(
        F.sum("records").alias("records"), F.sum("nulls").alias("nulls"), F.hll_union_agg("sketch").alias("sketch"))
    so_far = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return delivery.select(
        "month", "column_name", "records", "nulls", F.sum("records").over(so_far).alias("records_to_date"),
        F.sum("nulls").over(so_far).alias("nulls_to_date"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("distinct_to_date"))
