"""Resource use of every attempt at a stage, from readings taken before and after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizreg.functions.registry import to_mib

KINDS = ("cpu_before", "cpu_after", "rss_before", "rss_after")


def resource_attempts(readings: DataFrame) -> DataFrame:
    """One row per attempt: ``attempt``, ``started_at``, and how CPU percent and MiB changed over it.

    Each time at which a 'before' reading was taken starts an attempt, which lasts until the next
    one. The first 'after' reading of a kind within it counts. A change is NULL if one of its readings
    is lost or has no finite value. Repeated readings count once; of different ones taken at the same
    time, the greatest finite value counts. 'After' readings before the first attempt belong to none.
    """
    value = F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value"))
    taken = [F.count_if(F.col("reading") == k).alias(f"{k}_taken") for k in KINDS]
    values = [F.max(F.when(F.col("reading") == k, value)).alias(k) for k in KINDS]
    # One row per time comes first, so repeats are merged before anything is shuffled.
    times = readings.groupBy("run_id", "task", "read_at").agg(*taken, *values)
    starts = (F.col("cpu_before_taken") + F.col("rss_before_taken")) > 0
    until_now = Window.partitionBy("run_id", "task").orderBy("read_at").rowsBetween(Window.unboundedPreceding, 0)
    numbered = times.withColumn("attempt", F.count_if(starts).over(until_now).cast("int")).where("attempt > 0")

    def first(kind: str) -> F.Column:
        """The value at the earliest time with a reading of this kind, though it may be NULL."""
        return F.min_by(F.struct(kind), F.when(F.col(f"{kind}_taken") > 0, F.col("read_at")))[kind]

    def at_start(kind: str) -> F.Column:
        return F.min_by(F.struct(kind), "read_at")[kind]

    return numbered.groupBy("run_id", "task", "attempt").agg(
        F.min("read_at").alias("started_at"),
        (first("cpu_after") - at_start("cpu_before")).alias("cpu_percent"),
        to_mib(first("rss_after") - at_start("rss_before")).alias("memory_mb"))
