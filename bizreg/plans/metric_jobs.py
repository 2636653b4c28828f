"""Jobs over the refresh runs' metric pushes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.functions.registry import iso_timestamp
from bizreg.operators import attempts, runlog
from bizreg.plans.tables import table
from bizreg.session import materialize, work_path
from bizreg.sources.layers import write_layer, write_report_csv


def metric_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "metric_events")


def _with_iso_times(df: DataFrame) -> DataFrame:
    return df.withColumns({"inicio": iso_timestamp("inicio"), "fim": iso_timestamp("fim")})


def run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten-column run log; also written as one CSV with ISO-8601 times to the microsecond.

    The log (six rows per run) is materialized once, so the file and the
    returned rows come from one pass over the pushes.
    """
    result = materialize(runlog.run_log(metric_events(spark, base_dir)))
    ordered = result.orderBy("run_id", F.array_position(F.array(*[F.lit(t) for t in runlog.STAGES]), F.col("task")))
    write_report_csv(_with_iso_times(ordered), work_path(spark, "reports", "run_log"))
    return result


def compact_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five-column log; also written as one CSV (one pass over the pushes)."""
    result = materialize(runlog.compact_run_log(metric_events(spark, base_dir)))
    write_report_csv(_with_iso_times(result.orderBy("run_id", "task")), work_path(spark, "reports", "compact_run_log"))
    return result


def stage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return runlog.stage_durations(metric_events(spark, base_dir))


def stage_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    return runlog.stage_throughput(metric_events(spark, base_dir))


def resource_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return runlog.resource_deltas(metric_events(spark, base_dir))


def resource_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPU and memory change of every attempt at a stage, from the readings around it."""
    return attempts.resource_attempts(table(spark, base_dir, "resource_readings"))


def run_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return runlog.run_completeness(metric_events(spark, base_dir))


def stage_duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return runlog.stage_duration_percentiles(metric_events(spark, base_dir))


def slow_stage_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return runlog.slow_stage_runs(metric_events(spark, base_dir))


def metric_value_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unreadable pushes; also written to their own quarantine table."""
    path = work_path(spark, "layers", "metric_quarantine")
    write_layer(runlog.metric_value_validation(metric_events(spark, base_dir)), path, "")
    return spark.read.parquet(path)


def daily_stage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return runlog.daily_stage_summary(metric_events(spark, base_dir))


def resource_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return runlog.resource_by_stage(metric_events(spark, base_dir))


def run_log_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return runlog.run_log_numeric_summary(metric_events(spark, base_dir))


def late_metric_pushes(spark: SparkSession, base_dir: str) -> DataFrame:
    return runlog.late_metric_pushes(metric_events(spark, base_dir))


def stage_duration_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return runlog.stage_duration_by_month(metric_events(spark, base_dir))


def stage_duration_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The moving median duration of each stage over its last 30 runs."""
    return runlog.stage_duration_trend(metric_events(spark, base_dir))
