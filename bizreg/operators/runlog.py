"""Run metrics as tables: the per-stage run log and what is derived from it.

Metric pushes arrive as ``(run_id, task, key, value, pushed_at)`` rows, possibly
repeated, late, lost or unreadable. For each (run, task, key) the push with the
latest ``pushed_at`` counts, ties going to the greatest value text with NULL
lowest — exactly ``max(struct(pushed_at, value))``.

In batch, the winner per (run, task, key) is one map-side-combined aggregate;
a second aggregate by ``run_id`` pivots the typed winners (fixed-width values,
so a generated hash aggregate) and ``inline`` expands each run to its six
stage rows. Repeated pushes collapse in every task before they move. The
streaming run log keeps the same result with a single stateful aggregate
(:func:`latest_by_run`), since a stream allows one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizreg.functions.metrics import (
    read_double,
    read_integer,
    read_timestamp,
    seconds_between,
    value_readable,
)
from bizreg.layout import METRIC_KEYS, RUN_LOG_FIELDS, STAGES
from bizreg.operators.profile import numeric_profile
from bizreg.session import materialize

RUN_LOG_COLUMNS = ("run_id", "task") + tuple(name for name, _ in RUN_LOG_FIELDS)
NUMERIC_RUN_LOG_COLUMNS = (
    "duracao_seg", "cpu_percent", "memory_mb", "registros_processados", "throughput_reg_s",
    "num_partitions", "num_cols",
)


def _slot(task: str, key: str) -> str:
    return f"{task}__{key}"


def _typed(key: str, v: Column) -> Column:
    if key in ("start_time", "end_time"):
        return read_timestamp(v)
    if key == "registros":
        return read_integer(v, "bigint")
    if key in ("num_partitions", "num_cols"):
        return read_integer(v, "int")
    return read_double(v)


def latest_by_run(events: DataFrame, stages=STAGES, keys=METRIC_KEYS) -> DataFrame:
    """One row per run: the winning push value per (stage, key) and the push count per stage."""
    task, key = F.col("task"), F.col("key")
    latest = F.struct(F.col("pushed_at"), F.col("value"))
    aggs = []
    for t in stages:
        aggs.append(F.count_if(task == F.lit(t)).alias(_slot(t, "__pushes")))
        for k in keys:
            aggs.append(F.max(F.when((task == F.lit(t)) & (key == F.lit(k)), latest)).alias(_slot(t, k)))
    return events.groupBy("run_id").agg(*aggs)


def latest_pushes(events: DataFrame) -> DataFrame:
    """One row per (run, task, key): the winning value and how many pushes there were."""
    return events.groupBy("run_id", "task", "key").agg(
        F.max(F.struct(F.col("pushed_at"), F.col("value")))["value"].alias("value"),
        F.count(F.lit(1)).alias("n"),
    )


def typed_runs(latest: DataFrame, stages=STAGES, keys=METRIC_KEYS) -> DataFrame:
    """One row per run: push count per stage and each (stage, key) value, already typed.

    The values are fixed-width (timestamps, numbers), so this pivot is a plain
    generated hash aggregate; it reads at most one row per (stage, key) of a run.
    """
    task, key = F.col("task"), F.col("key")
    aggs = []
    for t in stages:
        aggs.append(F.coalesce(F.sum(F.when(task == F.lit(t), F.col("n"))), F.lit(0)).alias(_slot(t, "__pushes")))
        for k in keys:
            aggs.append(F.max(F.when((task == F.lit(t)) & (key == F.lit(k)), _typed(k, F.col("value"))))
                        .alias(_slot(t, k)))
    return latest.groupBy("run_id").agg(*aggs)


def _expand(wide: DataFrame, stages, value) -> DataFrame:
    rows = []
    for t in stages:
        fields = [F.lit(t).alias("task"), F.col(f"`{_slot(t, '__pushes')}`").cast("bigint").alias("pushes")]
        for name, k in RUN_LOG_FIELDS:
            fields.append(value(k, F.col(f"`{_slot(t, k)}`")).alias(name))
        rows.append(F.struct(*fields))
    return wide.select("run_id", F.inline(F.array(*rows)))


def run_stage_table(events: DataFrame, stages=STAGES) -> DataFrame:
    """Every run x every stage: push count and the nine typed metric values (NULL when missing).

    Two map-side-combined aggregates: the latest push per (run, task, key), then a
    per-run pivot of the typed winners, expanded to one row per stage.
    """
    return _expand(typed_runs(latest_pushes(events), stages), stages, lambda k, c: c)


def stage_rows(wide: DataFrame, stages=STAGES) -> DataFrame:
    """Expands the per-run aggregate of :func:`latest_by_run` into one typed row per stage."""
    return _expand(wide, stages, lambda k, c: _typed(k, c["value"]))


def run_log(events: DataFrame) -> DataFrame:
    """The ten-column run log, one row per run and expected stage."""
    return run_stage_table(events).select(*RUN_LOG_COLUMNS)


def reported_stages(events: DataFrame, *fields: str) -> DataFrame:
    """One row per (run, task) with any push, whatever the task, and the wanted run-log fields."""
    keys = dict(RUN_LOG_FIELDS)
    return latest_pushes(events).groupBy("run_id", "task").agg(
        *[F.max(F.when(F.col("key") == keys[f], _typed(keys[f], F.col("value")))).alias(f) for f in fields])


def stage_durations(events: DataFrame) -> DataFrame:
    t = reported_stages(events, "inicio", "fim")
    return t.where(F.col("inicio").isNotNull() & F.col("fim").isNotNull()).select(
        "run_id", "task", seconds_between(F.col("inicio"), F.col("fim")).alias("seconds")
    )


def throughput(rows: Column, seconds: Column) -> Column:
    """Rows per second; NULL when rows is NULL or 0, or seconds is NULL or not positive."""
    return F.when((rows != 0) & (seconds > 0), rows / seconds)


def stage_throughput(events: DataFrame) -> DataFrame:
    t = reported_stages(events, "inicio", "fim", "registros_processados")
    secs = seconds_between(F.col("inicio"), F.col("fim"))
    return t.select(
        "run_id", "task", F.col("registros_processados").alias("rows"), secs.alias("seconds")
    ).withColumn("throughput", throughput(F.col("rows"), F.col("seconds")))


def with_duration(df: DataFrame, start: str = "inicio", end: str = "fim", name: str = "duracao_seg") -> DataFrame:
    return df.withColumn(name, seconds_between(F.col(start), F.col(end)))


def with_throughput(df: DataFrame, rows: str = "registros_processados", seconds: str = "duracao_seg",
                    name: str = "throughput_reg_s") -> DataFrame:
    return df.withColumn(name, throughput(F.col(rows), F.col(seconds)))


def with_resource_deltas(df: DataFrame, before_after: dict[str, tuple[str, str]]) -> DataFrame:
    """After minus before for each named reading; can be negative."""
    return df.withColumns({name: F.col(after) - F.col(before) for name, (before, after) in before_after.items()})


def resource_deltas(events: DataFrame) -> DataFrame:
    """Per run and stage that reported: CPU percent and memory MiB change across the stage.

    The stages push these readings already as after-minus-before differences.
    """
    t = run_stage_table(events).where(F.col("pushes") > 0)
    return t.select(
        "run_id", "task",
        F.col("cpu_percent").alias("cpu_percent_delta"),
        F.col("memory_mb").alias("memory_mb_delta"),
    )


def compact_run_log(events: DataFrame) -> DataFrame:
    """Five-column log: duration to hundredths (NULL if 0 or missing), missing rows as 0."""
    t = run_log(events)
    d = F.col("duracao_seg")
    return t.select(
        "run_id", "task", "inicio", "fim",
        F.bround(F.when(d != 0, d), 2).alias("duracao_seg"),
        F.coalesce(F.col("registros_processados"), F.lit(0).cast("bigint")).alias("registros_processados"),
    )


def run_completeness(events: DataFrame, stages=STAGES) -> DataFrame:
    """Per run: stages that pushed anything, the last such stage, and whether all six ended."""
    wide = typed_runs(latest_pushes(events), stages, keys=("end_time",))
    pushed = [F.col(f"`{_slot(t, '__pushes')}`") > 0 for t in stages]
    ended = [F.col(f"`{_slot(t, 'end_time')}`").isNotNull() for t in stages]
    reported = sum((F.when(p, 1).otherwise(0) for p in pushed), F.lit(0))
    last = F.lit(None).cast("string")
    for t, p in zip(stages, pushed):
        last = F.when(p, F.lit(t)).otherwise(last)
    complete = F.lit(True)
    for e in ended:
        complete = complete & e
    return wide.select(
        "run_id",
        reported.cast("int").alias("tasks_reported"),
        last.alias("last_task"),
        complete.alias("complete"),
    )


def daily_stage_summary(events: DataFrame) -> DataFrame:
    t = run_log(events).where(F.col("inicio").isNotNull())
    return t.groupBy(F.to_date("inicio").alias("day"), "task").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("duracao_seg").alias("mean_duration"),
        F.coalesce(F.sum("registros_processados"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def resource_by_stage(events: DataFrame) -> DataFrame:
    t = run_stage_table(events)
    return t.groupBy("task").agg(
        F.count("cpu_percent").alias("runs"),
        F.avg("cpu_percent").alias("mean_cpu_percent"),
        F.avg("memory_mb").alias("mean_memory_mb"),
        F.max("pushes").alias("max_pushes"),
    ).where(F.col("max_pushes") > 0).drop("max_pushes")


def run_log_numeric_summary(events: DataFrame) -> DataFrame:
    return numeric_profile(run_log(events), NUMERIC_RUN_LOG_COLUMNS)


def stage_duration_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each stage's duration (rank error <= runs/accuracy)."""
    d = run_log(events).where(F.col("duracao_seg").isNotNull())
    return d.groupBy("task").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("duracao_seg", [0.5, 0.95], accuracy).alias("q"),
    ).select("task", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def stage_duration_by_month(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per stage and calendar month of the stage start: runs, and the approximate median and
    95th percentile duration. Each (stage, month) keeps a bounded quantile summary, so a
    trend over years of runs needs no window over a stage's whole history."""
    log = run_log(events).where(F.col("duracao_seg").isNotNull() & F.col("inicio").isNotNull())
    return log.groupBy(F.date_trunc("month", "inicio").cast("date").alias("month"), "task").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("duracao_seg", [0.5, 0.95], accuracy).alias("q"),
    ).select("month", "task", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def exact_lower_quantile(df: DataFrame, group: str, value: str, q: float, accuracy: int = 10_000,
                         margin: float = 0.002) -> DataFrame:
    """Per group, the value at position ceil(q * n) in ascending order, exactly.

    An approximate quantile pass brackets the answer between two values whose
    ranks surely enclose the target rank; an exact count of the values below the
    bracket then leaves only the values inside it (a ``2 * margin`` share of the
    group) to be ranked, each different value once, so no group is sorted whole in one
    task. Meant for few groups, such as the stages of a run: every task gets all brackets,
    so the rows themselves are never shuffled by group.
    """
    v = F.col(value)
    lo_q, hi_q = max(0.0, q - margin), min(1.0, q + margin)
    bounds = df.where(v.isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(v, [lo_q, hi_q], accuracy).alias("_b"),
    ).select(group, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
             F.ceil(F.col("_n") * F.lit(q)).cast("bigint").alias("_k"))
    bounds = bounds.withColumn("_lo", F.when(F.col("_k") <= F.ceil(F.col("_n") * F.lit(lo_q)), None)
                               .otherwise(F.col("_lo")))
    bounds = bounds.withColumn("_hi", F.when(F.ceil(F.col("_n") * F.lit(hi_q)) < F.col("_k"), None)
                               .otherwise(F.col("_hi")))
    joined = df.where(v.isNotNull()).select(group, value).join(F.broadcast(bounds), group)
    below = joined.where(F.col("_lo").isNotNull() & (v < F.col("_lo"))).groupBy(group).agg(
        F.count(F.lit(1)).alias("_below")
    )
    inside = joined.where((F.col("_lo").isNull() | (v >= F.col("_lo")))
                          & (F.col("_hi").isNull() | (v <= F.col("_hi"))))
    counted = inside.groupBy(group, value, "_k").agg(F.count(F.lit(1)).alias("_c")).join(F.broadcast(below), group, "left")
    reached = F.sum("_c").over(Window.partitionBy(group).orderBy(v)) + F.coalesce("_below", F.lit(0))
    ranked = counted.withColumn("_r", reached)
    return ranked.where(F.col("_r") >= F.col("_k")).groupBy(group).agg(F.min(v).alias("quantile"))


def slow_stage_runs(events: DataFrame, factor: float = 3.0) -> DataFrame:
    """Run-stage rows whose duration exceeds ``factor`` times the stage's lower median.

    The run log (one row per run and stage) is read three times — bracket, rank,
    compare — so it is materialized once rather than rebuilt from the pushes each time.
    A run has a fixed set of stages, so their medians are sent to every task.
    """
    log = materialize(run_log(events).where(F.col("duracao_seg").isNotNull()))
    med = exact_lower_quantile(log, "task", "duracao_seg", 0.5).withColumnRenamed("quantile", "median_seg")
    return log.join(F.broadcast(med), "task").where(F.col("duracao_seg") > F.lit(factor) * F.col("median_seg")).select(
        "run_id", "task", "duracao_seg", "median_seg"
    )


def stage_duration_trend(events: DataFrame, runs: int = 30, block: int = 10_000) -> DataFrame:
    """Per stage, the exact lower median duration over each run and the ``runs - 1`` before it.

    A stage's runs are numbered in order of start (counts per hour give each hour's first
    number) and cut into blocks of at least ``runs`` rows. Each block also receives the rows
    just before it, so windows span blocks without one task holding a stage's whole history.
    """
    block = max(block, runs)
    log = materialize(run_log(events).where(F.col("inicio").isNotNull() & F.col("duracao_seg").isNotNull()).select(
        "task", "run_id", "inicio", "duracao_seg", F.date_trunc("hour", "inicio").alias("hour")))
    hours = log.groupBy("task", "hour").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("task").orderBy("hour")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("task", "hour").orderBy("inicio", "run_id")) - 1
    numbered = log.withColumn("within", within).join(hours.select("task", "hour", before.alias("before")), ["task", "hour"])
    position = F.col("before") + F.col("within")
    own = F.floor(position / block)
    # the last rows of a block are needed by the next one too
    copies = F.array_distinct(F.array(own, F.floor((position + runs - 1) / block)))
    placed = numbered.withColumns({"position": position, "own": own}).withColumn("block", F.explode(copies))
    last = Window.partitionBy("task", "block").orderBy("position").rowsBetween(1 - runs, 0)
    seen = F.sort_array(F.collect_list("duracao_seg").over(last))
    return placed.withColumn("seen", seen).where("block = own").select(
        "task", "run_id", "inicio", "duracao_seg", F.size("seen").cast("bigint").alias("runs"),
        F.element_at("seen", F.ceil(F.size("seen") / 2).cast("int")).alias("median_seg"))


def late_metric_pushes(events: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """Per stage: pushes whose stage has a readable end, how many came over the lateness
    bound after it, and the longest such delay in seconds."""
    ends = reported_stages(events, "fim").where(F.col("fim").isNotNull())
    joined = events.select("run_id", "task", F.col("pushed_at").cast("timestamp_ntz").alias("pushed_at")).join(
        ends, ["run_id", "task"]
    )
    delay = seconds_between(F.col("fim"), F.col("pushed_at"))
    late = delay > F.lit(float(lateness_seconds))
    return joined.groupBy("task").agg(
        F.count(F.lit(1)).alias("pushes"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, delay)).alias("max_delay_seconds"),
    )


def metric_value_validation(events: DataFrame, stages=STAGES, keys=METRIC_KEYS) -> DataFrame:
    """Pushes whose task, key or value cannot be read, with the first failing reason."""
    task, key, value = F.col("task"), F.col("key"), F.col("value")
    reason = (
        F.when(task.isNull() | ~task.isin(*stages), F.lit("task"))
        .when(key.isNull() | ~key.isin(*keys), F.lit("key"))
        .when(~value_readable(key, value), F.lit("value"))
    )
    return events.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "run_id", "task", "key", "value", F.col("pushed_at").cast("timestamp_ntz").alias("pushed_at"), "reason"
    )
