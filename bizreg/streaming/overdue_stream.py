"""Watches refresh runs live and reports stages that don't end in time.

A stage is overdue if no end has been pushed within the allowed time after its start. The
stream's state holds the earliest start and end of every run and stage, so repeated, late and
disordered pushes don't matter. The clock is the latest push seen. Every micro-batch writes
folders of its own, which a repetition after a stop replaces:

    alerts/  reports, and corrections of earlier ones (an end arrived, or an earlier start)
    watch/   stages that may still become overdue, for the next batch to look at
    clock/   the latest push so far

So a batch handles the stages that its pushes touch and those still running, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ALLOWED_SECONDS = 600
_STAGE = "run_id long, task string, started_at timestamp_ntz, ended_at timestamp_ntz"
_ALERT = "run_id long, task string, started_at timestamp_ntz, reported_at timestamp_ntz, withdrawn_at timestamp_ntz"


def start_overdue_stream(pushes: DataFrame, root: str, checkpoint_location: str, allowed_seconds: int = ALLOWED_SECONDS,
                         processing_time: str | None = None) -> StreamingQuery:
    """Starts watching a stream of metric pushes (see ``read_push_stream``), keeping its reports under ``root``.

    Runs every ``processing_time``, or takes what has been pushed and stops.
    """
    root = root.rstrip("/")
    stages = pushes.groupBy("run_id", "task").agg(
        *[F.min(F.when(F.col("key") == key, F.col("pushed_at"))).alias(name) for key, name in (("start_time", "started_at"), ("end_time", "ended_at"))],
        F.max("pushed_at").alias("seen_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def part(name: str, number: int = batch_id) -> str:
            return f"{root}/{name}/batch={number}"

        batch = batch.persist()
        clock = batch.agg(F.max("seen_at").alias("now"))
        watched, before = batch.select("run_id", "task", "started_at", "ended_at"), None
        if batch_id:
            before = spark.read.schema("now timestamp_ntz").parquet(part("clock", batch_id - 1)).first()["now"]
            clock = clock.select(F.greatest("now", F.lit(before).cast("timestamp_ntz")).alias("now"))
            waiting = spark.read.schema(_STAGE).parquet(part("watch", batch_id - 1))
            watched = watched.unionByName(waiting.join(batch, ["run_id", "task"], "left_anti"))
        clock.coalesce(1).write.mode("overwrite").parquet(part("clock"))
        now = spark.read.schema("now timestamp_ntz").parquet(part("clock")).first()["now"]

        due = F.col("started_at") + F.make_dt_interval(secs=F.lit(allowed_seconds))
        found = watched.where("started_at is not null").withColumns({
            "due": due, "late": F.coalesce(F.col("ended_at") > due, F.lit(True))})
        over, was_over = F.col("due") <= F.lit(now).cast("timestamp_ntz"), F.col("due") <= F.lit(before).cast("timestamp_ntz")
        # A stage that ended in time after all may have been reported before: a row without reported_at takes that back.
        alerts = found.where((F.col("late") & over) | (~F.col("late") & F.coalesce(was_over, F.lit(False))))
        alerts.select("run_id", "task", "started_at", F.when(F.col("late"), F.col("due")).alias("reported_at"),
                      F.when(F.col("late"), F.col("ended_at")).alias("withdrawn_at")).write.mode("overwrite").parquet(part("alerts"))
        found.where(F.col("late") & ~over).select("run_id", "task", "started_at", "ended_at").write.mode("overwrite").parquet(part("watch"))
        batch.unpersist()

    writer = stages.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_location)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every report, withdrawal and correction in order of ``batch``."""
    return spark.read.schema(f"{_ALERT}, batch long").parquet(f"{root.rstrip('/')}/alerts")


def overdue_stages(alerts: DataFrame) -> DataFrame:
    """The reports as they stand now: one row per overdue stage; ``withdrawn_at`` is its late end, if it has one."""
    names = ("started_at", "reported_at", "withdrawn_at")
    last = F.max_by(F.struct(*names), "batch").alias("last")
    return alerts.groupBy("run_id", "task").agg(last).select("run_id", "task", *[f"last.{n}" for n in names]).where("reported_at is not null")
