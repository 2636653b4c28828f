"""The run log maintained continuously from a stream of metric pushes.

The same per-run aggregate as the batch run log — the latest push per (stage,
key), by ``max(struct(pushed_at, value))`` — runs as a stateful streaming
aggregation, so state is one row per run whatever the number of pushes, and a
push arriving hours late simply updates its run's state. The order of pushes
and their split into micro-batches cannot change the result, because the
aggregate is commutative and the tie rule is part of the struct ordering.

Each micro-batch adds the rows of the runs that it changed, in a folder of its own, so
its cost follows the new pushes and not the length of the log; the newest rows of a run
count. Progress and state live in the checkpoint location, so a restart neither loses
nor repeats pushes; replaying an unfinished batch rewrites that batch's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizreg.operators.runlog import RUN_LOG_COLUMNS, latest_by_run, stage_rows
from bizreg.streaming.landing_stream import BATCH_COLUMN, MAX_FILE_AGE

PUSH_SCHEMA = "run_id bigint, task string, key string, value string, pushed_at timestamp_ntz"


def read_push_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Metric pushes landing as Parquet files in ``folder``, read as a stream."""
    reader = spark.readStream.schema(PUSH_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_run_log_stream(pushes: DataFrame, table_path: str, checkpoint_location: str,
                         available_now: bool = True, processing_time: str | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Starts maintaining the run log table at ``table_path`` from a streaming push DataFrame.

    ``state_partitions`` sets how many partitions hold the aggregation state
    (the session's shuffle partitions otherwise). It is fixed when a checkpoint
    is first created; later restarts keep the recorded value.
    """
    spark = pushes.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return _start(pushes, table_path, checkpoint_location, available_now, processing_time)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _start(pushes: DataFrame, table_path: str, checkpoint_location: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    state = latest_by_run(pushes)

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = stage_rows(batch).select(*RUN_LOG_COLUMNS)
        changed.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}")

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_location)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_run_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The run log as of the last batch: one row per run and stage."""
    rows = spark.read.parquet(table_path)
    newest = F.max(F.struct(BATCH_COLUMN, *RUN_LOG_COLUMNS)).alias("newest")
    return rows.groupBy("run_id", "task").agg(newest).select(*[F.col("newest")[c].alias(c) for c in RUN_LOG_COLUMNS])
