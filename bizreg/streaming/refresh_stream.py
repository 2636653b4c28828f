"""The refresh as a stream: landed files flow into silver raw, silver clean and gold.

Every micro-batch writes a folder of its own in each layer, and beside them a row per layer
with what the write observed: rows, columns and non-empty partitions. A batch that is
repeated after a stop replaces its own folders, so neither records nor metrics are lost or
doubled. The stream carries only the files' names; archives and large CSV files are then
read by path, in pieces.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizreg.layout import DEFAULT_AS_OF, ESTABLISHMENT_COLUMNS, STAGES
from bizreg.operators.clean import clean
from bizreg.operators.enrich import enrich
from bizreg.sources.landed import read_landed, sound_records
from bizreg.sources.landing import unreadable_archives
from bizreg.sources.layers import layer_path, write_observed
from bizreg.streaming.landing_stream import BATCH_COLUMN

LAYERS = ("silver_raw", "silver_clean", "gold")
METRICS_SCHEMA = "task string, rows long, columns int, partitions int"


def start_refresh_stream(files: DataFrame, root: str, checkpoint_location: str, as_of: _dt.date | str | None = DEFAULT_AS_OF,
                         processing_time: str | None = None) -> StreamingQuery:
    """Starts refreshing the layers under ``root`` from a stream of landed files (see ``read_landing_stream``).

    Runs every ``processing_time``, or takes what has landed and stops. Rows of archives that
    can't be read are in ``unreadable_archives``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def part(layer: str) -> str:
            return f"{layer_path(root, layer)}/{BATCH_COLUMN}={batch_id}"

        read_landed(batch).write.mode("overwrite").parquet(part("landed"))
        rows = spark.read.parquet(part("landed"))
        unreadable_archives(rows).write.mode("overwrite").parquet(part("unreadable_archives"))
        raw = sound_records(rows).select(*ESTABLISHMENT_COLUMNS)
        metrics = []
        for task, layer, content in zip(STAGES[1:4], LAYERS, (raw, clean(raw), enrich(clean(raw), as_of))):
            stats = write_observed(content, part(layer))
            metrics.append((task, stats.rows, stats.columns, stats.partitions))
        spark.createDataFrame(metrics, METRICS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(part("metrics"))

    listing = files.select("path", F.col("path").alias("uri"), "length", "modificationTime")
    writer = listing.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_location)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_refreshed(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """A layer with the records of all batches so far."""
    return spark.read.parquet(layer_path(root, layer)).drop(BATCH_COLUMN)


def batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row per micro-batch and layer: its ``task``, ``rows``, ``columns`` and ``partitions``."""
    return spark.read.schema(f"{METRICS_SCHEMA}, {BATCH_COLUMN} long").parquet(layer_path(root, "metrics"))


def refresh_summary(metrics: DataFrame) -> DataFrame:
    """The batch metrics summed up per layer."""
    return metrics.groupBy("task").agg(
        F.sum("rows").alias("registros_processados"), F.max("columns").alias("num_cols"),
        F.count(F.lit(1)).alias("batches"), F.max("partitions").alias("num_partitions"))
