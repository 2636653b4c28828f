"""Continuous ingest of landed archives and CSV files into the silver raw layer.

Landed files are read with a binary-file stream source, oldest modification
time first; the source's checkpoint records which files each micro-batch
took, so after a restart no file is skipped or read twice. Each micro-batch
expands its files once into a bronze partition of its own, then derives the
silver raw rows and the list of unreadable archives from it. Every partition
is a folder of the batch's own, so replaying an unfinished batch after a
failure replaces its own output rather than appending a second copy. Files may
arrive with any modification time: none is too old to be taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bizreg.layout import ESTABLISHMENT_COLUMNS
from bizreg.sources.landing import expand_landing, expanded_schema, landed_records, unreadable_archives

BATCH_COLUMN = "ingest_batch"
# Spark skips files older than this, counted from the newest one it has seen.
MAX_FILE_AGE = "36500d"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_landing_stream(spark: SparkSession, folder_glob: str, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Landed files under ``folder_glob`` (a path or glob), as a binary-file stream, oldest first.

    A micro-batch takes so many files, or files of so many bytes in all (at least one file), or
    everything that has landed. Each batch has a fixed cost, so where many small files may land,
    limit the bytes: then the number of batches follows the data, not the number of files.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("latestFirst", "false").option(
        "maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(folder_glob)


def _write_partition(df: DataFrame, path: str, batch_id: int) -> str:
    """Writes the batch's own partition folder and returns its path."""
    folder = f"{path}/{BATCH_COLUMN}={batch_id}"
    df.write.mode("overwrite").parquet(folder)
    return folder


def start_landing_ingest(files: DataFrame, root: str, checkpoint_location: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Starts ingesting a stream of landed files into ``root``/silver_raw (and bronze, unreadable)."""
    bronze = f"{root.rstrip('/')}/bronze"
    silver = f"{root.rstrip('/')}/silver_raw"
    unreadable = f"{root.rstrip('/')}/unreadable_archives"
    spark = files.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        expanded = spark.read.schema(expanded_schema()).parquet(_write_partition(expand_landing(batch), bronze, batch_id))
        _write_partition(landed_records(expanded).select(*ESTABLISHMENT_COLUMNS), silver, batch_id)
        _write_partition(unreadable_archives(expanded), unreadable, batch_id)

    writer = files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_location)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_silver_raw(spark: SparkSession, root: str) -> DataFrame:
    """The ingested silver raw layer: the 30 layout columns of every batch so far."""
    return spark.read.parquet(f"{root.rstrip('/')}/silver_raw").select(*ESTABLISHMENT_COLUMNS)
