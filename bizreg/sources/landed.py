"""Landed files read by path: archives and CSV files of any size, by many tasks.

A listing has one row per file: ``path`` (its name in results), ``uri`` (where it
lies), ``length`` and ``modificationTime``. It never holds contents. Files are cut
into pieces and each piece is read by a task of its own, as a stream:

* An archive gives one piece per member, found in the directory at its end.
* A large CSV file gives one piece per byte range. A line break may stand inside
  quotes, so a first pass counts the quotes of every range; the sums over the ranges
  before it tell whether a range starts inside quotes, and so where its first record
  starts and which number it has. A file with a quote in the middle of an unquoted
  field doesn't follow that rule and is read as one piece.

Results don't depend on how files are cut.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.layout import ESTABLISHMENT_COLUMNS, LANDING_DELIMITER, LANDING_ENCODING
from bizreg.session import materialize
from bizreg.sources import files as reading
from bizreg.sources.landing import EXPAND_BATCH_ROWS, expanded_schema

# The reading helpers travel with the task, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(reading)

LISTING = ("path", "uri", "length", "modificationTime")
# Bytes of a CSV file that one task reads.
SPLIT_BYTES = 64 << 20
# Tasks that read pieces; beyond as many pieces, a task reads several.
MOST_TASKS = 20_000


def list_landed(spark: SparkSession, root: str) -> DataFrame:
    """The listing of all files under ``root`` but empty ones; ``path`` is relative to it. No content is read."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(F.col("path").alias("uri"), "length", "modificationTime"))
    top = root.rstrip("/").split("://", 1)[-1].removeprefix("file:") + "/"
    return found.withColumn("path", F.substring_index("uri", top, -1)).select(*LISTING)


def _spread(pieces: DataFrame, *by: str) -> DataFrame:
    """``pieces``, computed once and dealt out so that each goes to a task of its own."""
    pieces = materialize(pieces)
    return pieces.repartitionByRange(max(1, min(pieces.count(), MOST_TASKS)), *by)


def archive_members(files: DataFrame) -> DataFrame:
    """Every member that the '.zip' files of a listing name, in directory order.

    ``member_no`` counts from 1. An archive without members gives one row with
    ``member_no`` 0, and ``error`` if its directory can't be read. The other columns
    of the listing are carried along.
    """
    listing = files.where(F.col("path").endswith(".zip"))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _, row in pdf.iterrows():
                found = pd.DataFrame(reading.archive_directory(row["uri"]), columns=reading.Member._fields)
                for c in pdf.columns:
                    found[c] = row[c]
                yield found.astype({"size_bytes": "Int64"})

    schema = "member_no int, member string, size_bytes long, error string"
    return listing.mapInPandas(look, f"{schema}, {', '.join(f'`{n}` {t}' for n, t in listing.dtypes)}")


def checked_members(files: DataFrame) -> DataFrame:
    """``archive_members`` with their ``state``: 'ok' if a member unpacks to its listed size and
    checksum, else 'damaged'; 'empty' for an archive without members, 'unreadable' for one that
    can't be opened."""
    members = _spread(archive_members(files), "path", "member_no")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for i in range(len(pdf)):
                row = pdf.iloc[i:i + 1].copy()
                no, uri = int(row["member_no"].iat[0]), row["uri"].iat[0]
                alone = "empty" if pd.isna(row["error"].iat[0]) else "unreadable"
                row["state"] = alone if no == 0 else "ok" if reading.unpacks(uri, no) else "damaged"
                yield row

    return members.mapInPandas(check, T.StructType([*members.schema, T.StructField("state", T.StringType())]))


def _csv_pieces(files: DataFrame, split_bytes: int, delimiter: str) -> DataFrame:
    """(path, uri, start, stop, first_no): byte ranges of CSV files that start and end at records."""
    whole = files.where(F.col("path").endswith(".csv")).select("path", "uri", "length")

    def alone(csv: DataFrame) -> DataFrame:
        return csv.select("path", "uri", F.lit(0).alias("start"), F.col("length").alias("stop"), F.lit(1).alias("first_no"))

    if not whole.where(F.col("length") > split_bytes).limit(1).count():
        return alone(whole)
    ranges = whole.where(F.col("length") > split_bytes).withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _, row in pdf.iterrows():
                found = reading.scan_quotes(row["uri"], row["start"], min(row["start"] + split_bytes, row["length"]), delimiter)
                out = pd.DataFrame([row])
                out["turns"] = int(found.turns)
                for name in ("cut", "ends_before", "ends", "stray"):
                    out[name] = [list(getattr(found, name))]
                yield out

    counted = _spread(ranges, "path", "start").mapInPandas(
        scan, "path string, uri string, length long, start long, turns int, cut array<long>, ends_before array<long>, "
              "ends array<long>, stray array<boolean>")
    order = Window.partitionBy("path", "uri").orderBy("start")
    earlier, later, all_ranges = (order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing),
                                  Window.partitionBy("path", "uri"))
    inside = F.coalesce(F.sum("turns").over(earlier), F.lit(0)) % 2
    known = counted.withColumn("inside", inside).select(
        "path", "uri", "length", "start", *[F.get(c, F.col("inside").cast("int")).alias(c) for c in ("cut", "ends_before", "ends", "stray")])
    placed = materialize(
        known.withColumn("odd", F.max("stray").over(all_ranges))
        .withColumn("ended", F.coalesce(F.sum("ends").over(earlier), F.lit(0)))
        # The first range also holds the file's first record.
        .withColumn("begin", F.when(F.col("start") == 0, 0).otherwise(F.col("cut")))
        .withColumn("first_no", F.when(F.col("start") == 0, 1).otherwise(F.col("ended") + F.col("ends_before") + 1))
        .withColumn("stop", F.coalesce(F.first("begin", ignorenulls=True).over(later), "length"))
    )
    cut = placed.where("not odd and begin < stop").select("path", "uri", F.col("begin").alias("start"), "stop", "first_no")
    return cut.unionByName(alone(placed.where("odd and start = 0"))).unionByName(alone(whole.where(F.col("length") <= split_bytes)))


def read_landed(files: DataFrame, names: Sequence[str] = ESTABLISHMENT_COLUMNS, encoding: str = LANDING_ENCODING,
                delimiter: str = LANDING_DELIMITER, member_pattern: str = "", split_bytes: int = SPLIT_BYTES,
                batch_rows: int = EXPAND_BATCH_ROWS) -> DataFrame:
    """Every CSV record of the listed '.csv' files and of the members of the '.zip' files.

    Columns as :func:`bizreg.sources.landing.expand_landing` gives them. A member is
    unpacked once, so damage shows only at its end: its records are then followed by a row
    with ``error``, and :func:`sound_records` leaves them out.
    """
    members = archive_members(files.select("path", "uri"))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf[[no == 0 or reading.wanted_member(name, member_pattern) for no, name in zip(pdf["member_no"], pdf["member"])]]

    nothing = F.lit(None).cast("long")
    pieces = members.mapInPandas(pick, members.schema).select(
        "path", "uri", "member_no", F.when(F.col("member_no") == 0, F.coalesce("error", F.lit("empty archive"))).alias("error"),
        nothing.alias("start"), nothing.alias("stop"), nothing.alias("first_no"),
    ).unionByName(_csv_pieces(files, split_bytes, delimiter), allowMissingColumns=True)
    names = list(names)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                if not pd.isna(row.error):
                    yield reading.error_frame(row.path, row.error, names)
                elif pd.isna(row.start):
                    yield from reading.member_records(row.path, row.uri, int(row.member_no), names, encoding, batch_rows, delimiter)
                else:
                    yield from reading.range_records(row.path, row.uri, int(row.start), int(row.stop), int(row.first_no), names,
                                                     encoding, batch_rows, delimiter)

    return _spread(pieces, "path", "member_no", "start").mapInPandas(read, expanded_schema(names))


def sound_records(expanded: DataFrame) -> DataFrame:
    """The records of ``read_landed``, stored before, without those of damaged members."""
    damaged = expanded.where("error is not null and member is not null").select("path", "member")
    return expanded.where("record_no is not null").join(damaged, ["path", "member"], "left_anti")
