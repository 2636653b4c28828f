"""Landed files: listing, archive expansion and CSV reading.

Input is a binary-file listing — ``path``, ``modificationTime``, ``length``,
``content`` — exactly what ``spark.read.format("binaryFile")`` returns, so the
same operators run on a landing folder or on a table holding such a listing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.layout import ESTABLISHMENT_COLUMNS, LANDING_DELIMITER, LANDING_ENCODING
from bizreg.session import materialize
from bizreg.sources import records
from bizreg.sources.records import META_COLUMNS, expand_file

# The per-file helper travels with the task, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(records)

# Records per Arrow batch handed back to Spark by the expansion.
EXPAND_BATCH_ROWS = 20_000


def read_landing_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """A binary-file listing of everything under ``root``, recursively."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root)


def _suffix_kind() -> F.Column:
    p = F.col("path")
    return F.when(p.endswith(".zip"), F.lit("zip")).when(p.endswith(".csv"), F.lit("csv"))


def landing_inventory(files: DataFrame) -> DataFrame:
    """Landed archives and CSV files with kind, size and time; content is never read."""
    return (
        files.select("path", _suffix_kind().alias("kind"), "length",
                     F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"))
        .where(F.col("kind").isNotNull())
    )


def list_landing(files: DataFrame, suffix: str) -> DataFrame:
    """Paths and sizes of landed files with the given suffix."""
    return files.where(F.col("path").endswith(suffix)).select("path", "length")


def expanded_schema(names: Sequence[str] = ESTABLISHMENT_COLUMNS) -> T.StructType:
    fields = [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("field_count", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
    fields += [T.StructField(n, T.StringType()) for n in names]
    return T.StructType(fields)


def expand_landing(files: DataFrame, names: Sequence[str] = ESTABLISHMENT_COLUMNS,
                   encoding: str = LANDING_ENCODING, kinds: Sequence[str] = ("zip", "csv"),
                   spread: bool = False, batch_rows: int = EXPAND_BATCH_ROWS,
                   carry: Sequence[str] = (), delimiter: str = LANDING_DELIMITER, member_pattern: str = "") -> DataFrame:
    """Every CSV record of every landed '.csv' file and of every member of every '.zip'.

    Output: ``path``, ``member``, ``record_no`` (1-based within the member or
    file), ``field_count`` (fields the record really had), ``error`` (set only
    on the one row emitted for an archive that cannot be opened), then the
    layout columns as text; empty fields are NULL, nothing is trimmed. A file or
    member without records gives one row whose ``record_no`` is NULL. Members of
    archives are read only where their name matches ``member_pattern``.

    Only ``path``, ``content`` and the ``carry`` columns (copied from the file's
    listing row onto each of its records) are read. Each file is read whole by
    one task, since an archive cannot be split. A binary-file scan already puts
    large files in splits of their own, so by default nothing is shuffled; with
    ``spread`` the listing is hash-partitioned by path first, for listings that
    arrive packed into few partitions (a table of many files per row group).
    """
    p = F.col("path")
    wanted = None
    for k in kinds:
        term = p.endswith("." + k)
        wanted = term if wanted is None else wanted | term
    carry = [c for c in carry if c not in ("path", "content")]
    listing = files.where(wanted).select("path", "content", *carry)
    if spread:
        listing = listing.repartition(p)
    names = list(names)
    schema = expanded_schema(names)
    for c in carry:
        schema = schema.add(listing.schema[c])

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for i in range(len(pdf)):
                path, content = pdf["path"].iat[i], pdf["content"].iat[i]
                for out in expand_file(path, bytes(content), names, encoding, batch_rows, delimiter, member_pattern):
                    for c in carry:
                        out[c] = pdf[c].iat[i]
                    yield out

    return listing.mapInPandas(expand, schema)


def landed_records(expanded: DataFrame) -> DataFrame:
    """The records among expanded rows: neither unreadable archives nor sources without a record."""
    return expanded.where(F.col("record_no").isNotNull())


def unreadable_archives(expanded: DataFrame) -> DataFrame:
    return expanded.where(F.col("error").isNotNull()).select("path", "error")


def malformed_lines(expanded: DataFrame, width: int = len(ESTABLISHMENT_COLUMNS)) -> DataFrame:
    return landed_records(expanded).where(F.col("field_count") != width).select(
        "path", "member", "record_no", "field_count"
    )


def read_raw_csv(spark: SparkSession, path: str | list[str], names: Sequence[str] = ESTABLISHMENT_COLUMNS,
                 sep: str = LANDING_DELIMITER, encoding: str = LANDING_ENCODING,
                 quoted_multiline: bool = True) -> DataFrame:
    """Headerless CSV with every field as text, so codes keep their leading zeros.

    ``quoted_multiline`` reads doubled quotes and line breaks inside quotes
    correctly; it makes each file a single split, so turn it off for large
    files known to be free of them.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    reader = spark.read.schema(schema).option("header", "false").option("sep", sep).option("encoding", encoding)
    if quoted_multiline:
        reader = reader.option("multiLine", "true").option("escape", '"')
    return reader.csv(path)


def read_inferred_csv(spark: SparkSession, path: str | list[str], sep: str = LANDING_DELIMITER,
                      encoding: str = LANDING_ENCODING) -> DataFrame:
    """Headerless CSV with column types inferred from the data (one extra pass)."""
    return (
        spark.read.option("header", "false").option("inferSchema", "true").option("sep", sep)
        .option("encoding", encoding).option("multiLine", "true").option("escape", '"').csv(path)
    )


_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def infer_column_types(df: DataFrame) -> DataFrame:
    """Types text columns from their values, as CSV inference would: a column whose
    non-NULL values are all integers becomes bigint, all decimals double, else it stays
    text. One aggregate pass decides, then a projection casts."""
    cols = df.columns
    aggs = []
    for c in cols:
        v = F.col(f"`{c}`")
        aggs.append(F.count_if(v.isNotNull() & ~(v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull()))
                    .alias(f"{c}__not_int"))
        aggs.append(F.count_if(v.isNotNull() & ~v.rlike(_DECIMAL)).alias(f"{c}__not_dec"))
    flags = df.agg(*aggs).first()
    out = []
    for c in cols:
        v = F.col(f"`{c}`")
        if flags[f"{c}__not_int"] == 0:
            out.append(v.try_cast("bigint").alias(c))
        elif flags[f"{c}__not_dec"] == 0:
            out.append(v.try_cast("double").alias(c))
        else:
            out.append(v.alias(c))
    return df.select(*out)


def bronze_inferred_table(files: DataFrame, width: int = len(ESTABLISHMENT_COLUMNS),
                          spread: bool = False) -> DataFrame:
    """The landed records as a positional table (_c0, _c1, ...) with inferred column types.

    Leading zeros of codes are lost wherever a column reads as numbers, as in any
    type-inferring CSV reader; the named silver layers keep them as text. The
    records are materialized once, so inference and output do not both expand
    the archives.
    """
    expanded = landed_records(expand_landing(files, spread=spread))
    positional = expanded.select(*[F.col(n).alias(f"_c{i}") for i, n in enumerate(ESTABLISHMENT_COLUMNS[:width])])
    return infer_column_types(materialize(positional))


__all__ = [
    "META_COLUMNS",
    "bronze_inferred_table",
    "expand_landing",
    "expanded_schema",
    "infer_column_types",
    "landed_records",
    "landing_inventory",
    "list_landing",
    "malformed_lines",
    "read_inferred_csv",
    "read_landing_files",
    "read_raw_csv",
    "unreadable_archives",
]
