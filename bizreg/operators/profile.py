"""Profiling of any layer, in one scan.

All per-column statistics of a table are gathered by one wide aggregate and
then reshaped into a row per column with ``inline``; column types come from the
schema and cost no scan. Exact distinct counts use a long (column, value)
layout so each column's values are pre-aggregated map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.functions.registry import to_mib
from bizreg.layout import FILL_DEFAULTS, REQUIRED_COLUMNS
from bizreg.operators.clean import has_required

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of integer, long, float or double type (matched by class, not by name)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def select_numeric(df: DataFrame) -> DataFrame:
    return df.select(*numeric_columns(df))


def rows_missing(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Column count aside, each column's position and type name; built from the schema, no scan."""
    rows = [(f.name, i, str(f.dataType)) for i, f in enumerate(df.schema.fields, start=1)]
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, data_type string")


def profile(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table profile (rows, columns, printed MiB) and the per-column profile, one scan each."""
    return profile_table(df), profile_columns(df)


def _printed_width(field: T.StructField) -> Column:
    """Characters of one value as Python prints it inside a Row."""
    c = F.col(field.name)
    dt = field.dataType
    if isinstance(dt, T.StringType):
        w = F.length(c) + 2
    elif isinstance(dt, T.DateType):
        w = (F.lit(19) + F.length(F.year(c).cast("string")) + F.length(F.month(c).cast("string"))
             + F.length(F.dayofmonth(c).cast("string")))
    elif isinstance(dt, T.BooleanType):
        w = F.when(c, F.lit(4)).when(~c, F.lit(5))
    else:
        w = F.length(c.cast("string"))
    return F.coalesce(w, F.lit(4))


def printed_row_length(df: DataFrame) -> Column:
    """Length of ``str(Row(...))``: 5 + 2(n-1) + the sum of len(name) + 1 + value width."""
    fields = df.schema.fields
    fixed = 5 + 2 * (len(fields) - 1) + sum(len(f.name) + 1 for f in fields)
    total = F.lit(fixed)
    for f in fields:
        total = total + _printed_width(f)
    return total


def approx_size(df: DataFrame) -> DataFrame:
    """Total printed characters of all rows, and that count in MiB."""
    return df.agg(F.sum(printed_row_length(df)).cast("bigint").alias("chars")).withColumn("mib", to_mib("chars"))


def profile_table(df: DataFrame) -> DataFrame:
    """One row: row count, column count and approximate printed size in MiB."""
    return df.agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.sum(printed_row_length(df)).alias("chars"),
    ).select(
        "total_registros",
        F.lit(len(df.columns)).cast("int").alias("total_colunas"),
        F.coalesce(to_mib("chars"), F.lit(0.0)).cast("double").alias("tamanho_mb_aprox"),
    )


def _numeric_aggs(name: str) -> list[Column]:
    c = F.col(name).cast("double")
    return [
        F.count(c).alias(f"{name}__n"),
        F.avg(c).alias(f"{name}__mean"),
        F.stddev_samp(c).alias(f"{name}__stddev"),
        F.min(c).alias(f"{name}__min"),
        F.max(c).alias(f"{name}__max"),
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, type name, NULL count and, for numeric columns,
    count, mean, sample standard deviation, min and max."""
    fields = df.schema.fields
    numeric = set(numeric_columns(df))
    aggs = [F.count_if(F.col(f.name).isNull()).alias(f"{f.name}__nulls") for f in fields]
    for f in fields:
        if f.name in numeric:
            aggs.extend(_numeric_aggs(f.name))
    wide = df.agg(*aggs)
    null_double = F.lit(None).cast("double")
    rows = []
    for i, f in enumerate(fields, start=1):
        if f.name in numeric:
            stats = [F.col(f"`{f.name}__{s}`") for s in ("n", "mean", "stddev", "min", "max")]
        else:
            stats = [F.lit(None).cast("bigint")] + [null_double] * 4
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i).alias("position"),
                F.lit(str(f.dataType)).alias("data_type"),
                F.col(f"`{f.name}__nulls`").alias("nulls"),
                stats[0].cast("bigint").alias("n"),
                stats[1].alias("mean"),
                stats[2].alias("stddev"),
                stats[3].alias("min"),
                stats[4].alias("max"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: n, mean, sample standard deviation, min and max as doubles."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    if not columns:
        schema = "column_name string, n bigint, mean double, stddev double, min double, max double"
        return df.sparkSession.createDataFrame([], schema)
    wide = df.agg(*[a for c in columns for a in _numeric_aggs(c)])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}__n`").alias("n"),
            F.col(f"`{c}__mean`").alias("mean"),
            F.col(f"`{c}__stddev`").alias("stddev"),
            F.col(f"`{c}__min`").alias("min"),
            F.col(f"`{c}__max`").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def numeric_summary(df: DataFrame) -> DataFrame:
    """The typed equivalent of ``describe()`` over the numeric columns; empty if there are none."""
    return numeric_profile(df)


def summary_by_statistic(summary: DataFrame) -> DataFrame:
    """Reshapes a numeric summary into (statistic, column_name, value) rows."""
    return summary.select(
        "column_name",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(stat).alias("statistic"), F.col(src).cast("double").alias("value"))
                    for stat, src in (("count", "n"), ("mean", "mean"), ("stddev", "stddev"), ("min", "min"),
                                      ("max", "max"))
                ]
            )
        ),
    ).select("statistic", "column_name", "value")


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column, one aggregate, reshaped to (column_name, nulls)."""
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("nulls")) for c in cols]))
    )


def layer_null_comparison(raw: DataFrame) -> DataFrame:
    """NULLs per column before and after cleaning, from one scan of the raw layer."""
    keep = has_required(REQUIRED_COLUMNS)
    aggs = []
    for c in raw.columns:
        cleaned = F.coalesce(F.col(c), F.lit(FILL_DEFAULTS[c])) if c in FILL_DEFAULTS else F.col(c)
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__raw"))
        aggs.append(F.count_if(keep & cleaned.isNull()).alias(f"{c}__clean"))
    wide = raw.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"`{c}__raw`").alias("raw_nulls"),
                        F.col(f"`{c}__clean`").alias("clean_nulls"),
                    )
                    for c in raw.columns
                ]
            )
        )
    )


def raw_column_profile(df: DataFrame) -> DataFrame:
    """Per column: NULLs, blank values, exact distinct values, shortest and longest value.

    Values are laid out long as (column, value) and counted per distinct pair
    first, so repeated values collapse map-side before the shuffle.
    """
    cols = df.columns
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                           for c in cols]))
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    out = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(v.rlike(r"^\s*$"), F.col("n"))), F.lit(0)).cast("bigint").alias("blanks"),
        F.count(v).alias("distinct_values"),
        F.min(F.length(v)).cast("int").alias("min_length"),
        F.max(F.length(v)).cast("int").alias("max_length"),
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
    return names.join(out, "column_name", "left").fillna(0, ["nulls", "blanks", "distinct_values"])
