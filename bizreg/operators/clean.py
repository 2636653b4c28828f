"""Cleaning: name the positional columns, drop unplaceable rows, fill defaults.

Only NULL counts as missing: empty and blank strings are data and are kept
unchanged. The drop is written with ``isNotNull`` so that it is pushed down to
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.layout import ESTABLISHMENT_COLUMNS, FILL_DEFAULTS, REQUIRED_COLUMNS


def name_columns(df: DataFrame, names: Sequence[str] = ESTABLISHMENT_COLUMNS) -> DataFrame:
    """Names columns by position; fails when the width differs from the names."""
    if len(df.columns) != len(names):
        raise ValueError(f"layout has {len(names)} names but the data has {len(df.columns)} columns")
    return df.toDF(*names)


def has_required(required: Iterable[str] = REQUIRED_COLUMNS) -> Column:
    cond = None
    for c in required:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def drop_missing(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keeps rows whose required columns are all non-NULL; repeats stay repeated."""
    return df.where(has_required(required))


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = FILL_DEFAULTS) -> DataFrame:
    """Replaces NULL with the column's text default; other values are untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def clean(df: DataFrame) -> DataFrame:
    """Silver raw to silver clean: drop rows without base, state or municipality, then fill."""
    return fill_defaults(drop_missing(df))


def missing_required(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Comma-joined names of the required columns that are NULL, in order."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])


def quarantine(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The rows cleaning drops, unchanged, with the required fields they lack."""
    cond = None
    for c in required:
        term = F.col(c).isNull()
        cond = term if cond is None else cond | term
    return df.where(cond).withColumn("missing", missing_required(required))
