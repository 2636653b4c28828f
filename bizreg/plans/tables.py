"""Loading the registry tables from a folder of Parquet files, one file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizreg.operators.clean import clean, drop_missing
from bizreg.operators.enrich import enrich
from bizreg.layout import DEFAULT_AS_OF


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The establishment extract as the silver raw layer: 30 text columns."""
    return table(spark, base_dir, "establishments")


def clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with base, state and municipality; values as landed (no defaults filled)."""
    return drop_missing(establishments(spark, base_dir))


def silver_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(establishments(spark, base_dir))


def gold(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return enrich(silver_clean(spark, base_dir), as_of)
