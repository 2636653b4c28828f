"""Prepares a text corpus for training: language, repeated passages, near copies, benchmark leaks, tokens.

Each stage takes (spark, docs, tables_folder) and returns what it keeps, with the
columns of ``documents``; the last returns the encoded texts. Stages tell rows apart by
a key of their own, as a doc_id may be missing or occur twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.llm.benchmark_leaks import find_leaks
from bizreg.llm.jobs import piece_model
from bizreg.llm.language import UNKNOWN, learn_languages, with_language
from bizreg.llm.links import stored
from bizreg.llm.near_duplicates import near_duplicate_groups
from bizreg.llm.pieces import encode_texts
from bizreg.llm.repeated_lines import remove_repeated_lines
from bizreg.plans.tables import table


ROW = "_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key per row, stored so that it stays the same however often it is read."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()))


def in_known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents in which no language can be told, and names the language of those without one.

    If no document has a language to learn from, all are kept as they are.
    """
    languages = learn_languages(docs, F.lit(True))
    if not languages:
        return docs
    told = with_language(docs, languages).where(F.col("lang_pred") != UNKNOWN)
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts passages that stand earlier in the corpus, and drops documents of which nothing is left."""
    cut = remove_repeated_lines(docs).where("n_removed = 0 or n_removed < n_lines")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest doc_id."""
    rows = _keyed(docs)
    groups = near_duplicate_groups(rows, ROW).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).getField(ROW)
    kept = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(first.alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    rows = _keyed(docs)
    leaks = find_leaks(rows, table(spark, base_dir, "benchmark"), ROW).where(F.size("items") > 0)
    return rows.join(leaks.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of each document, and the text they decode to."""
    return encode_texts(docs, piece_model())


STAGES = [
    ("language", in_known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", without_benchmark_items),
    ("encode", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs = table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
