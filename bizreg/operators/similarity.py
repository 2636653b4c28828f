"""Near-duplicate trade names by MinHash locality-sensitive hashing.

Names are normalised (trimmed, blanks collapsed, upper-cased, accents folded)
and reduced to distinct values, so exact copies collapse first. Each distinct
name gets a MinHash signature over its character trigrams, computed with
built-in hash and array functions (no Python). Signatures are cut into bands.
Names are near copies when they agree on a whole band, and groups are the
connected components of names and bands, so no pair of names is ever compared.
Longer bands are stricter: with six hashes in each of five bands, names whose
trigrams are 90% alike meet with a chance of 96%, and those half alike with 8%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.functions.registry import normalized_text
from bizreg.operators.graph import connected_components

# Accented capitals and their plain letters, for folding accents before comparing names.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCN"


def folded_name(c: str | Column) -> Column:
    return F.translate(normalized_text(c), ACCENTED, PLAIN)


def trigrams(name: Column) -> Column:
    """Character trigrams of ' name ' (padded so short names still have some)."""
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    n = F.greatest(F.length(padded) - 2, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(padded, i, 3)))


def minhash_signatures(names: DataFrame, name: str, num_hashes: int) -> DataFrame:
    """(name, sig): per name, the minimum of each of ``num_hashes`` seeded hashes over its trigrams.

    Trigrams are exploded to rows and hashed with generated code, and the
    minima are a hash aggregate by name. When ``names`` is already partitioned
    by name (it comes out of a grouping on it), that aggregate needs no shuffle.
    """
    grams = names.select(name, F.explode(trigrams(F.col(name))).alias("_g"))
    mins = grams.groupBy(name).agg(*[F.min(F.xxhash64(F.col("_g"), F.lit(j))).alias(f"_h{j}")
                                     for j in range(num_hashes)])
    return mins.select(name, F.array(*[F.col(f"_h{j}") for j in range(num_hashes)]).alias("sig"))


def near_duplicate_names(df: DataFrame, column: str = "NOME_FANTASIA", num_hashes: int = 30, bands: int = 5) -> DataFrame:
    """Groups of distinct normalised names that are near copies of each other.

    One row per name in a group of two or more names: ``group_id`` (the
    group's smallest name), ``trade_name``, ``establishments`` (rows with that
    name), ``group_names`` and ``group_establishments``.
    """
    rows_per = num_hashes // bands
    names = (
        df.select(folded_name(column).alias("trade_name"))
        .where(F.col("trade_name").isNotNull())
        .groupBy("trade_name")
        .agg(F.count(F.lit(1)).alias("establishments"))
    )
    signed = minhash_signatures(names, "trade_name", num_hashes)
    band = F.explode(F.array(*[F.xxhash64(F.lit(b), F.slice("sig", b * rows_per + 1, rows_per)) for b in range(bands)]))
    pairs = signed.select(F.col("trade_name").alias("member"), band.alias("key"))
    comps = connected_components(pairs)
    grouped = comps.join(names, comps["member"] == names["trade_name"]).select(
        F.col("component").alias("group_id"), "trade_name", "establishments"
    )
    totals = grouped.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_names"), F.sum("establishments").cast("bigint").alias("group_establishments")
    )
    return grouped.join(totals, "group_id").where(F.col("group_names") >= 2)
