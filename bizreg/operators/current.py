"""One current row per establishment identity, and upserting new records into gold.

The winner of each identity is found with a single ``max`` over a struct whose
leading fields are the ordering keys and whose trailing fields are the raw row:
a map-side-combined aggregate, so an identity repeated in a third of all rows
is reduced in every task before anything is shuffled, and no group is ever
sorted or collected whole. Struct comparison puts NULL fields lowest, which is
the ordering wanted for unreadable dates and missing values.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.functions.registry import full_identifier, parse_compact_date
from bizreg.layout import DEFAULT_AS_OF, ESTABLISHMENT_COLUMNS, GOLD_COLUMNS
from bizreg.operators.clean import clean, drop_missing
from bizreg.operators.enrich import enrich


def latest_by(df: DataFrame, key: Column, order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """Per key, the payload columns of the row with the greatest ``order`` tuple."""
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c).alias(c) for c in payload])).alias("_best")
    return df.groupBy(key.alias("_key")).agg(best).select(*[F.col("_best")[c].alias(c) for c in payload])


def current_state(raw: DataFrame, as_of: _dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """One gold row per 14-character identity: the latest status date wins, then the
    greatest status code, then the greatest raw row (layout order, NULL lowest)."""
    rows = drop_missing(raw).withColumn("_id", full_identifier()).where(F.length("_id") == 14)
    order = [parse_compact_date("DATA_SITUACAO_CADASTRAL"), F.col("SITUACAO_CADASTRAL")]  # the row itself follows
    winners = latest_by(rows, F.col("_id"), order, ESTABLISHMENT_COLUMNS)
    return enrich(clean(winners), as_of).select(*GOLD_COLUMNS)


def merge_into_gold(gold: DataFrame, new_records: DataFrame, as_of: _dt.date | str | None = DEFAULT_AS_OF,
                    order_columns: Sequence[str] = ("modificationTime", "path", "member", "record_no")) -> DataFrame:
    """Upserts landed records into gold by full identifier.

    ``new_records`` holds the layout columns plus ``order_columns`` that rank
    records of equal status date (file time, path, member, record position).
    Per identity the latest status date wins, then the latest of
    ``order_columns``. Gold rows of identities not in the new records are kept
    unchanged, repeats included; each new identity contributes its one winner.
    Merging the same records again yields the same table.
    """
    upserts = upsert_rows(new_records, as_of, order_columns)
    kept = gold.join(upserts.select("CNPJ_COMPLETO"), "CNPJ_COMPLETO", "left_anti").select(*GOLD_COLUMNS)
    return kept.unionByName(upserts)


def upsert_rows(new_records: DataFrame, as_of: _dt.date | str | None = DEFAULT_AS_OF,
                order_columns: Sequence[str] = ("modificationTime", "path", "member", "record_no")) -> DataFrame:
    """The one winning gold row per identity among newly landed records."""
    fresh = drop_missing(new_records).withColumn("_id", full_identifier())
    order = [parse_compact_date("DATA_SITUACAO_CADASTRAL")] + [F.col(c) for c in order_columns]
    winners = latest_by(fresh, F.col("_id"), order, ESTABLISHMENT_COLUMNS)
    return enrich(clean(winners), as_of).select(*GOLD_COLUMNS)


BUCKET_COLUMN = "id_bucket"


def identity_bucket(buckets: int) -> Column:
    """The gold layer's storage bucket of an identity: a stable hash of CNPJ_COMPLETO."""
    return F.pmod(F.xxhash64(F.col("CNPJ_COMPLETO")), F.lit(buckets)).cast("int")


def write_bucketed_gold(gold: DataFrame, path: str, buckets: int) -> None:
    """Writes gold with one folder per identity bucket, replacing the whole layer."""
    (gold.withColumn(BUCKET_COLUMN, identity_bucket(buckets)).write.mode("overwrite")
     .partitionBy(BUCKET_COLUMN).parquet(path))


def upsert_bucketed_gold(spark, path: str, new_records: DataFrame, buckets: int,
                         as_of: _dt.date | str | None = DEFAULT_AS_OF) -> list[int]:
    """Upserts landed records into a bucketed gold layer, rewriting only the buckets they touch.

    The touched buckets (at most ``buckets`` numbers) are the only list brought
    to the driver; the old rows of those buckets are read through partition
    pruning, merged, checkpointed to the shared checkpoint folder (so the write
    never overwrites files its plan still reads) and written back with dynamic
    partition overwrite. Every other bucket is neither read nor rewritten.
    Returns the touched buckets. Running it again with the same records
    rewrites the same buckets with the same rows.
    """
    upserts = upsert_rows(new_records, as_of).withColumn(BUCKET_COLUMN, identity_bucket(buckets))
    upserts = upserts.checkpoint()
    touched = sorted(r[0] for r in upserts.select(BUCKET_COLUMN).distinct().collect())
    if not touched:
        return touched
    old = spark.read.parquet(path).where(F.col(BUCKET_COLUMN).isin(touched))
    kept = old.join(upserts.select("CNPJ_COMPLETO"), "CNPJ_COMPLETO", "left_anti")
    merged = kept.select(*GOLD_COLUMNS, BUCKET_COLUMN).unionByName(upserts.select(*GOLD_COLUMNS, BUCKET_COLUMN))
    merged = merged.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COLUMN).parquet(path))
    return touched
