"""Every version of every establishment record, delivery by delivery.

A history folder holds one part per delivery with only the records that are new or
changed in it, so deliveries are added, one or many at once, without touching earlier parts. To find changes, only
identifiers and digests of earlier records are read. A version's number and end follow from
the versions after it and are worked out when the history is read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizreg.functions.registry import full_identifier
from bizreg.layout import ESTABLISHMENT_COLUMNS
from bizreg.operators.clean import clean
from bizreg.operators.current import latest_by
from bizreg.session import scratch_path
from bizreg.sources.layers import write_observed

#: Which of a delivery's records of an establishment counts: the one that comes last.
PLACE = ("path", "member", "record_no")
_COLUMNS = ("CNPJ_COMPLETO", "valid_from", "digest", *ESTABLISHMENT_COLUMNS)
_SCHEMA = "CNPJ_COMPLETO string, valid_from timestamp_ntz, digest binary, " + ", ".join(f"{c} string" for c in ESTABLISHMENT_COLUMNS)


def _digest() -> Column:
    """A digest of the layout columns that tells NULL from every text: a text's length stands before it."""
    parts = [F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-")) for c in ESTABLISHMENT_COLUMNS]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def delivered(records: DataFrame, *by: str) -> DataFrame:
    """The one cleaned record per establishment that counts of a delivery's ``records``; ``by`` tells several deliveries apart."""
    whole = clean(records).withColumn("CNPJ_COMPLETO", full_identifier()).where(F.length("CNPJ_COMPLETO") == 14)
    return latest_by(whole, F.struct("CNPJ_COMPLETO", *by), [F.col(c) for c in PLACE], ("CNPJ_COMPLETO", *by, *ESTABLISHMENT_COLUMNS))


class EstablishmentHistory:
    """The history under ``root``. Deliveries are added in order of their time; adding one again changes nothing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def start(self, rows: DataFrame) -> None:
        """Begins an empty history with one row per establishment (CNPJ_COMPLETO and the layout columns), valid since ever."""
        first = rows.withColumns({"valid_from": F.lit(None).cast("timestamp_ntz"), "digest": _digest()}).select(*_COLUMNS)
        write_observed(first, f"{self.root}/delivery=start")

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(f"{_SCHEMA}, delivery string").parquet(self.root)

    def add(self, delivery: DataFrame, at: _dt.datetime) -> int:
        """Adds a delivery (one record per establishment) that landed ``at``; returns how many are new or changed."""
        name = at.isoformat().replace(":", "")
        parts = self._parts()
        if parts.where((F.col("valid_from") > F.lit(at).cast("timestamp_ntz")) & (F.col("delivery") != name)).limit(1).count():
            if not parts.where(F.col("delivery") == name).limit(1).count():
                raise ValueError(f"deliveries after {at} are in the history already")
        before = F.col("valid_from").isNull() | (F.col("valid_from") < F.lit(at).cast("timestamp_ntz"))
        known = parts.where(before).groupBy("CNPJ_COMPLETO").agg(F.max(F.struct("valid_from", "digest")).getField("digest").alias("known"))
        changed = (
            delivery.withColumns({"valid_from": F.lit(at).cast("timestamp_ntz"), "digest": _digest()})
            .join(known, "CNPJ_COMPLETO", "left").where(~F.col("digest").eqNullSafe(F.col("known"))).select(*_COLUMNS))
        # Written beside the history first: the part it replaces may be one that it reads.
        return write_observed(changed.checkpoint(), f"{self.root}/delivery={name}").rows

    def _stored(self, df: DataFrame) -> DataFrame:
        """``df`` written once and read back; planning a checkpoint of so many derived columns takes minutes."""
        path = scratch_path(self.spark, "versions")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def add_all(self, deliveries: DataFrame) -> int:
        """Adds any number of deliveries in one pass: one record per establishment and ``landed_at``.

        Each record is compared with the one before it, in these deliveries or in the history.
        The result is that of adding them one by one. Returns how many records are new or changed.
        """
        micros = F.date_format("landed_at", ".SSSSSS")
        name = F.concat(F.date_format("landed_at", "yyyy-MM-dd'T'HHmmss"), F.when(micros == ".000000", "").otherwise(micros))
        new = deliveries.withColumns({"valid_from": F.col("landed_at").cast("timestamp_ntz"), "digest": _digest(), "delivery": name})
        new = self._stored(new.select(*_COLUMNS, "delivery"))
        times = self._stored(new.select("delivery", "valid_from").distinct())
        parts = self._parts()
        held = parts.where("valid_from is not null").select("delivery", "valid_from").distinct()
        first = times.join(held, "delivery", "left_anti").agg(F.min("valid_from")).first()[0]
        last = held.join(times, "delivery", "left_anti").agg(F.max("valid_from")).first()[0]
        if first and last and first < last:
            raise ValueError(f"deliveries after {first} are in the history already")
        earlier = parts.join(times, "delivery", "left_anti").select("CNPJ_COMPLETO", "valid_from", "digest")
        order = Window.partitionBy("CNPJ_COMPLETO").orderBy(F.col("valid_from").asc_nulls_first())
        changed = (
            new.unionByName(earlier, allowMissingColumns=True)
            .withColumn("known", F.lag("digest").over(order))
            .where(F.col("delivery").isNotNull() & ~F.col("digest").eqNullSafe(F.col("known"))).select(*_COLUMNS, "delivery"))
        # Written beside the history first: the parts it replaces may be among those that it reads.
        changed = self._stored(changed)
        (changed.hint("rebalance", F.col("delivery")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("delivery").parquet(self.root))
        return changed.count()

    def read(self, as_of: _dt.datetime | None = None) -> DataFrame:
        """All versions with ``version``, ``valid_from`` and ``valid_to``; with ``as_of`` only those valid then."""
        order = Window.partitionBy("CNPJ_COMPLETO").orderBy(F.col("valid_from").asc_nulls_first())
        versions = self._parts().select(
            "CNPJ_COMPLETO", F.row_number().over(order).alias("version"), "valid_from",
            F.lead("valid_from").over(order).alias("valid_to"), *ESTABLISHMENT_COLUMNS)
        if as_of is None:
            return versions
        at = F.lit(as_of).cast("timestamp_ntz")
        return versions.where(F.coalesce(F.col("valid_from") <= at, F.lit(True)) & F.coalesce(F.col("valid_to") > at, F.lit(True)))
