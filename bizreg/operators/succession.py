"""Closed establishments whose business seems to go on under another company."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizreg.functions.registry import normalized_email, parse_compact_date, phone_number
from bizreg.layout import CLOSED_STATUS

# Days after a closure within which a successor opens.
SUCCESSION_DAYS = 365


def successors(current: DataFrame) -> DataFrame:
    """Per closed establishment the first one to open within a year at another company with the same
    main activity and the same email or phone; ties go to the smallest identifier.

    ``current`` holds one gold row per establishment. Openings and closures of an (activity,
    contact) pair meet in blocks of a year and are walked once, latest first: a closure then takes
    the opening seen last, or the last one before it of another company if that is its own. So
    establishments that share a contact are never paired up, however many they are.
    """
    contacts = F.array_compact(F.array(F.concat(F.lit("@"), normalized_email()), F.concat(F.lit("#"), phone_number())))
    sharing = current.where("CNAE_FISCAL_PRINCIPAL is not null").select(
        F.col("CNAE_FISCAL_PRINCIPAL").alias("activity"), F.explode(contacts).alias("contact"), F.col("CNPJ_BASICO").alias("base"),
        F.col("CNPJ_COMPLETO").alias("id"), F.col("DATA_ABERTURA").alias("opened_on"),
        F.when(F.col("SITUACAO_CADASTRAL") == CLOSED_STATUS, parse_compact_date("DATA_SITUACAO_CADASTRAL")).alias("closed_on"))

    def block(day: F.Column) -> F.Column:
        return F.floor(F.unix_date(day) / (SUCCESSION_DAYS + 1))

    opened = sharing.where("opened_on is not null").groupBy("activity", "contact", "base", F.col("opened_on").alias("day")).agg(
        F.min("id").alias("id")).withColumns({"block": block(F.col("day")), "closes": F.lit(False)})
    # A closure looks for openings in its own block and in the next.
    closed = sharing.where("closed_on is not null").select(
        "activity", "contact", "base", F.col("closed_on").alias("day"), "id",
        F.explode(F.array(block(F.col("closed_on")), block(F.col("closed_on")) + 1)).alias("block"), F.lit(True).alias("closes"))
    latest_first = Window.partitionBy("activity", "contact", "block").orderBy(F.desc("day"), "closes", F.desc("id"))
    so_far, before = latest_first.rowsBetween(Window.unboundedPreceding, 0), latest_first.rowsBetween(Window.unboundedPreceding, -1)
    opening = F.when(~F.col("closes"), F.struct("day", "id", "base"))
    walked = (
        opened.unionByName(closed)
        .withColumn("later", F.last(opening, ignorenulls=True).over(before))
        .withColumn("other", F.last(F.when(~F.col("closes") & (F.col("later.base") != F.col("base")), F.col("later")), ignorenulls=True).over(so_far))
    )
    found = F.when(F.col("later.base") != F.col("base"), F.col("later")).otherwise(F.col("other"))
    return (
        walked.where("closes").select(F.col("id").alias("closed_id"), F.col("day").alias("closed_on"), found.alias("found"))
        .where(F.datediff("found.day", "closed_on") <= SUCCESSION_DAYS)
        .groupBy("closed_id", "closed_on").agg(F.min("found").alias("found"))
        .select("closed_id", "closed_on", F.col("found.id").alias("successor_id"), F.col("found.day").alias("opened_on"))
    )
