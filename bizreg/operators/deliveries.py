"""What a new delivery brings: changed establishments and updated companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.layout import COMPANY_COLUMNS, ESTABLISHMENT_COLUMNS
from bizreg.operators.current import latest_by, upsert_rows

# Which landed record is the later one: file time, path, member, position.
LANDING_ORDER = ("modificationTime", "path", "member", "record_no")


def landed_changes(current: DataFrame, records: DataFrame) -> DataFrame:
    """Each landed establishment as 'added', 'changed' or 'same' against the current state.

    ``current`` holds one gold row per establishment, ``records`` the landed records with
    the columns of ``LANDING_ORDER``. ``changed_columns`` names the layout columns whose
    cleaned values differ, in layout order; NULL equals NULL.
    """
    new = upsert_rows(records, order_columns=LANDING_ORDER).where(F.length("CNPJ_COMPLETO") == 14)
    old = current.select("CNPJ_COMPLETO", F.struct(*ESTABLISHMENT_COLUMNS).alias("old"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("old")[c]), F.lit(c)) for c in ESTABLISHMENT_COLUMNS]))
    added = F.col("old").isNull()
    compared = new.join(old, "CNPJ_COMPLETO", "left").withColumn(
        "changed_columns", F.when(added, F.array().cast("array<string>")).otherwise(differing))
    return compared.select(
        "CNPJ_COMPLETO",
        F.when(added, "added").when(F.size("changed_columns") > 0, "changed").otherwise("same").alias("change"),
        "changed_columns",
        F.col("old")["SITUACAO_CADASTRAL"].alias("old_status"),
        F.col("SITUACAO_CADASTRAL").alias("new_status"),
    )


def is_company_record() -> F.Column:
    """Whether a landed record has the company layout's width and a company base."""
    return (F.col("field_count") == len(COMPANY_COLUMNS)) & F.col("CNPJ_BASICO").isNotNull()


def updated_companies(companies: DataFrame, records: DataFrame) -> DataFrame:
    """One row per company base: its latest landed record whole, else its earlier row.

    Earlier rows rank below every landed record, so one aggregate that combines in
    every task picks the winner and no join is needed.
    """
    earlier = companies.select(*COMPANY_COLUMNS)
    both = records.where(is_company_record()).select(*LANDING_ORDER, *COMPANY_COLUMNS).unionByName(
        earlier, allowMissingColumns=True)
    return latest_by(both, F.col("CNPJ_BASICO"), [F.col(c) for c in LANDING_ORDER], COMPANY_COLUMNS)
