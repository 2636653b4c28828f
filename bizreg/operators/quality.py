"""Faults of landed records, counted per file and archive member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.functions.registry import expected_check_digits, parse_compact_date
from bizreg.layout import ESTABLISHMENT_COLUMNS, REQUIRED_COLUMNS, STATUS_CODES
from bizreg.operators.clean import has_required
from bizreg.sources.landed import sound_records


def _sound_identity() -> Column:
    """Base, number and check digits are 8, 4 and 2 digits, and the check digits fit the others."""
    lengths = {"CNPJ_BASICO": 8, "CNPJ_ORDEM": 4, "CNPJ_DV": 2}
    digits = [F.col(c).rlike(rf"\A[0-9]{{{n}}}\z") for c, n in lengths.items()]
    return digits[0] & digits[1] & digits[2] & (F.col("CNPJ_DV") == expected_check_digits())


def record_faults() -> dict[str, Column]:
    """Per kind of fault, whether a landed record has it."""
    sound = {
        "wrong_width": F.col("field_count") == len(ESTABLISHMENT_COLUMNS),
        "missing_key": has_required(REQUIRED_COLUMNS),
        "bad_date": parse_compact_date("DATA_INICIO_ATIVIDADE").isNotNull(),
        "bad_status": F.col("SITUACAO_CADASTRAL").isin(*STATUS_CODES),
        "bad_identity": _sound_identity(),
    }
    return {name: ~F.coalesce(ok, F.lit(False)) for name, ok in sound.items()}


def source_quality(rows: DataFrame) -> DataFrame:
    """One row per CSV file and archive member: ``records``, how many have each fault, and how many none.

    ``rows`` is the stored result of ``read_landed``. A source without a record, or a damaged
    member, has zero records.
    """
    nothing = rows.where("record_no is null and member is not null").select("path", "member", F.lit(0).alias("counts"))
    faults = record_faults()
    found = sound_records(rows).select("path", "member", F.lit(1).alias("counts"), *[c.alias(n) for n, c in faults.items()])
    none = F.lit(True)
    for name in faults:
        none = none & ~F.col(name)
    return found.unionByName(nothing, allowMissingColumns=True).groupBy("path", "member").agg(
        F.sum("counts").alias("records"), *[F.count_if(name).alias(name) for name in faults], F.count_if(none).alias("sound"))


def faulty_records(records: DataFrame) -> DataFrame:
    """The records with a fault, with their place and the kinds of ``faults``."""
    kinds = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in record_faults().items()]))
    return records.withColumn("faults", kinds).where(F.size("faults") > 0).select(
        "path", "member", "record_no", "faults", *ESTABLISHMENT_COLUMNS)
