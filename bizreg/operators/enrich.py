"""Enrichment: the four derived gold columns, in one projection."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from bizreg.functions.registry import age_years, full_identifier, parse_compact_date, status_flag
from bizreg.layout import DEFAULT_AS_OF


def enrich(df: DataFrame, as_of: _dt.date | str | None = DEFAULT_AS_OF, strict_dates: bool = False) -> DataFrame:
    """Appends CNPJ_COMPLETO, DATA_ABERTURA, IDADE_EM_ANOS and ATIVO, in that order.

    ``as_of`` pins the age to a reference date so reruns are reproducible;
    ``None`` uses the current date. Unreadable opening dates give NULL unless
    ``strict_dates`` asks for the query to fail on them.
    """
    opened = parse_compact_date("DATA_INICIO_ATIVIDADE", strict=strict_dates)
    return df.withColumns(
        {
            "CNPJ_COMPLETO": full_identifier(),
            "DATA_ABERTURA": opened,
            "IDADE_EM_ANOS": age_years(opened, as_of),
            "ATIVO": status_flag("SITUACAO_CADASTRAL"),
        }
    )
