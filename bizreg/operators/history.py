"""How the registry came to its present state: status periods and the monthly stock per state."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizreg.functions.registry import full_identifier, parse_compact_date
from bizreg.layout import CLOSED_STATUS, DEFAULT_AS_OF
from bizreg.operators.clean import drop_missing


def status_periods(raw: DataFrame) -> DataFrame:
    """From when to when each registration status of an establishment was valid.

    A status begins on its status date; of several on one date the greatest code
    counts. Neighbouring dates with the same status form one period, and the last
    period has no end. Repeats are reduced to one row per date in every task, so a
    window holds an establishment's distinct dates only.
    """
    begun = drop_missing(raw).select(
        full_identifier().alias("CNPJ_COMPLETO"), "SITUACAO_CADASTRAL",
        parse_compact_date("DATA_SITUACAO_CADASTRAL").alias("valid_from"),
    ).where((F.length("CNPJ_COMPLETO") == 14) & F.col("valid_from").isNotNull())
    dated = begun.groupBy("CNPJ_COMPLETO", "valid_from").agg(F.max("SITUACAO_CADASTRAL").alias("SITUACAO_CADASTRAL"))
    by_date = Window.partitionBy("CNPJ_COMPLETO").orderBy("valid_from")
    changed = F.lag("valid_from").over(by_date).isNull() | ~F.col("SITUACAO_CADASTRAL").eqNullSafe(
        F.lag("SITUACAO_CADASTRAL").over(by_date))
    return dated.withColumn("_changed", changed).where("_changed").select(
        "CNPJ_COMPLETO", "SITUACAO_CADASTRAL", "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"))


def monthly_stock(current: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per state and month: establishments opened, closed, and open at the month's end.

    ``current`` holds one gold row per establishment. Closed ones whose closure date
    is unreadable or lies before their opening are left out; closures after ``as_of``
    have not happened yet. Months run from a state's first opening to that of ``as_of``.
    Events are counted per state and month first, so a window holds calendar months only.
    """
    closed_on = parse_compact_date("DATA_SITUACAO_CADASTRAL")
    is_closed = F.coalesce(F.col("SITUACAO_CADASTRAL") == CLOSED_STATUS, F.lit(False))
    counted = current.where((F.col("DATA_ABERTURA") <= F.lit(as_of))
                            & (~is_closed | F.coalesce(closed_on >= F.col("DATA_ABERTURA"), F.lit(False))))
    events = counted.select("UF", F.inline(F.array(
        F.struct(F.col("DATA_ABERTURA").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.when(is_closed, closed_on).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    ))).where(F.col("day") <= F.lit(as_of))
    monthly = events.groupBy("UF", F.trunc("day", "month").alias("first")).agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    by_month = Window.partitionBy("UF").orderBy("first")
    until = F.coalesce(F.add_months(F.lead("first").over(by_month), -1), F.trunc(F.lit(as_of), "month"))
    # each month with events also stands for the quiet months that follow it
    months = monthly.withColumns({
        "open_at_end": F.sum(F.col("opened") - F.col("closed")).over(by_month),
        "until": until,
    }).withColumn("month", F.explode(F.sequence("first", "until", F.expr("INTERVAL 1 MONTH"))))
    in_month = F.col("month") == F.col("first")
    return months.select("UF", "month", F.when(in_month, F.col("opened")).otherwise(0).alias("openings"),
                         F.when(in_month, F.col("closed")).otherwise(0).alias("closures"), "open_at_end")
