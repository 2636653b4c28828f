"""Registry reports: grouped counts, top-k lists and the seven-line summary.

Every report is a declarative aggregate, so Spark pre-aggregates on the map
side before shuffling. That absorbs hot keys (one state holds over a quarter of
the registry, one activity code a tenth) without salting. Top-k lists use
``orderBy().limit()``, which plans as a bounded per-partition top-k merge
(TakeOrderedAndProject) instead of a full sort.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizreg.functions.registry import age_years, normalized_text, parse_compact_date, status_flag
from bizreg.layout import CLOSED_STATUS, DEFAULT_AS_OF
from bizreg.session import materialize


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per distinct key combination; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def state_report(clean_rows: DataFrame) -> DataFrame:
    """Establishments per state (exact text), largest first, ties by state."""
    return count_by(clean_rows, "UF").orderBy(F.desc("count"), F.asc("UF"))


def activity_counts(df: DataFrame, flag: Column | None = None) -> DataFrame:
    """Total, active and inactive rows; a NULL flag counts in the total only."""
    flag = status_flag() if flag is None else flag
    return df.agg(
        F.count(F.lit(1)).alias("total_empresas"),
        F.count_if(flag).alias("empresas_ativas"),
        F.count_if(~flag).alias("empresas_inativas"),
    )


def with_age(df: DataFrame, as_of: _dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Adds DATA_ABERTURA and IDADE_EM_ANOS when the input lacks them."""
    if "DATA_ABERTURA" not in df.columns:
        df = df.withColumn("DATA_ABERTURA", parse_compact_date("DATA_INICIO_ATIVIDADE"))
    if "IDADE_EM_ANOS" not in df.columns:
        df = df.withColumn("IDADE_EM_ANOS", age_years("DATA_ABERTURA", as_of))
    return df


def mean_age(df: DataFrame, as_of: _dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Mean of the non-NULL whole-year ages; NULL when there are none."""
    return with_age(df, as_of).agg(F.avg("IDADE_EM_ANOS").cast("double").alias("idade_media_empresas"))


def top_values(df: DataFrame, key: str = "CNAE_FISCAL_PRINCIPAL", k: int = 10) -> DataFrame:
    """The k most frequent non-NULL values, by count descending then value, ranked 1..k."""
    counts = count_by(df.where(F.col(key).isNotNull()), key)
    top = counts.orderBy(F.desc("count"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc(key))
    # The window runs over at most k rows, after the bounded top-k.
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_values_per_group(df: DataFrame, group: str, key: str, k: int) -> DataFrame:
    """The k most frequent non-NULL values within each group, ranked 1..k.

    Counting first bounds each window partition by the group's distinct values,
    not by its rows, so a hot group does not land whole in one task.
    """
    counts = count_by(df.where(F.col(key).isNotNull()), group, key)
    w = Window.partitionBy(group).orderBy(F.desc("count"), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(group, "rank", key, "count")


def peak_year(df: DataFrame, date: str = "DATA_ABERTURA") -> DataFrame:
    """The calendar year with the most non-NULL dates (earliest on ties), and its count."""
    if date not in df.columns:
        df = with_age(df)
    years = count_by(df.where(F.col(date).isNotNull()).select(F.year(date).alias("year")), "year")
    return years.orderBy(F.desc("count"), F.asc("year")).limit(1)


def openings_by_year(df: DataFrame) -> DataFrame:
    df = with_age(df)
    return (
        df.where(F.col("DATA_ABERTURA").isNotNull())
        .groupBy(F.year("DATA_ABERTURA").alias("year"))
        .agg(F.count(F.lit(1)).alias("openings"), F.count_if(status_flag()).alias("active_now"))
    )


def openings_by_year_and_state(df: DataFrame) -> DataFrame:
    df = with_age(df)
    return (
        df.where(F.col("DATA_ABERTURA").isNotNull())
        .groupBy(F.year("DATA_ABERTURA").alias("year"), "UF")
        .agg(F.count(F.lit(1)).alias("openings"))
    )


def active_share_by_state(df: DataFrame) -> DataFrame:
    agg = df.groupBy("UF").agg(F.count(F.lit(1)).alias("total"), F.count_if(status_flag()).alias("active"))
    return agg.withColumn("active_share", F.col("active") / F.col("total"))


def closures_by_year_and_reason(df: DataFrame) -> DataFrame:
    """Closed rows per year of the status date and reason; rows without a readable date are left out."""
    closed = df.where(F.col("SITUACAO_CADASTRAL") == F.lit(CLOSED_STATUS)).withColumn(
        "closed_on", parse_compact_date("DATA_SITUACAO_CADASTRAL")
    )
    return (
        closed.where(F.col("closed_on").isNotNull())
        .groupBy(F.year("closed_on").alias("year"), "MOTIVO_SITUACAO_CADASTRAL")
        .agg(F.count(F.lit(1)).alias("closures"))
    )


def foreign_establishments(df: DataFrame) -> DataFrame:
    """Rows with a country code, per code: how many, and how many distinct foreign cities."""
    return (
        df.where(F.col("PAIS").isNotNull())
        .groupBy("PAIS")
        .agg(F.count(F.lit(1)).alias("establishments"),
             F.count_distinct("NOME_CIDADE_EXTERIOR").alias("cities"))
    )


def special_status_counts(df: DataFrame) -> DataFrame:
    status = F.upper(F.trim(F.col("SITUACAO_ESPECIAL")))
    return (
        df.where(F.col("SITUACAO_ESPECIAL").isNotNull())
        .groupBy(status.alias("special_status"))
        .agg(F.count(F.lit(1)).alias("establishments"))
    )


def secondary_activity_counts(df: DataFrame) -> DataFrame:
    """Per secondary code: rows listing it (once per row) and all mentions."""
    codes = F.filter(
        F.transform(F.split(F.col("CNAE_FISCAL_SECUNDARIA"), ","), lambda p: F.trim(p)),
        lambda p: F.length(p) > 0,
    )
    rows = df.where(F.col("CNAE_FISCAL_SECUNDARIA").isNotNull()).select(codes.alias("codes"))
    # One output row per distinct code of a row, carrying how often the row mentions it,
    # so a single map-side-combined aggregate gives both counts.
    per_row = rows.select(
        F.explode(
            F.transform(
                F.array_distinct("codes"),
                lambda c: F.struct(c.alias("code"), F.size(F.filter("codes", lambda x: x == c)).alias("n")),
            )
        ).alias("e")
    ).select("e.code", "e.n")
    return per_row.groupBy("code").agg(
        F.count(F.lit(1)).alias("establishments"), F.sum("n").cast("bigint").alias("mentions")
    )


def common_trade_names(df: DataFrame, k: int = 20) -> DataFrame:
    names = df.select(normalized_text("NOME_FANTASIA").alias("trade_name"))
    top = top_values(names, "trade_name", k)
    return top.select("trade_name", "count", "rank")


def counts_by_state_and_status(df: DataFrame) -> DataFrame:
    return count_by(df, "UF", "SITUACAO_CADASTRAL")


def shortest_double_text(x: Column) -> Column:
    """The shortest decimal text that reads back as the same double (NULL stays NULL).

    Tries 1 to 17 significant digits and keeps the first that round-trips; a
    whole number keeps one decimal, as in ``27.0``. Only numbers with no plain decimal
    text of 38 digits, 18 of them after the point, have an exponent.
    """
    tries = [F.when(F.format_string(f"%.{p}g", x).cast("double") == x, F.format_string(f"%.{p}g", x))
             for p in range(1, 18)]
    text = F.coalesce(*tries)
    decimal = text.try_cast("decimal(38,18)")  # 1e+01 is 10; what doesn't fit keeps its exponent
    text = F.when(text.contains("e") & (decimal.cast("double") == x), decimal.cast("string")).otherwise(text)
    # %g keeps trailing zeros after the point; drop them, and a bare point.
    plain = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+($|e)", "$1$2"), r"\.($|e)", "$1")
    whole = F.when(plain.rlike(r"^-?[0-9]+$"), F.concat(plain, F.lit(".0"))).otherwise(plain)
    return F.when(x.isNotNull(), whole)


# The summary's lines in order, with what each holds when nothing is found.
SUMMARY_LINES = (
    ("total_empresas", "0"), ("empresas_ativas", "0"), ("empresas_inativas", "0"), ("idade_media_empresas", None),
    ("top_10_cnae", "[]"), ("ano_com_mais_aberturas", None), ("quantidade_aberturas_no_top_ano", "0"),
)


def _line(order: int, name: str, value: Column) -> Column:
    return F.struct(F.lit(order).alias("ord"), F.lit(name).alias("estatistica"), value.alias("valor"))


def summary_report(df: DataFrame, as_of: _dt.date | str | None = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Seven rows (estatistica, valor): totals, mean age, top-k activities, peak year.

    One grouping-sets aggregate computes the totals, the per-code counts and the
    per-year counts in a single scan and shuffle. Its result holds one row per
    distinct code and year, not per establishment, and is materialized (computed
    now, into the checkpoint folder) so the three parts read it instead of
    scanning the table three times (each part prunes different columns, which
    would otherwise defeat exchange reuse).
    """
    base = with_age(df, as_of).select(
        "CNAE_FISCAL_PRINCIPAL",
        F.year("DATA_ABERTURA").alias("year"),
        status_flag().alias("ativo"),
        "IDADE_EM_ANOS",
    )
    sets = base.groupingSets(
        [[], ["CNAE_FISCAL_PRINCIPAL"], ["year"]], "CNAE_FISCAL_PRINCIPAL", "year"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ativo")).alias("active"),
        F.count_if(~F.col("ativo")).alias("inactive"),
        F.avg("IDADE_EM_ANOS").cast("double").alias("mean_age"),
    )
    sets = materialize(sets)
    # grouping_id bits: CNAE is the high bit, year the low bit; 1 = aggregated away.
    totals = sets.where(F.col("gid") == 3)
    by_code = sets.where((F.col("gid") == 1) & F.col("CNAE_FISCAL_PRINCIPAL").isNotNull())
    by_year = sets.where((F.col("gid") == 2) & F.col("year").isNotNull())

    head = totals.select(
        F.inline(
            F.array(
                _line(1, "total_empresas", F.col("n").cast("string")),
                _line(2, "empresas_ativas", F.col("active").cast("string")),
                _line(3, "empresas_inativas", F.col("inactive").cast("string")),
                _line(4, "idade_media_empresas", shortest_double_text(F.col("mean_age"))),
            )
        )
    )
    top = by_code.orderBy(F.desc("n"), F.asc("CNAE_FISCAL_PRINCIPAL")).limit(k)
    top_list = top.agg(
        F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col("CNAE_FISCAL_PRINCIPAL").alias("code"),
                                             F.col("n").alias("n")))).alias("items")
    ).select(
        F.lit(5).alias("ord"),
        F.lit("top_10_cnae").alias("estatistica"),
        F.concat(
            F.lit("["),
            F.array_join(F.transform("items", lambda it: F.format_string("('%s', %d)", it["code"], it["n"])), ", "),
            F.lit("]"),
        ).alias("valor"),
    )
    peak = by_year.orderBy(F.desc("n"), F.asc("year")).limit(1).select(
        F.inline(
            F.array(
                _line(6, "ano_com_mais_aberturas", F.col("year").cast("string")),
                _line(7, "quantidade_aberturas_no_top_ano", F.col("n").cast("string")),
            )
        )
    )
    found = head.unionByName(top_list).unionByName(peak).select("ord", "valor")
    # Every line is there even when the table is empty or has no readable date.
    lines = df.sparkSession.range(1).select(F.inline(F.array(*[_line(i + 1, n, F.lit(v).cast("string")) for i, (n, v) in enumerate(SUMMARY_LINES)])))
    lines = lines.withColumnRenamed("valor", "none").join(found, "ord", "left")
    return lines.orderBy("ord").select("estatistica", F.coalesce("valor", "none").alias("valor"))


def branches_per_company(df: DataFrame) -> DataFrame:
    """Per company base: distinct establishment numbers, distinct branch numbers and distinct states.

    Several distinct counts in one aggregate would triple the rows and keep them all in hash maps. A
    company has at most 10,000 four-digit numbers, so they are gathered in a set instead.
    """
    order = F.col("CNPJ_ORDEM")
    branch = F.when(F.col("IDENTIFICADOR_MATRIZ_FILIAL") == F.lit("2"), order)
    sets = {"establishments": order, "branches": branch, "states": F.col("UF")}
    return df.groupBy("CNPJ_BASICO").agg(*[F.size(F.collect_set(c)).cast("long").alias(n) for n, c in sets.items()])


def cohort_time_to_closure(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per opening year: closed establishments with a readable closure date, and the approximate
    median and quartiles of the years (days / 365) from opening to closure.

    Quantiles come from bounded per-year summaries, so a large cohort is never
    sorted whole in one task; negative spans (closure before opening) are kept.
    """
    df = with_age(df)
    closed_on = parse_compact_date("DATA_SITUACAO_CADASTRAL")
    years = F.datediff(closed_on, F.col("DATA_ABERTURA")) / F.lit(365.0)
    rows = df.where((F.col("SITUACAO_CADASTRAL") == F.lit(CLOSED_STATUS)) & F.col("DATA_ABERTURA").isNotNull()).select(
        F.year("DATA_ABERTURA").cast("int").alias("year"), years.alias("years")
    ).where(F.col("years").isNotNull())
    q = F.percentile_approx("years", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("closed"), q.alias("q")).select(
        "year", "closed", F.col("q")[0].alias("q25_years"), F.col("q")[1].alias("median_years"),
        F.col("q")[2].alias("q75_years"),
    )


def cohort_survival(df: DataFrame) -> DataFrame:
    """Per opening year: establishments opened, still active, closed, and the closed share.

    Rows without a readable opening date are left out; a NULL status counts as
    opened only.
    """
    df = with_age(df)
    closed = F.col("SITUACAO_CADASTRAL") == F.lit(CLOSED_STATUS)
    out = (
        df.where(F.col("DATA_ABERTURA").isNotNull())
        .groupBy(F.year("DATA_ABERTURA").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("opened"), F.count_if(status_flag()).alias("active"),
             F.count_if(closed).alias("closed"))
    )
    return out.withColumn("closed_share", F.col("closed") / F.col("opened"))
