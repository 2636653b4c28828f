"""Joins of establishments with the company extract and the fixed lookups.

Design for scale:

* The establishment side is pre-aggregated to the join key (and the grouping
  keys the report needs) before any join, so a company with thousands of
  branches, or a state holding a third of the registry, reaches the join as a
  handful of rows rather than all of its raw rows.
* The company extract repeats a base only as exact copies; it is collapsed to
  one row per base with an aggregate whose shuffle the join reuses.
* Lookups (activity codes, municipalities) are broadcast only after their row
  count has been checked against a bound; beyond it the planner's own join
  choice stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizreg.functions.registry import capital_value, full_identifier
from bizreg.layout import HEAD_OFFICE_ORDER

# Lookups up to this many rows (a few MiB of codes and names) are broadcast to every task.
LOOKUP_BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def distinct_companies(companies: DataFrame, *cols: str) -> DataFrame:
    """One row per company base.

    The extract repeats a base only as an exact copy, so any of them will do.
    Grouping by the base alone lets a join on it reuse the aggregate's shuffle.
    """
    wanted = [c for c in cols if c != "CNPJ_BASICO"]
    return companies.groupBy("CNPJ_BASICO").agg(*[F.first(c).alias(c) for c in wanted])


def establishments_with_company(clean_rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Every clean row, with its company's name, legal nature, size and capital (NULL if none)."""
    # Copies of a base are equal in every column, so rows can be told apart by all of them. That leaves the join a
    # shuffle of its own, which Spark splits where a company has very many establishments.
    comp = companies.select("CNPJ_BASICO", "RAZAO_SOCIAL", "NATUREZA_JURIDICA", "PORTE_EMPRESA", "CAPITAL_SOCIAL").distinct()
    left = clean_rows.select("CNPJ_BASICO", full_identifier().alias("CNPJ_COMPLETO"), "UF")
    return left.join(comp, "CNPJ_BASICO", "left").select(
        "CNPJ_COMPLETO", "UF", "RAZAO_SOCIAL", "NATUREZA_JURIDICA", "PORTE_EMPRESA",
        capital_value("CAPITAL_SOCIAL").alias("capital"),
    )


def establishments_without_company(clean_rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Bases used by clean rows but absent from the company extract, with their row counts."""
    per_base = clean_rows.groupBy("CNPJ_BASICO").agg(F.count(F.lit(1)).alias("rows"))
    known = companies.select("CNPJ_BASICO").distinct()
    return per_base.join(known, "CNPJ_BASICO", "left_anti")


def companies_without_establishments(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """Companies whose base appears in no establishment row at all."""
    comp = distinct_companies(companies, "RAZAO_SOCIAL")
    used = establishments.where(F.col("CNPJ_BASICO").isNotNull()).select("CNPJ_BASICO").distinct()
    return comp.join(used, "CNPJ_BASICO", "left_anti").select("CNPJ_BASICO", "RAZAO_SOCIAL")


def head_offices(clean_rows: DataFrame) -> DataFrame:
    """Distinct (UF, base) pairs of head-office rows."""
    return clean_rows.where(F.col("CNPJ_ORDEM") == F.lit(HEAD_OFFICE_ORDER)).select("UF", "CNPJ_BASICO").distinct()


def capital_by_state(clean_rows: DataFrame, companies: DataFrame) -> DataFrame:
    comp = distinct_companies(companies, "CAPITAL_SOCIAL")
    matched = head_offices(clean_rows).join(comp, "CNPJ_BASICO", "inner")
    return matched.groupBy("UF").agg(
        F.count(F.lit(1)).alias("companies"),
        F.coalesce(F.sum(capital_value("CAPITAL_SOCIAL")), F.lit(0.0)).alias("capital_total"),
    )


def company_size_by_state(clean_rows: DataFrame, companies: DataFrame) -> DataFrame:
    comp = distinct_companies(companies, "PORTE_EMPRESA")
    matched = head_offices(clean_rows).join(comp, "CNPJ_BASICO", "inner")
    return matched.groupBy("UF", "PORTE_EMPRESA").agg(F.count(F.lit(1)).alias("companies"))


def legal_nature_by_activity(clean_rows: DataFrame, companies: DataFrame, activity_codes: DataFrame) -> DataFrame:
    """Clean rows per (company legal nature, activity section); unmatched sides are NULL groups."""
    sections = bounded_broadcast(activity_codes.select(F.col("code").alias("CNAE_FISCAL_PRINCIPAL"), "section"))
    per_base = (
        clean_rows.select("CNPJ_BASICO", "CNAE_FISCAL_PRINCIPAL")
        .join(sections, "CNAE_FISCAL_PRINCIPAL", "left")
        .groupBy("CNPJ_BASICO", "section")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    comp = distinct_companies(companies, "NATUREZA_JURIDICA")
    joined = per_base.join(comp, "CNPJ_BASICO", "left")
    return joined.groupBy("NATUREZA_JURIDICA", "section").agg(F.sum("n").cast("bigint").alias("establishments"))


def company_footprint(clean_rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company base used by clean rows: its legal name, size and capital (NULL without a
    company row) with its distinct establishments, branches and states.

    The establishment side is reduced to one row per base before the join, so a
    chain with thousands of branches reaches the join as one row.
    """
    order = F.col("CNPJ_ORDEM")
    per_base = clean_rows.groupBy("CNPJ_BASICO").agg(
        F.count_distinct(order).alias("establishments"),
        F.count_distinct(F.when(F.col("IDENTIFICADOR_MATRIZ_FILIAL") == F.lit("2"), order)).alias("branches"),
        F.count_distinct("UF").alias("states"),
    )
    comp = distinct_companies(companies, "RAZAO_SOCIAL", "PORTE_EMPRESA", "CAPITAL_SOCIAL")
    return per_base.join(comp, "CNPJ_BASICO", "left").select(
        "CNPJ_BASICO", "RAZAO_SOCIAL", "PORTE_EMPRESA", capital_value("CAPITAL_SOCIAL").alias("capital"),
        "establishments", "branches", "states",
    )


def activity_mix_by_municipality(clean_rows: DataFrame, activity_codes: DataFrame) -> DataFrame:
    """Per (state, municipality, activity section): establishments and the section's share of
    the municipality. Codes the lookup does not know form a NULL section.

    Rows are counted per (state, municipality, section) first; the share's window
    then spans one municipality's sections (a few dozen rows), never its establishments.
    """
    sections = bounded_broadcast(activity_codes.select(F.col("code").alias("CNAE_FISCAL_PRINCIPAL"), "section"))
    counts = (
        clean_rows.select("UF", "MUNICIPIO", "CNAE_FISCAL_PRINCIPAL")
        .join(sections, "CNAE_FISCAL_PRINCIPAL", "left")
        .groupBy("UF", "MUNICIPIO", "section")
        .agg(F.count(F.lit(1)).alias("establishments"))
    )
    total = F.sum("establishments").over(Window.partitionBy("UF", "MUNICIPIO"))
    return counts.withColumn("share", F.col("establishments") / total)


def unknown_activity_codes(clean_rows: DataFrame, activity_codes: DataFrame) -> DataFrame:
    counts = (
        clean_rows.where(F.col("CNAE_FISCAL_PRINCIPAL").isNotNull())
        .groupBy("CNAE_FISCAL_PRINCIPAL")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    known = bounded_broadcast(activity_codes.select(F.col("code").alias("CNAE_FISCAL_PRINCIPAL")))
    return counts.join(known, "CNAE_FISCAL_PRINCIPAL", "left_anti")


def activity_report_with_descriptions(clean_rows: DataFrame, activity_codes: DataFrame) -> DataFrame:
    counts = (
        clean_rows.where(F.col("CNAE_FISCAL_PRINCIPAL").isNotNull())
        .groupBy("CNAE_FISCAL_PRINCIPAL")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    labels = bounded_broadcast(
        activity_codes.select(F.col("code").alias("CNAE_FISCAL_PRINCIPAL"), "description", "section")
    )
    return counts.join(labels, "CNAE_FISCAL_PRINCIPAL", "left").select(
        "CNAE_FISCAL_PRINCIPAL", "count", "description", "section"
    )


def counts_by_municipality(clean_rows: DataFrame, municipalities: DataFrame) -> DataFrame:
    counts = clean_rows.groupBy("UF", "MUNICIPIO").agg(F.count(F.lit(1)).alias("count"))
    names = bounded_broadcast(
        municipalities.select(F.col("uf").alias("UF"), F.col("code").alias("MUNICIPIO"), "name")
    )
    return counts.join(names, ["UF", "MUNICIPIO"], "left").select("UF", "MUNICIPIO", "name", "count")


def company_documents(current: DataFrame, companies: DataFrame, activity_codes: DataFrame,
                      municipalities: DataFrame) -> DataFrame:
    """One nested document per company: its own fields and all its establishments with readable names.

    ``current`` holds one gold row per establishment. Companies without establishments have an
    empty list; establishments without a company row have a document with NULL company fields.
    A list is bounded by the 4-digit establishment numbers and check digits under one base.
    """
    activities = activity_codes.select(F.col("code").alias("CNAE_FISCAL_PRINCIPAL"), F.col("description").alias("activity"))
    places = municipalities.select(F.col("uf").alias("UF"), F.col("code").alias("MUNICIPIO"), F.col("name").alias("municipality"))
    named = current.join(activities, "CNAE_FISCAL_PRINCIPAL", "left").join(places, ["UF", "MUNICIPIO"], "left")
    entry = F.struct("CNPJ_COMPLETO", "NOME_FANTASIA", "SITUACAO_CADASTRAL", "DATA_ABERTURA", "activity", "municipality", "UF")
    lists = named.groupBy("CNPJ_BASICO").agg(F.sort_array(F.collect_list(entry)).alias("establishments"))
    comp = distinct_companies(companies, "RAZAO_SOCIAL", "NATUREZA_JURIDICA", "PORTE_EMPRESA", "CAPITAL_SOCIAL")
    return comp.join(lists, "CNPJ_BASICO", "full").select(
        "CNPJ_BASICO", "RAZAO_SOCIAL", "NATUREZA_JURIDICA", "PORTE_EMPRESA", capital_value("CAPITAL_SOCIAL").alias("capital"),
        F.coalesce("establishments", F.array().cast(lists.schema["establishments"].dataType)).alias("establishments"))


def activity_pairs(clean_rows: DataFrame) -> DataFrame:
    """How often establishments list two activity codes at once, and how that compares with chance.

    A row's codes are its main and secondary ones, each once; pairs are formed within a
    row's own short list. ``lift`` above 1 means more often together than by chance.
    """
    listed = F.concat(F.array("CNAE_FISCAL_PRINCIPAL"),
                      F.coalesce(F.split("CNAE_FISCAL_SECUNDARIA", ","), F.array().cast("array<string>")))
    codes = F.array_sort(F.array_distinct(F.filter(F.transform(listed, lambda c: F.trim(c)), lambda c: c != "")))
    rows = clean_rows.select(codes.alias("codes"))
    total = rows.agg(F.count(F.lit(1)).cast("double")).scalar()
    single = rows.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        rows.select("codes", F.posexplode("codes").alias("i", "code_a"))
        .select("code_a", F.explode(F.slice("codes", F.col("i") + 2, F.size("codes"))).alias("code_b"))
        .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("establishments"))
    )
    return (
        pairs.join(single.select(F.col("code").alias("code_a"), F.col("n").alias("n_a")), "code_a")
        .join(single.select(F.col("code").alias("code_b"), F.col("n").alias("n_b")), "code_b")
        .select("code_a", "code_b", "establishments",
                (F.col("establishments") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
    )
