"""Jobs over the establishment and company extracts.

Each job takes a session and the folder holding the extract's Parquet tables
and returns its result as a lazy DataFrame. Jobs whose purpose includes a file
or a layer write it under the session's shared checkpoint folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.layout import DEFAULT_AS_OF
from bizreg.operators import history, linkage, lookups, profile, reports, similarity, sketches, succession
from bizreg.operators.clean import quarantine as quarantine_rows
from bizreg.operators.current import current_state
from bizreg.plans.tables import clean_rows, establishments, gold, table
from bizreg.session import materialize, work_path
from bizreg.sources.layers import write_layer, write_report_csv, write_report_json

AS_OF = DEFAULT_AS_OF


# --- reports ---------------------------------------------------------------------------------


def state_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishments per state, largest first; also written as one CSV with header UF,count.

    The report has one row per state, so it is materialized once and both the
    file and the returned rows read that copy.
    """
    result = materialize(reports.state_report(clean_rows(spark, base_dir)))
    write_report_csv(result, work_path(spark, "reports", "state_report"))
    return result


def summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven-line registry summary; also written as one CSV and as JSON (one computation)."""
    result = materialize(reports.summary_report(clean_rows(spark, base_dir), AS_OF))
    write_report_csv(result, work_path(spark, "reports", "summary_report_csv"))
    write_report_json(result, work_path(spark, "reports", "summary_report_json"))
    return result


def activity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.activity_counts(clean_rows(spark, base_dir))


def mean_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mean_age(clean_rows(spark, base_dir), AS_OF)


def top_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_values(clean_rows(spark, base_dir), "CNAE_FISCAL_PRINCIPAL", 10).select(
        "CNAE_FISCAL_PRINCIPAL", "count", "rank"
    )


def peak_opening_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.peak_year(reports.with_age(clean_rows(spark, base_dir), AS_OF)).select(
        F.col("year").cast("int").alias("year"), "count"
    )


def openings_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.openings_by_year(clean_rows(spark, base_dir)).select(
        F.col("year").cast("int").alias("year"), "openings", "active_now"
    )


def openings_by_year_and_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.openings_by_year_and_state(clean_rows(spark, base_dir)).select(
        F.col("year").cast("int").alias("year"), "UF", "openings"
    )


def counts_by_state_and_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.counts_by_state_and_status(clean_rows(spark, base_dir))


def active_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.active_share_by_state(clean_rows(spark, base_dir))


def top_activities_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_values_per_group(clean_rows(spark, base_dir), "UF", "CNAE_FISCAL_PRINCIPAL", 3)


def closures_by_year_and_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.closures_by_year_and_reason(clean_rows(spark, base_dir)).select(
        F.col("year").cast("int").alias("year"), "MOTIVO_SITUACAO_CADASTRAL", "closures"
    )


def foreign_establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.foreign_establishments(clean_rows(spark, base_dir))


def special_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.special_status_counts(clean_rows(spark, base_dir))


def secondary_activity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.secondary_activity_counts(clean_rows(spark, base_dir))


def common_trade_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.common_trade_names(clean_rows(spark, base_dir), 20)


# --- audits ----------------------------------------------------------------------------------


def quarantine_dropped_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows that cleaning drops, with the required fields they lack; written as their own layer."""
    path = work_path(spark, "layers", "quarantine")
    write_layer(quarantine_rows(establishments(spark, base_dir)), path, "")
    return spark.read.parquet(path)


# --- profiles --------------------------------------------------------------------------------


def raw_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.null_counts(establishments(spark, base_dir))


def raw_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.raw_column_profile(establishments(spark, base_dir))


def layer_null_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.layer_null_comparison(establishments(spark, base_dir))


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.profile_table(gold(spark, base_dir, AS_OF))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.profile_columns(gold(spark, base_dir, AS_OF))


def numeric_summary_by_statistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.summary_by_statistic(profile.numeric_summary(gold(spark, base_dir, AS_OF)))


# --- joins with companies and lookups --------------------------------------------------------


def establishments_with_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.establishments_with_company(clean_rows(spark, base_dir), table(spark, base_dir, "companies"))


def establishments_without_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.establishments_without_company(clean_rows(spark, base_dir), table(spark, base_dir, "companies"))


def companies_without_establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.companies_without_establishments(
        table(spark, base_dir, "companies"), establishments(spark, base_dir)
    )


def capital_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.capital_by_state(clean_rows(spark, base_dir), table(spark, base_dir, "companies"))


def company_size_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.company_size_by_state(clean_rows(spark, base_dir), table(spark, base_dir, "companies"))


def legal_nature_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.legal_nature_by_activity(
        clean_rows(spark, base_dir), table(spark, base_dir, "companies"), table(spark, base_dir, "activity_codes")
    )


def unknown_activity_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.unknown_activity_codes(clean_rows(spark, base_dir), table(spark, base_dir, "activity_codes"))


def activity_report_with_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.activity_report_with_descriptions(
        clean_rows(spark, base_dir), table(spark, base_dir, "activity_codes")
    )


def counts_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.counts_by_municipality(clean_rows(spark, base_dir), table(spark, base_dir, "municipalities"))


def cohort_time_to_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cohort_time_to_closure(clean_rows(spark, base_dir))


def activity_mix_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.activity_mix_by_municipality(clean_rows(spark, base_dir), table(spark, base_dir, "activity_codes"))


def company_footprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.company_footprint(clean_rows(spark, base_dir), table(spark, base_dir, "companies"))



# --- approximate aggregates and linkage ------------------------------------------------------


def approx_distinct_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct(clean_rows(spark, base_dir), "CNPJ_BASICO", name="distinct_companies")


def approx_age_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_age_quartiles(clean_rows(spark, base_dir), AS_OF)


def approx_top_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.heavy_hitters(clean_rows(spark, base_dir), "CNAE_FISCAL_PRINCIPAL")


def contact_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return linkage.contact_clusters(clean_rows(spark, base_dir))


def near_duplicate_trade_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return similarity.near_duplicate_names(clean_rows(spark, base_dir))


def branches_per_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.branches_per_company(clean_rows(spark, base_dir))


def cohort_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cohort_survival(clean_rows(spark, base_dir))


def activity_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business activities that establishments list together, compared with chance."""
    return lookups.activity_pairs(clean_rows(spark, base_dir))


def monthly_registry_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry's growth curve: openings, closures and open establishments per state and month."""
    return history.monthly_stock(current_state(establishments(spark, base_dir), AS_OF), AS_OF)


def successor_establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed establishments whose business seems to go on under another company."""
    return succession.successors(current_state(establishments(spark, base_dir)))
