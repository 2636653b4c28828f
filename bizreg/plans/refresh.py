"""The daily refresh as Spark jobs: landed files to raw, clean and gold layers,
a profile, published SQL tables and a per-stage run log.

Each stage reads the previous stage's layer and writes its own into the run's
folder. The last one makes them all current as one numbered release, and SQL tables
read the layers' own files. So a run that stops or fails leaves everything
published earlier as it was, and a rerun with the same ``as_of`` gives the same
layers and tables. Row, column and partition counts are observed during each
write; only those metrics reach the driver.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.functions.registry import parse_compact_date
from bizreg.layout import DEFAULT_AS_OF, ESTABLISHMENT_COLUMNS, STAGES
from bizreg.operators.clean import clean, name_columns
from bizreg.operators.enrich import enrich
from bizreg.operators.profile import profile_columns, profile_table
from bizreg.sources.landing import expand_landing, infer_column_types, landed_records, unreadable_archives
from bizreg.sources.layers import (
    LayerStats,
    layer_path,
    observe_stage,
    publish_tables,
    read_layer,
    table_counts,
    write_layer,
    write_observed,
)
from bizreg.sources.releases import ReleaseStore

LAYER_BRONZE = "bronze"
LAYER_SILVER_RAW = "silver_raw"
LAYER_SILVER_CLEAN = "silver_clean"
LAYER_GOLD = "gold"
LAYER_UNREADABLE = "unreadable_archives"
PROFILES = ("profile_table", "profile_columns")
# The layers that become SQL tables.
PUBLISHED = (LAYER_BRONZE, LAYER_SILVER_RAW, LAYER_SILVER_CLEAN, LAYER_GOLD)


@dataclass(frozen=True)
class ExtractStats:
    """What extraction observed: records, files and members read, malformed records, unreadable archives."""

    records: int
    sources: int
    malformed: int
    unreadable: int
    partitions: int


class UnreadableOpeningDate(ValueError):
    """An opening date that is neither NULL nor a real yyyyMMdd date, where strict dates are asked for."""


def extract_bronze(files: DataFrame, root: str, spread: bool = False) -> ExtractStats:
    """Expands every landed CSV file and archive member into the bronze record layer.

    The layer keeps each record's origin, its true field count and one row per
    archive that could not be opened, all counted while the layer is written.
    The unreadable archives and a one-row report (records, files and members,
    malformed records, unreadable archives) are written beside it.
    ``spread`` is passed to :func:`expand_landing`.
    """
    number, failed = F.col("record_no"), F.col("error").isNotNull()
    observed, obs = observe_stage(
        expand_landing(files, spread=spread), "extract_bronze",
        F.count(number).alias("records"),
        # every file or member read gives either a first record or one row without a number
        F.count_if(~failed & (F.coalesce(number, F.lit(1)) == 1)).alias("sources"),
        F.count_if(F.col("field_count") != len(ESTABLISHMENT_COLUMNS)).alias("malformed"),
        F.count_if(failed).alias("unreadable"),
    )
    observed.write.mode("overwrite").parquet(layer_path(root, LAYER_BRONZE))
    counts = ("records", "sources", "malformed", "unreadable", "partitions")
    stats = ExtractStats(**{c: int(obs.get.get(c) or 0) for c in counts})
    spark = files.sparkSession
    write_layer(unreadable_archives(read_layer(spark, root, LAYER_BRONZE)), root, LAYER_UNREADABLE)
    spark.createDataFrame(
        [(stats.records, stats.sources, stats.malformed, stats.unreadable)],
        "records bigint, sources bigint, malformed_records bigint, unreadable_archives bigint",
    ).write.mode("overwrite").parquet(layer_path(root, "extract_report"))
    return stats


def bronze_records(spark: SparkSession, root: str) -> DataFrame:
    return landed_records(read_layer(spark, root, LAYER_BRONZE))


def to_silver_raw(records: DataFrame, root: str, names=ESTABLISHMENT_COLUMNS) -> LayerStats:
    """Names the record fields by position and writes the silver raw layer.

    Fails when the layout's names do not match the number of fields.
    """
    fields = records.select(*ESTABLISHMENT_COLUMNS)
    return write_layer(name_columns(fields, names), root, LAYER_SILVER_RAW)


def to_silver_clean(spark: SparkSession, root: str) -> LayerStats:
    raw = spark.read.parquet(layer_path(root, LAYER_SILVER_RAW))
    return write_layer(clean(raw), root, LAYER_SILVER_CLEAN)


def to_gold(spark: SparkSession, root: str, as_of: _dt.date | str | None = DEFAULT_AS_OF,
            strict_dates: bool = False) -> LayerStats:
    """Enriches the clean layer into gold.

    With ``strict_dates`` the opening dates are read first: an unreadable one raises
    :class:`UnreadableOpeningDate` before anything is written.
    """
    cleaned = spark.read.parquet(layer_path(root, LAYER_SILVER_CLEAN))
    if strict_dates:
        opened = F.col("DATA_INICIO_ATIVIDADE")
        bad = cleaned.where(opened.isNotNull() & parse_compact_date(opened).isNull()).select(opened).first()
        if bad:
            raise UnreadableOpeningDate(f"unreadable opening date {bad[0]!r}")
    return write_layer(enrich(cleaned, as_of), root, LAYER_GOLD)


def profile_gold(spark: SparkSession, root: str) -> int:
    """Writes the gold table profile and column profile; returns the gold row count."""
    gold = spark.read.parquet(layer_path(root, LAYER_GOLD))
    table_stats = write_observed(profile_table(gold), layer_path(root, "profile_table"))
    write_observed(profile_columns(gold), layer_path(root, "profile_columns"))
    row = spark.read.parquet(layer_path(root, "profile_table")).first()
    return int(row["total_registros"]) if row and table_stats.rows else 0


def publish(spark: SparkSession, store: ReleaseStore, root: str, database: str | None = None,
            jdbc_url: str | None = None) -> DataFrame:
    """Makes the layers and profiles under ``root`` the store's current release, and the layers SQL tables.

    Catalog tables read the layers' own files; only the typed bronze table is written here.
    With ``jdbc_url`` the tables are copied to that database instead. Returns the tables' row counts.
    """
    positional = bronze_records(spark, root).select(
        *[F.col(n).alias(f"_c{i}") for i, n in enumerate(ESTABLISHMENT_COLUMNS)]
    )
    bronze, _ = store.write(LAYER_BRONZE, infer_column_types(positional))
    written = (LAYER_SILVER_RAW, LAYER_SILVER_CLEAN, LAYER_GOLD, *PROFILES)
    store.publish_folders({LAYER_BRONZE: [bronze], **{name: [layer_path(root, name)] for name in written}})
    if jdbc_url:
        return publish_tables(spark, {name: store.read(name) for name in PUBLISHED}, jdbc_url=jdbc_url)
    return table_counts({name: spark.table(full) for name, full in store.create_tables(database, PUBLISHED).items()})


RUN_LOG_SCHEMA = """task string, status string, registros_processados bigint, inicio timestamp_ntz, fim timestamp_ntz,
    duracao_seg double, throughput_reg_s double, num_partitions int, num_cols int, error string"""


@dataclass
class RefreshResult:
    """The folder of the run, its stored log (one row per stage), the unreadable archives with their
    errors, and the number of malformed records."""

    folder: str
    run_log: DataFrame
    unreadable: DataFrame
    malformed: int


def _logged(task: str, start: _dt.datetime, done: LayerStats | None, error: Exception | None) -> tuple:
    end = _dt.datetime.now()
    secs = max((end - start).total_seconds(), 0.0)
    if error:
        return task, "failed", None, start, end, secs, None, None, None, str(error)
    rate = done.rows / secs if done.rows and secs > 0 else None
    return task, "done", done.rows, start, end, secs, rate, done.partitions, done.columns, None


def run_pipeline(spark: SparkSession, files: DataFrame, root: str,
                 as_of: _dt.date | str | None = DEFAULT_AS_OF, database: str | None = None,
                 jdbc_url: str | None = None, spread: bool = False, strict_dates: bool = False) -> RefreshResult:
    """Full refresh: extract, raw, clean, gold, profile, publish; returns the stage log.

    ``root`` holds a :class:`ReleaseStore` with the layers and profiles of every finished run, and
    ``runs/<start>_<id>`` for each run. The log is stored there whatever happens. After a failed
    stage the later ones are skipped, so the release and tables published earlier stay; an unreadable
    opening date under ``strict_dates`` is reported in the log, any other error is raised again.
    """
    store = ReleaseStore(spark, root)
    root = f"{store.root}/runs/{_dt.datetime.now():%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"
    results: dict[str, ExtractStats | LayerStats] = {}

    def extract() -> LayerStats:
        results["extract"] = found = extract_bronze(files, root, spread)
        return LayerStats(rows=found.sources, columns=None, partitions=found.partitions)

    def gold() -> LayerStats:
        results["gold"] = to_gold(spark, root, as_of, strict_dates)
        return results["gold"]

    def stats() -> LayerStats:
        return replace(results["gold"], rows=profile_gold(spark, root))

    def load() -> LayerStats:
        counts = {r["table_name"]: r["row_count"] for r in publish(spark, store, root, database, jdbc_url).collect()}
        return replace(results["gold"], rows=int(counts[LAYER_GOLD]))

    steps = (extract, lambda: to_silver_raw(bronze_records(spark, root), root), lambda: to_silver_clean(spark, root),
             gold, stats, load)
    log: list[tuple] = []
    failure: Exception | None = None
    for task, step in zip(STAGES, steps):
        if failure:
            log.append((task, "skipped", *[None] * 8))
            continue
        start, done = _dt.datetime.now(), None
        try:
            done = step()
        except Exception as e:
            failure = e
        log.append(_logged(task, start, done, failure))
    write_layer(spark.createDataFrame(log, RUN_LOG_SCHEMA), root, "run_log")
    if failure and not isinstance(failure, UnreadableOpeningDate):
        raise failure
    return RefreshResult(folder=root, run_log=read_layer(spark, root, "run_log"), unreadable=read_layer(spark, root, LAYER_UNREADABLE),
                         malformed=results["extract"].malformed)
