"""Jobs that write the refresh layers and tables, and jobs over landed files.

Layers and tables are written under the session's shared checkpoint folder
(see :mod:`bizreg.session`); each job returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.layout import COMPANY_COLUMNS, DEFAULT_AS_OF, ESTABLISHMENT_COLUMNS, GOLD_COLUMNS, LANDING_ENCODING, STAGES
from bizreg.operators import deliveries, history, lookups
from bizreg.operators.clean import clean
from bizreg.operators.current import current_state, upsert_bucketed_gold, write_bucketed_gold
from bizreg.operators.enrich import enrich
from bizreg.operators.versions import EstablishmentHistory, delivered
from bizreg.plans import refresh
from bizreg.plans.tables import establishments, table
from bizreg.session import scratch_path, work_path
from bizreg.sources import landing
from bizreg.sources.layers import layer_path, read_layer, table_counts, write_layer
from bizreg.sources.releases import ReleaseStore

AS_OF = DEFAULT_AS_OF
# Identity buckets of the upsertable gold layer: a landing touches only the buckets of its identities.
GOLD_BUCKETS = 64
# The landed-file table packs many files into one row group; spreading by path gives each archive a task.
LISTING_SPREAD = True


def _layers_root(spark: SparkSession, job: str) -> str:
    return work_path(spark, "layers", job)


def _write_reported(spark: SparkSession, df: DataFrame, root: str, layer: str) -> DataFrame:
    """Writes a layer and, beside it, a one-row report of the rows written; returns the layer read back."""
    stats = write_layer(df, root, layer)
    spark.createDataFrame([(layer, stats.rows)], "layer string, rows bigint").write.mode("overwrite").parquet(layer_path(root, f"{layer}_report"))
    return spark.read.parquet(layer_path(root, layer))


# --- layers from the establishment extract -----------------------------------------------------


def clean_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the silver clean layer from the extract taken as silver raw; returns it read back."""
    root = _layers_root(spark, "clean_silver")
    return _write_reported(spark, clean(establishments(spark, base_dir)), root, refresh.LAYER_SILVER_CLEAN)


def enrich_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the gold layer (clean rows plus the four derived columns); returns it read back."""
    root = _layers_root(spark, "enrich_gold")
    return _write_reported(spark, enrich(clean(establishments(spark, base_dir)), AS_OF), root, refresh.LAYER_GOLD)


def stage_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes raw, clean and gold layers and reports what each write observed."""
    root = _layers_root(spark, "stage_observation")
    raw = establishments(spark, base_dir)
    stats = [
        ("analisar_qualidade", write_layer(raw, root, refresh.LAYER_SILVER_RAW)),
        ("limpar_dados", refresh.to_silver_clean(spark, root)),
        ("transformar_dados", refresh.to_gold(spark, root, AS_OF)),
    ]
    rows = [(task, s.rows, s.columns, s.partitions) for task, s in stats]
    return spark.createDataFrame(rows, "task string, rows bigint, columns int, partitions int")


def publish_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes silver_raw, silver_clean and gold as SQL tables; returns their row counts.

    The three become one release under the shared work folder, and the SQL tables read its files.
    Any later session can replace them even when its catalog has never seen them.
    """
    raw = establishments(spark, base_dir)
    cleaned = clean(raw)
    store = ReleaseStore(spark, _layers_root(spark, "published_tables"))
    store.publish({"silver_raw": raw, "silver_clean": cleaned, "gold": enrich(cleaned, AS_OF)})
    return table_counts({name: spark.table(full) for name, full in store.create_tables().items()})


def partitioned_gold_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes gold with one folder per state value; returns it read back.

    The layer is read back with a declared schema, so folder values stay text
    (no type inference turns a code into a number). An empty state is written
    to the default-partition folder and reads back as NULL; clean rows never
    have a NULL state, so NULL is mapped back to the empty text. That mapping
    only involves the partition column, so filters on ``UF`` still prune folders.
    """
    root = _layers_root(spark, "partitioned_gold")
    gold = enrich(clean(establishments(spark, base_dir)), AS_OF)
    path = layer_path(root, "gold_by_state")
    write_layer(gold, root, "gold_by_state", partition_by=["UF"])
    back = spark.read.schema(gold.schema).parquet(path)
    return back.withColumn("UF", F.coalesce(F.col("UF"), F.lit(""))).select(*GOLD_COLUMNS)


def current_establishment_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes one current gold row per establishment identity; returns the table read back."""
    root = _layers_root(spark, "current_state")
    write_layer(current_state(establishments(spark, base_dir), AS_OF), root, "current_state")
    return spark.read.parquet(layer_path(root, "current_state"))


def status_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the status history of every establishment; returns the table read back."""
    root = _layers_root(spark, "status_periods")
    write_layer(history.status_periods(establishments(spark, base_dir)), root, "status_periods")
    return read_layer(spark, root, "status_periods")


def company_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes one nested document per company, as a layer and as JSON lines for a search index."""
    root = _layers_root(spark, "company_documents")
    documents = lookups.company_documents(
        current_state(establishments(spark, base_dir), AS_OF),
        *[table(spark, base_dir, name) for name in ("companies", "activity_codes", "municipalities")])
    write_layer(documents, root, "documents")
    written = read_layer(spark, root, "documents")
    written.write.mode("overwrite").option("ignoreNullFields", "false").json(layer_path(root, "json"))
    return written


# --- landed files ------------------------------------------------------------------------------


def landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed-file listing, in the shape of a binary-file scan."""
    return table(spark, base_dir, "landing_files")


def landing_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.landing_inventory(landing_files(spark, base_dir))


def extract_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of every openable landed archive; unopenable archives are written to their own list."""
    root = _layers_root(spark, "extract_archives")
    expanded = landing.expand_landing(landing_files(spark, base_dir), kinds=("zip",), spread=LISTING_SPREAD)
    write_layer(expanded, root, "expanded")
    back = spark.read.parquet(layer_path(root, "expanded"))
    write_layer(landing.unreadable_archives(back), root, "unreadable_archives")
    return landing.landed_records(back).select("path", "member", "record_no", *ESTABLISHMENT_COLUMNS)


def malformed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.malformed_lines(landing.expand_landing(landing_files(spark, base_dir), spread=LISTING_SPREAD))


def ingest_silver_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed CSV files and archive members into the silver raw layer; returns it read back."""
    root = _layers_root(spark, "ingest_silver_raw")
    refresh.extract_bronze(landing_files(spark, base_dir), root, spread=LISTING_SPREAD)
    refresh.to_silver_raw(refresh.bronze_records(spark, root), root)
    return spark.read.parquet(layer_path(root, refresh.LAYER_SILVER_RAW))


def bronze_inferred_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.bronze_inferred_table(landing_files(spark, base_dir), spread=LISTING_SPREAD)


def refresh_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full daily refresh from landed files; returns the six-stage run log."""
    root = _layers_root(spark, "refresh_all")
    result = refresh.run_pipeline(spark, landing_files(spark, base_dir), root, AS_OF, spread=LISTING_SPREAD)
    order = F.array_position(F.array(*[F.lit(t) for t in STAGES]), F.col("task"))
    return result.run_log.orderBy(order).select(
        "task", "registros_processados", "inicio", "fim", "duracao_seg", "throughput_reg_s"
    )


def strict_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The refresh with strict opening dates: an unreadable one stops it before gold and is named
    in the stored run log, while earlier gold and SQL tables stay. Returns the stages' outcomes."""
    root = _layers_root(spark, "strict_refresh")
    result = refresh.run_pipeline(spark, landing_files(spark, base_dir), root, AS_OF, spread=LISTING_SPREAD, strict_dates=True)
    return result.run_log.select("task", "status", "registros_processados", "num_cols", "num_partitions")


def landed_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes what the landed records change against the current state; gold is not touched."""
    root = _layers_root(spark, "landed_changes")
    records = landing.landed_records(
        landing.expand_landing(landing_files(spark, base_dir), carry=("modificationTime",), spread=LISTING_SPREAD))
    write_layer(deliveries.landed_changes(current_state(establishments(spark, base_dir), AS_OF), records), root, "changes")
    return read_layer(spark, root, "changes")


def update_companies(spark: SparkSession, base_dir: str, delimiter: str = ";", encoding: str = LANDING_ENCODING,
                     member_pattern: str = r"EMPRECSV\Z") -> DataFrame:
    """Writes the companies table brought up to date from landed company archives; returns it read back.

    Records of another width or without a base, and archives that cannot be opened, are listed beside it.
    """
    root = _layers_root(spark, "update_companies")
    write_layer(landing.expand_landing(
        table(spark, base_dir, "company_files"), COMPANY_COLUMNS, encoding, kinds=("zip",), spread=LISTING_SPREAD,
        carry=("modificationTime",), delimiter=delimiter, member_pattern=member_pattern), root, "landed")
    landed = read_layer(spark, root, "landed")
    records = landing.landed_records(landed)
    write_layer(records.where(~deliveries.is_company_record()), root, "set_aside")
    write_layer(landing.unreadable_archives(landed), root, "unreadable_archives")
    write_layer(deliveries.updated_companies(table(spark, base_dir, "companies"), records), root, "companies")
    return read_layer(spark, root, "companies")


def establishment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every establishment record: those of the current state, then of each landed delivery.

    Files that landed at the same time form a delivery. The history starts anew in each call.
    """
    root = scratch_path(spark, "establishment_history")
    write_layer(landing.expand_landing(
        landing_files(spark, base_dir), carry=("modificationTime",), spread=LISTING_SPREAD), root, "landed")
    records = landing.landed_records(read_layer(spark, root, "landed")).withColumn(
        "landed_at", F.col("modificationTime").cast("timestamp_ntz"))
    kept = EstablishmentHistory(spark, layer_path(root, "history"))
    kept.start(current_state(establishments(spark, base_dir), AS_OF))
    kept.add_all(delivered(records, "landed_at"))
    return kept.read()


def merge_landing_into_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds gold from the extract, then upserts the landed records into it in place.

    Gold is stored in identity buckets, so the upsert reads and rewrites only the
    buckets the landed identities fall in (see ``upsert_bucketed_gold``).
    """
    root = _layers_root(spark, "merge_gold")
    gold_path = layer_path(root, refresh.LAYER_GOLD)
    write_bucketed_gold(enrich(clean(establishments(spark, base_dir)), AS_OF), gold_path, GOLD_BUCKETS)
    records = landing.landed_records(
        landing.expand_landing(landing_files(spark, base_dir), carry=("modificationTime",), spread=LISTING_SPREAD)
    )
    upsert_bucketed_gold(spark, gold_path, records, GOLD_BUCKETS, AS_OF)
    return spark.read.parquet(gold_path).select(*GOLD_COLUMNS)
