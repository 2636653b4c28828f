"""Loading landed files once each, and keeping tables that grow with them.

A :class:`~bizreg.sources.releases.ReleaseStore` keeps the tables together with a list of
the files they come from. A load compares the landed files with that list, reads only the
contents of new ones, writes what they give into new folders, and publishes everything as
one release. So what a stopped load has written is never read, and repeating the load
loses and doubles nothing. If a file has landed again with other content, its earlier rows are left
out of the new release; content is compared by digest, so a mere copy changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.layout import DEFAULT_AS_OF, ESTABLISHMENT_COLUMNS
from bizreg.operators.clean import clean
from bizreg.operators.enrich import enrich
from bizreg.operators.quality import faulty_records, source_quality
from bizreg.operators.running_profile import column_states, running_profile
from bizreg.plans.refresh import LAYER_GOLD, LAYER_SILVER_CLEAN, LAYER_SILVER_RAW
from bizreg.session import materialize
from bizreg.sources import files as reading
from bizreg.sources.landed import read_landed, sound_records
from bizreg.sources.releases import ReleaseStore

FILES = "landed_files"
LANDED = "landed"
PROFILES = "column_profiles"
QUALITY = "source_quality"
FAULTY = "faulty_records"

Derive = Callable[[DataFrame], Mapping[str, DataFrame]]


@dataclass(frozen=True)
class LoadReport:
    """Files read, the sources (CSV files and archive members) and records they held, and the current release."""

    files: int
    sources: int
    records: int
    release: int | None


def _new_files(listing: DataFrame, known: DataFrame | None) -> DataFrame:
    """Listed archives and CSV files whose content isn't loaded yet; ``old_digest`` is that of an earlier content."""
    fresh = listing.where(F.col("path").endswith(".zip") | F.col("path").endswith(".csv"))
    if known is None:
        fresh = fresh.withColumn("old_digest", F.lit(None).cast("string"))
    else:
        earlier = known.select("path", F.struct("length", "modificationTime").alias("seen"), F.col("digest").alias("old_digest"))
        fresh = fresh.join(earlier, "path", "left").where(
            ~F.struct("length", "modificationTime").eqNullSafe(F.col("seen"))).drop("seen")

    def add_digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf["digest"] = [reading.sha256_of(uri) for uri in pdf["uri"]]
            yield pdf

    schema = ", ".join(f"`{n}` {t}" for n, t in fresh.dtypes) + ", digest string"
    return materialize(fresh.mapInPandas(add_digest, schema).where(~F.col("digest").eqNullSafe(F.col("old_digest"))))


def _without(store: ReleaseStore, name: str, folders: list[str], replaced: DataFrame) -> list[str]:
    """``folders`` of a table, those with rows of ``replaced`` files written anew without these rows."""
    kept = []
    for folder in folders:
        rows = store.spark.read.parquet(folder)
        if rows.join(replaced, "path", "left_semi").limit(1).count():
            folder, _ = store.write(name, rows.join(replaced, "path", "left_anti"))
        kept.append(folder)
    return kept


def load_new_files(store: ReleaseStore, listing: DataFrame, derive: Derive) -> LoadReport:
    """Loads the files of ``listing`` that ``store`` doesn't hold yet and publishes its tables with their rows.

    ``derive`` gets the new files' rows as ``read_landed`` returns them, which are kept as
    table ``landed``, and gives the rows to add to each table, with the ``path`` of their file.
    """
    folders = store.folders()
    known = store.read(FILES) if folders else None
    fresh = _new_files(listing, known)
    count = fresh.count()
    if not count:
        return LoadReport(0, 0, 0, store.current())

    added = {LANDED: store.write(LANDED, read_landed(fresh))[0]}
    rows = store.spark.read.parquet(added[LANDED])
    # Every file or member read gives either a first record or one row without a number.
    totals = rows.agg(F.count("record_no").alias("records"), F.count_if(
        F.coalesce(F.col("record_no") == 1, F.col("error").isNull())).alias("sources")).first()
    added |= {name: store.write(name, table)[0] for name, table in derive(rows).items()}

    replaced = fresh.where("old_digest is not null").select("path")
    again = replaced.limit(1).count() > 0
    for name, folder in added.items():
        earlier = folders.get(name, [])
        folders[name] = [*(_without(store, name, earlier, replaced) if again else earlier), folder]

    listed = fresh.select("path", "length", "modificationTime", "digest")
    if known is not None:
        listed = known.join(fresh.select("path"), "path", "left_anti").unionByName(listed)
    folders[FILES] = [store.write(FILES, listed)[0]]
    return LoadReport(count, totals["sources"], totals["records"], store.publish_folders(folders))


def refresh_layers(store: ReleaseStore, listing: DataFrame, as_of: _dt.date | str | None = DEFAULT_AS_OF) -> LoadReport:
    """Brings silver raw, silver clean and gold up to date with the landed files, reading only new ones."""

    def layers(rows: DataFrame) -> dict[str, DataFrame]:
        raw = sound_records(rows).select("path", *ESTABLISHMENT_COLUMNS)
        return {LAYER_SILVER_RAW: raw, LAYER_SILVER_CLEAN: clean(raw), LAYER_GOLD: enrich(clean(raw), as_of)}

    return load_new_files(store, listing, layers)


def profile_deliveries(store: ReleaseStore, listing: DataFrame) -> DataFrame:
    """The running profile of all deliveries, after profiling only files that are new."""
    load_new_files(store, listing, lambda rows: {PROFILES: column_states(sound_records(rows))})
    return running_profile(store.read(PROFILES), store.read(FILES))


def check_deliveries(store: ReleaseStore, listing: DataFrame) -> DataFrame:
    """The faults of every landed file, after checking only files that are new.

    The store keeps the faulty records with their places as table ``faulty_records``.
    """

    def checked(rows: DataFrame) -> dict[str, DataFrame]:
        return {QUALITY: source_quality(rows), FAULTY: faulty_records(sound_records(rows))}

    load_new_files(store, listing, checked)
    return store.read(QUALITY)
