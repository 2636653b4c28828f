"""Sets of tables that are published together, as numbered releases.

Every table of a release lies in folders of its own that nothing writes to again. A
release becomes current when one small file is added to the store's log, so readers see
all of its tables or none: a stop before that leaves the earlier release as it was, and
whatever had been written is never read. Earlier releases stay readable by number, and
one of them can be made current again. A store takes one publisher at a time.

    root/log/entry=<n>/    one row per table: release number, table, its folders
    root/data/<table>/<id> the rows
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.sources.layers import LayerStats, write_observed

_ENTRY_SCHEMA = "release int, table_name string, folders array<string>"
LOG_SCHEMA = f"{_ENTRY_SCHEMA}, entry int"


class ReleaseStore:
    """Releases of tables under ``root``, a new or earlier folder on storage that the whole cluster shares."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # A new store starts with an entry without tables.
        spark.createDataFrame([], _ENTRY_SCHEMA).write.mode("ignore").parquet(f"{self.root}/log/entry=0")

    def log(self) -> DataFrame:
        """Every publication in order of ``entry``; the last one is current."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")

    def current(self) -> int | None:
        """The number of the current release; None before the first."""
        return self.log().agg(F.max_by("release", "entry")).first()[0]

    def folders(self, release: int | None = None) -> dict[str, list[str]]:
        """The folders of each table of a release, by default the current one."""
        log = self.log()
        chosen = log if release is None else log.where(F.col("release") == release)
        last = chosen.agg(F.max("entry")).first()[0]
        if last is None and release is not None:
            raise LookupError(f"no release {release}")
        return {r["table_name"]: list(r["folders"]) for r in log.where(F.col("entry") == last).collect()}

    def write(self, table: str, rows: DataFrame) -> tuple[str, LayerStats]:
        """Writes ``rows`` into a new folder for ``table``; no release holds it yet."""
        folder = f"{self.root}/data/{table}/{uuid.uuid4().hex}"
        return folder, write_observed(rows, folder, mode="error")

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Writes all ``tables`` and then makes them current in one step; returns the release's number."""
        return self.publish_folders({name: [self.write(name, rows)[0]] for name, rows in tables.items()})

    def publish_folders(self, folders: Mapping[str, Sequence[str]]) -> int:
        """Makes tables current that :meth:`write` has written."""
        release = (self.log().agg(F.max("release")).first()[0] or 0) + 1
        self._append(release, folders)
        return release

    def restore(self, release: int) -> None:
        """Makes an earlier release current again."""
        self._append(release, self.folders(release))

    def _append(self, release: int, folders: Mapping[str, Sequence[str]]) -> None:
        entry = (self.log().agg(F.max("entry")).first()[0] or 0) + 1
        rows = self.spark.createDataFrame([(release, name, list(paths)) for name, paths in folders.items()],
                                          _ENTRY_SCHEMA)
        # One task writes one file, which Spark moves into place when it is complete.
        rows.coalesce(1).write.mode("error").parquet(f"{self.root}/log/entry={entry}")

    def read(self, table: str, release: int | None = None) -> DataFrame:
        """A table of a release, by default the current one."""
        return self.spark.read.parquet(*self.folders(release)[table])

    def register(self, release: int | None = None, prefix: str = "") -> list[str]:
        """Gives the session's SQL a view of each table of one release; returns their names."""
        found = self.folders(release)
        for table, paths in found.items():
            self.spark.read.parquet(*paths).createOrReplaceTempView(prefix + table)
        return [prefix + table for table in found]

    def create_tables(self, database: str | None = None, only: Sequence[str] | None = None) -> dict[str, str]:
        """Points a catalog table at each table of the current release (or at those in ``only``); returns their full names.

        No row is copied and no file is deleted: a table that a release gave earlier only changes its place,
        and one that owns its files is renamed to ``<name>_until_<release>``. Each catalog
        table changes on its own; readers of the store see all of them change at once.
        """
        spark, release, names = self.spark, self.current(), {}
        # A name with its database never means a temporary view.
        home = f"`{database or spark.catalog.currentDatabase()}`"
        for table, paths in self.folders().items():
            if only is not None and table not in only:
                continue
            if len(paths) != 1:
                raise ValueError(f"{table} lies in {len(paths)} folders; a catalog table has one")
            name = names[table] = f"{home}.`{table}`"
            schema = spark.read.parquet(paths[0]).schema
            if spark.catalog.tableExists(name):
                kind = spark.catalog.getTable(name).tableType
                if kind == "EXTERNAL" and spark.table(name).schema == schema:
                    place = paths[0].replace("\\", "\\\\").replace("'", "\\'")
                    spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
                    continue
                if kind == "MANAGED":
                    spark.sql(f"ALTER TABLE {name} RENAME TO {home}.`{table}_until_{release}`")
                else:
                    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")
            spark.catalog.createTable(name, path=paths[0], source="parquet", schema=schema)
        return names

    def counts(self) -> DataFrame:
        """One row per release and table: ``row_count`` as read from the table, and ``is_current``."""
        current, rows = self.current(), []
        for release in sorted(r[0] for r in self.log().select("release").distinct().collect()):
            rows += [(release, table, self.spark.read.parquet(*paths).count(), release == current)
                     for table, paths in self.folders(release).items()]
        return self.spark.createDataFrame(rows, "release int, table_name string, row_count long, is_current boolean")
