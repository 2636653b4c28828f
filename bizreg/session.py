"""Session helpers: a tuned local session, and the shared folder jobs write into.

Jobs write their layers and tables under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage. Only when
it is unset (local runs and tests) is one derived from the warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "bizreg", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme it has for the cluster, so that executors don't take it for a folder of their own."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(place).toString()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one under the warehouse if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return qualified(spark, root)


def materialize(df):
    """Computes ``df`` once into the session's reliable checkpoint folder and returns it.

    Used for small results read more than once (report files plus the returned
    rows, the parts of a summary): later reads come from the checkpoint files,
    which survive a lost executor and cannot go stale the way a cached plan over
    changing input files can.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared checkpoint root, for layers and tables a job replaces."""
    return _join(checkpoint_root(spark), "bizreg", *parts)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint root, unique to this call."""
    return _join(checkpoint_root(spark), "bizreg", "scratch", *parts, uuid.uuid4().hex)
