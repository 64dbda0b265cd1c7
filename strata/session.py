"""Spark session and shared-storage helpers.

Every job in this package is a plain function over a ``SparkSession``; nothing
holds a session at import time. ``get_session`` builds a session with the
settings the jobs are tuned for (adaptive execution, skew-join splitting, UTC
session time), and ``shared_dir`` hands out folders under the cluster's
``spark.checkpoint.dir`` for checkpoints, stream state and written tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "strata",
                shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must exist, since executors can be lost and only a
    shared store survives that. In local mode (tests, a laptop) a private
    folder is created once and recorded in the session when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="strata-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path and _is_local(spark):
        os.makedirs(path, exist_ok=True)
    return path


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a path pattern and whose write has finished, told by Spark's success marker."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return [f.getPath().getParent().toString() for f in found or []]


def qualified_path(spark: SparkSession, path: str) -> str:
    """A path with the scheme of its store, which Spark's settings decide when it has none."""
    given = spark._jvm.org.apache.hadoop.fs.Path(path)
    return given.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(given).toString()


def output_folder(spark: SparkSession, name: str, given: str | None = None) -> str:
    """Where a job writes its files: the folder ``given``, else a new one below the shared folder.

    The folder doesn't exist yet; a job that is given an existing one fails rather than replace its files.
    """
    return given or f"{shared_dir(spark, name)}/output"


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate once to the shared checkpoint folder and read it back.

    Used for aggregates that several branches of a plan read (a scalar and
    the main branch, both sides of a self-join): Spark would otherwise
    recompute everything below them, including the large shuffles, once per
    branch. The checkpoint also cuts lineage, so a lost executor does not
    send the job back to the raw scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder as Parquet and read it back.

    For tables that several later plans read. Unlike a checkpoint, the files
    are compressed and columnar, and the table read back promises no
    partitioning, so a later join on a skewed key still gets an exchange that
    adaptive execution can split. The folder stays below
    ``spark.checkpoint.dir``, since the result may be read at any later time.
    """
    path = f"{shared_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    A large input already arrives in many splits and is returned as it is;
    a small file read as a single split is spread by a round-robin shuffle
    so parsing or per-row array work uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def table_path(root: str, name: str) -> str:
    """Location of a stored table: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"
