"""Where jobs keep their stored tables, stream checkpoints and exports.

A store is a folder of Parquet tables. On a cluster it must be shared storage, so the
default store lives under the folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Ids and times take about half the space that they take under the default codec.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` as set on the session.

    A session on one machine may leave it unset and gets the SQL warehouse folder. On a
    cluster that could be each machine's own disk, so there it is an error.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_dir(spark).rstrip('/')}/rdd-checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


class Store:
    """A folder of named Parquet tables, plus checkpoint and export locations."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def export(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def exists(self, spark: SparkSession, name: str) -> bool:
        """True when table ``name`` was completely written (its commit marker exists)."""
        try:
            spark.read.format("text").load(self.path(name) + "/_SUCCESS")
        except AnalysisException:
            return False
        return True

    def has_data(self, spark: SparkSession, name: str) -> bool:
        """True when table ``name`` holds readable Parquet data.

        For tables written by dynamic partition overwrite, which leaves no commit marker.
        """
        try:
            spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Replace table ``name`` with ``df``; rerunning gives the same table."""
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))


def default_store(spark: SparkSession, data_dir: str) -> Store:
    """The store for jobs over ``data_dir``: one stable folder per input folder.

    Stable, so that a rerun or a restarted stream finds its earlier state. A URI names the
    same store from any working directory.
    """
    whole = data_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", data_dir) else os.path.abspath(data_dir)
    key = hashlib.sha1(whole.encode()).hexdigest()[:12]
    return Store(f"{shared_dir(spark).rstrip('/')}/marketlens-store/{key}")


def materialize_table(df: DataFrame, store: Store, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store a query result as table ``name`` (replacing it) and return the stored table.

    Later jobs read the stored rows instead of recomputing them; the returned DataFrame
    reads the files, so its lineage starts at the table.
    """
    store.overwrite(df, name, partition_by)
    return store.read(df.sparkSession, name)
