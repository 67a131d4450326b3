"""Spark session defaults and per-job working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "cytocohort", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only in local mode, when nothing is configured, a fresh folder is made under
    /tmp and registered as the checkpoint folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, in a single pass and in a
    columnar format, so later plans prune columns and recover from lost
    executors by reading the files instead of recomputing.
    """
    spark = df.sparkSession
    path = workspace(spark, f"materialized/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


_MADE: list[str] = []


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one job's tables, below the checkpoint root."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    _MADE.append(path)
    return path


def made_folders() -> list[str]:
    """The job and stage folders handed out by ``workspace`` in this process, oldest first."""
    return list(_MADE)


def remove_own_folders(spark: SparkSession, folders: list[str] | None = None) -> int:
    """Delete job and stage folders this process created; returns how many were removed.

    Only folders handed out by ``workspace`` in this run are touched: all of them,
    or those of ``folders`` among them. DataFrames reading from a removed folder
    must not be used afterwards.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    chosen = [f for f in _MADE if folders is None or f in folders]
    removed = 0
    for folder in chosen:
        _MADE.remove(folder)
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed
