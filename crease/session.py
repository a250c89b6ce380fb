"""Session defaults and the shared storage root for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC timestamps, adaptive execution (runtime join
# selection, partition coalescing, skew-join splitting) and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "crease", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; cluster jobs pass their own master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def small_scans(spark: SparkSession, split: str = "16m") -> SparkSession:
    """A session beside ``spark`` whose tasks read ``split`` of their files at most.

    A load shuffles whole rows, which take many times their compressed size in memory. The
    given session keeps its own settings.
    """
    beside = spark.newSession()
    for name in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        beside.conf.set(name, spark.conf.get(name))
    beside.conf.set("spark.sql.files.maxPartitionBytes", split)
    return beside


def storage_root(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables.

    It is the folder named by ``spark.checkpoint.dir``. When that is unset a
    local session gets a fresh temporary folder (set once per session); a
    cluster session must name a shared folder, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for written tables")
        root = tempfile.mkdtemp(prefix="crease-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named table under the storage root."""
    return f"{storage_root(spark)}/tables/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def data_file(data_dir: str, table: str) -> str:
    """Path of one table in a folder holding one Parquet file per table."""
    return os.path.join(data_dir, f"{table}.parquet")
