"""Writing tables as versions, reading the current version, naming intermediates.

A table is a folder of versions ``v=<time>-<id>``; each write creates a new
version folder and never deletes anything, so replacing a table is writing
a newer version, a reader never sees a half-written one (a version counts
once Spark's committer has written its ``_SUCCESS`` marker), and a rerun
after a stop simply writes again. Old versions stay until an operator
removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
DONE_MARKER = "_SUCCESS"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def mark_done(spark: SparkSession, folder: str) -> None:
    """Create the completion marker of a folder written outside a DataFrame writer."""
    fs, p = filesystem(spark, f"{folder}/{DONE_MARKER}")
    fs.create(p, False).close()


def new_version_path(path: str) -> str:
    return f"{path}/{VERSION_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Completed version folders of a table, oldest first."""
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            child = f"{path}/{name}"
            if path_exists(spark, f"{child}/{DONE_MARKER}"):
                out.append(child)
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> str | None:
    versions = complete_versions(spark, path)
    return versions[-1] if versions else None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path``; return the version folder.

    The write is one Spark job with the output committer. ``sort_by`` stores
    the rows in that order (a range-partitioned sort, one sorted file per range).
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    version = new_version_path(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The current version of the table at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of the table at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version)


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Register ``df`` under ``name``; with a path, write it there as a new version first.

    Registering again replaces the earlier view. Without a path the result
    stays a lazy view, so later queries still get column pruning and filter
    pushdown into the sources; with a path the lineage is cut at the table.
    """
    spark: SparkSession = df.sparkSession
    if path is not None:
        write_table(df, path)
        df = read_table(spark, path)
    df.createOrReplaceTempView(name)
    return df
