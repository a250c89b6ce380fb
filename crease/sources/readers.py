"""Scans of the feeds with their declared schemas.

Every reader passes the schema to the scan instead of inferring it, so
column pruning and filter pushdown reach the Parquet files and a feed with
a changed type fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.schemas import (
    DELIVERIES_SCHEMA, MATCHES_SCHEMA, PAGES_SCHEMA, REQUEST_MATCHES_SCHEMA, REQUESTS_SCHEMA, TEAM_SHEETS_SCHEMA, TRAINING_SCHEMA)


def _read(spark: SparkSession, schema, path: str, fmt: str, **options) -> DataFrame:
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("nullValue", options.pop("null_value", ""))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_matches(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The raw match feed, one row per published version of a match."""
    return _read(spark, MATCHES_SCHEMA, path, fmt, **options)


def read_deliveries(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The raw ball feed. A CSV feed may name the over column ``over``."""
    if fmt == "csv":
        raw = spark.read.option("header", "true").option(
            "nullValue", options.pop("null_value", "")).csv(path)
        if "over" in raw.columns and "over_no" not in raw.columns:
            raw = raw.withColumnRenamed("over", "over_no")
        return raw.select([F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in DELIVERIES_SCHEMA.fields])
    return _read(spark, DELIVERIES_SCHEMA, path, fmt, **options)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved commentary pages stored as a table of (page_id, ..., html)."""
    return _read(spark, PAGES_SCHEMA, path, "parquet")


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of saved HTML files, one row per file with its path as page_id."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("page_id"),
                    F.col("value").alias("html")))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Requests to predict a player's fantasy points."""
    return _read(spark, REQUESTS_SCHEMA, path, "parquet")


def read_request_matches(spark: SparkSession, path: str) -> DataFrame:
    """The match that each prediction request was about."""
    return _read(spark, REQUEST_MATCHES_SCHEMA, path, "parquet")


def read_team_sheets(spark: SparkSession, path: str) -> DataFrame:
    """The players named in each side for a match, with batting hand and bowling style."""
    return _read(spark, TEAM_SHEETS_SCHEMA, path, "parquet")


def read_training_set(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The exported model training table."""
    return _read(spark, TRAINING_SCHEMA, path, fmt)
