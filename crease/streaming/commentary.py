"""Streaming commentary extraction: pages in, commentary rows appended out.

A page id seen before is dropped by streaming de-duplication (its state is
one key per page), the extraction is the batch operator, and the Parquet
file sink with its checkpoint commits each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crease.operators.commentary import extract_commentary
from crease.sources.schemas import PAGES_SCHEMA


def start_commentary_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start extracting commentary from a folder of page files into the table at ``out``."""
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(source).dropDuplicates(["page_id"])
    writer = (extract_commentary(pages).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_commentary(spark: SparkSession, out: str) -> DataFrame:
    """The commentary table written by the stream (committed batches only)."""
    return spark.read.parquet(out)
