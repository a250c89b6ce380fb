"""A training corpus from raw documents: filtered, de-duplicated, free of benchmarks, mixed.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir), works on all
documents that the one before kept, and returns documents with the same columns.
``run`` stores each stage's result as Parquet and goes on from there, so a lost
executor costs at most one stage. Rows without a doc_id can't be matched with a
decision and stay, except that the mix takes or leaves them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import keep_documents
from crease.llm.decontamination import find_items
from crease.llm.exact_dedup import exact_dedup
from crease.llm.jaccard_join import jaccard_components
from crease.llm.mixing import mix_sources
from crease.llm.toxicity import score_toxicity
from crease.session import data_file, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents like those labelled toxic."""
    labels = spark.read.parquet(data_file(data_dir, "labels"))
    return keep_documents(docs, score_toxicity(docs, labels).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts keep the document with the smallest id, and of repeated rows one."""
    copies = exact_dedup(docs).where("doc_id <> keep_id")
    return keep_documents(docs, copies).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % common five-word shingles."""
    return keep_documents(docs, jaccard_components(docs, size=5, percent=80).where("doc_id <> component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return keep_documents(docs, find_items(docs, spark.read.parquet(data_file(data_dir, "benchmark"))))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the weighted mix, with ``repeats``: how often to train on each.

    Rows that share an id, or have none, are all taken as often as the one taken most.
    """
    taken = (mix_sources(docs).where("repeats > 0").groupBy(F.col("doc_id").alias("_taken"))
             .agg(F.max("repeats").alias("repeats")))
    return docs.drop("repeats").join(taken, F.col("doc_id").eqNullSafe(F.col("_taken"))).drop("_taken")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(data_file(data_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
