"""Jobs over a data folder that apply the operators of this package to its whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import exact_dedup as exact
from crease.llm import jaccard_join as jaccard
from crease.llm import (decontamination, language_id, license_scan, mixing, quality, resampling, suffix_dedup, toxicity,
                        url_filter, warc)
from crease.session import data_file, scratch_path

SITE_RULES = (
    url_filter.site_rule("org/", "allow"),
    url_filter.site_rule("example.org/es/", "block"),
    url_filter.site_rule("example.org/en/1", "block"),
    url_filter.site_rule("com/fr/", "allow"),
    url_filter.site_rule("com/de/", "block"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(data_file(data_dir, name))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which copy of its text stays."""
    return exact.exact_dedup(_table(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by site rules and junk-host patterns."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), SITE_RULES)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document mentions."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list what is read back from them."""
    path = scratch_path(spark, "warc")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path, with_payload=False).where("kind = 'record'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        F.col("file").alias("archive"), F.col("offset").alias("archive_offset"))


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document is in the given fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; a third of the documents lend no labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, labels.where(~_in_fold(3, 1)))
    return scored.select("doc_id", _in_fold(3, 1).alias("held_out"), "score", "predicted", "evidence")


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is not learned from."""
    found = language_id.identify_language(_table(spark, data_dir, "documents"), ~_in_fold(4, 2))
    return found.select("doc_id", _in_fold(4, 2).alias("held_out"), "lang_pred", "score",
                        "cross_entropy", "reliable")


def decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain benchmark items, with the items and where they stand."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 % or more."""
    return jaccard.jaccard_components(_table(spark, data_dir, "documents"), size=4, percent=85)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred earlier."""
    return suffix_dedup.remove_repeats(_table(spark, data_dir, "documents"), least=100).drop("kept")


def resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the documents that look most like the benchmark texts."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the documents lend no labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = quality.score_quality(docs, labels.where(~_in_fold(5, 0)))
    return scored.select("doc_id", _in_fold(5, 0).alias("held_out"), "score", "predicted")
