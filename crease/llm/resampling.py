"""Choosing the documents that look most like a target collection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import map_with_ids, settle
from crease.llm.span_hash import word_run_crcs
from crease.operators.ranks import number_rows


def count_buckets(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, crcs in word_run_crcs(batch["text"], longest):
                total += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = (texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket")
               .agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(buckets, np.int64)
    total[counted["bucket"]] = counted["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more often the target has each bucket than the source: the logarithm of the
    ratio of their shares (each count plus one), in thousandths, rounded down."""
    size = len(source)
    ratio = (target + 1.0) * float(source.sum() + size) / ((source + 1.0) * float(target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000,
             longest: int = 3, seed: int = 42) -> DataFrame:
    """Draw ``percent`` % of the documents, those like the ``target`` texts more likely.

    Texts are compared by their runs of 1 to ``longest`` words, hashed into ``buckets``. A document's
    weight is the sum of its runs' gains (``bucket_gains``); with Gumbel noise added, the
    highest scores are a sample without replacement in proportion to exp(weight / 1000).
    The noise depends on the id and the seed alone, so reruns agree.

    Returns doc_id, n_features (runs), weight, score and rank (from 1; null if not drawn), one
    row per input row. Documents with fewer than ``least_words`` words are not drawn. Null and
    empty texts have no runs and weight 0. Repeated rows are drawn one by one, ties go
    to the smaller doc_id, and rows without an id share one noise. Long texts are read
    whole, in stretches. Other columns are ignored.
    """
    gains = bucket_gains(count_buckets(docs, buckets, longest), count_buckets(target, buckets, longest))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, weight = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for rows, crcs in word_run_crcs(batch["text"], longest):
                n += np.bincount(rows, minlength=len(batch))
                weight += np.bincount(rows, gains[crcs % np.uint32(buckets)], len(batch)).astype(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_features": n, "weight": weight})

    # n words have n + (n - 1) + ... runs, so the number of runs tells the number of words.
    least_runs = sum(max(0, least_words - back) for back in range(longest))
    noise = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), "doc_id"), 256), 1, 8), 16, 10).cast("long")
    luck = F.floor(-1000 * F.log(-F.log((noise + 0.5) / float(1 << 32))))
    scored = (map_with_ids(docs.select("doc_id", "text"), weigh, "n_features long, weight long")
              .withColumn("score", F.col("weight") + luck).withColumn("enough", F.col("n_features") >= least_runs))
    placed = number_rows(settle(scored), F.desc("enough"), F.desc("score"), "doc_id", name="rank")
    drawn = placed.where("enough").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(
        F.col("rank") < drawn, F.col("rank") + 1).alias("rank"))
