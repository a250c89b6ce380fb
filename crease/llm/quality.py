"""Text quality by logistic regression on hashed word n-grams."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import map_with_ids

# Words are runs of letters and digits; runs of other characters count as words, too, since
# junk shows in them. Upper case is kept for the same reason.
TOKEN = re.compile(r"[^\W_]+|(?:[^\w\s]|_)+")
AGAIN = zlib.crc32(b"\n")  # stands for a word that repeats the one before
START = 1  # stands before the first word
STRETCH = 1 << 20  # characters read at once
BITS = 18
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The slots of a text's words and word pairs, and their weights: a unit vector of
    the square roots of their counts. The first slot belongs to every text."""
    counts, text, at = np.zeros(0), text or "", 0
    found, before = [], START
    while at < len(text):
        end = text.find(" ", at + STRETCH)
        end = len(text) if end < 0 else end
        words = np.array([before, *(zlib.crc32(word.encode()) for word in TOKEN.findall(text[at:end]))], np.uint64)
        at, before = end, words[-1]
        words[1:][words[1:] == words[:-1]] = AGAIN
        pairs = (words[:-1] * FACTOR + words[1:]) * FACTOR
        hashed = np.concatenate([words[1:] * FACTOR, pairs]) >> np.uint64(64 - BITS)
        found.append(np.unique(hashed, return_counts=True))
    if found:
        slots, which = np.unique(np.concatenate([slots for slots, _ in found]), return_inverse=True)
        counts = np.sqrt(np.bincount(which, np.concatenate([n for _, n in found])))
        counts /= np.sqrt(counts @ counts)
    else:
        slots = np.zeros(0, np.uint64)
    return np.append(0, slots.astype(np.int64) + 1), np.append(1.0, counts)


def follow_the_leader(examples: Iterable[tuple[np.ndarray, np.ndarray, float]], passes: int, rate: float = 2.0,
                      sparsity: float = 0.01, shrink: float = 0.001) -> np.ndarray:
    """The weights after follow-the-regularised-leader updates over the examples in turn.

    Each slot keeps the sum of its gradients, adjusted for the weights they were taken at,
    and of their squares. Its weight minimises that linear loss plus both penalties.
    """
    slope, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = slope[at]
        return -np.sign(z) * np.maximum(np.abs(z) - sparsity, 0) / ((1 + np.sqrt(squares[at])) / rate + shrink)

    examples = list(examples)
    for _ in range(passes):
        for slots, values, label in examples:
            now = weights(slots)
            gradient = (1 / (1 + np.exp(-(now @ values))) - label) * values
            grown = squares[slots] + gradient ** 2
            slope[slots] += gradient - (np.sqrt(grown) - np.sqrt(squares[slots])) / rate * now
            squares[slots] = grown
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, most_examples: int, shards: int, passes: int) -> np.ndarray:
    """Weights averaged over ``shards`` models, each trained on its share of the labelled texts."""
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples))
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards)).alias("shard"),
        F.xxhash64("doc_id", F.lit(2)).alias("turn"), "text", "quality")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = [word_features(text) for text in batch["text"]]
            yield batch[["shard", "turn", "quality"]].assign(
                slots=[slots.astype(np.int32).tobytes() for slots, _ in read],
                shares=[values.astype(np.float32).tobytes() for _, values in read])

    def learn(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["turn", "slots"])
        learned = follow_the_leader(((np.frombuffer(slots, np.int32), np.frombuffer(shares, np.float32), label) for
                                     slots, shares, label in zip(shard["slots"], shard["shares"], shard["quality"])), passes)
        used = np.flatnonzero(learned)
        return pd.DataFrame({"slot": used, "weight": learned[used]})

    parts = (examples.mapInPandas(read, "shard long, turn long, quality int, slots binary, shares binary")
             .groupBy("shard").applyInPandas(learn, "slot int, weight double"))
    learned = parts.groupBy("slot").agg(F.sum("weight").alias("weight")).toPandas()
    weights = np.zeros((1 << BITS) + 1)
    weights[learned["slot"]] = learned["weight"] / shards
    return weights


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, most_examples: int = 20_000,
                  shards: int = 4, passes: int = 10) -> DataFrame:
    """How likely each text is of good quality: doc_id, score and predicted (1 from ``threshold`` on).

    ``labels`` has doc_id and quality (0 or 1; null rows don't count). At most
    ``most_examples`` of them, chosen by a hash of their id, train the model, so a task trains on a
    bounded share of them; every text is scored whole. Null and empty texts get the score
    that the model gives to a text without words; without any usable label every score is 0.5.
    Repeated rows are scored alike, and those with a label are learned from as often as they occur.
    Other columns are ignored.
    """
    weights = train(docs, labels, most_examples, shards, passes)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = [shared.value[slots] @ values for slots, values in map(word_features, batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.array(sums)))})

    return map_with_ids(docs.select("doc_id", "text"), score, "score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
