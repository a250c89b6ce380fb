"""Toxicity by the nearest labelled examples."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import map_with_ids, settle

LETTERS = re.compile(r"[^\W\d_]+")
STEM = 4
BLOCK = 64


def telling_words(examples: DataFrame, least_chi2: float = 30.0) -> list[str]:
    """The words and word stems whose presence depends on the label, by the
    chi-squared test. A stem, the first ``STEM`` letters and a star, catches
    forms of a word that no example has."""
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    stems = F.transform(found, lambda word: F.concat(F.substring(word, 1, STEM), F.lit("*")))
    words = examples.select("toxic", F.explode(F.array_union(found, stems)).alias("word"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")
                                       ).where("a + b >= 5")
    totals = examples.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    n = F.col("toxic") + F.col("clean")
    c, d = F.col("toxic") - F.col("a"), F.col("clean") - F.col("b")
    chi2 = F.try_divide(n * F.pow(F.col("a") * d - F.col("b") * c, F.lit(2)),
                        (F.col("a") + F.col("b")).cast("double") * (c + d) * F.col("toxic") * F.col("clean"))
    best = (counts.join(F.broadcast(totals)).withColumn("chi2", chi2).where(F.col("chi2") >= least_chi2)
            .orderBy(F.desc("chi2"), "word"))
    return [row["word"] for row in best.collect()]


def word_counts(text: str | None, words: dict[str, int], limit: int = 1 << 20) -> Counter:
    """How often each of ``words``, stems among them, occurs; long texts are read in stretches cut at a space."""
    found, at, text = Counter(), 0, text or ""
    while at < len(text):
        end = text.find(" ", at + limit)
        end = len(text) if end < 0 else end
        read = LETTERS.findall(text[at:end].lower())
        found.update(filter(words.__contains__, read))
        found.update(filter(words.__contains__, [word[:STEM] + "*" for word in read]))
        at = end
    return found


def count_words(docs: DataFrame, words: list[str]) -> DataFrame:
    """For every text doc_id and two arrays: which of ``words`` occur, and how often."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {word: i for i, word in enumerate(words)}
        for batch in batches:
            counted = [word_counts(text, known) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "words": [[known[w] for w in c] for c in counted],
                                "counts": [list(c.values()) for c in counted]})

    return map_with_ids(docs.select("doc_id", "text"), count, "words array<int>, counts array<int>")


def flat(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counts of ``count_words`` as three arrays: row, word and how often it occurs there."""
    words, counts = (rows[name].combine_chunks() for name in ("words", "counts"))
    row = np.repeat(np.arange(len(rows)), np.diff(words.offsets))
    return row, words.flatten().to_numpy(), counts.flatten().to_numpy()


class NearestExamples:
    """Exact cosine search over labelled TF-IDF vectors through a block-max inverted index.

    Examples with equal vectors form one entry. Entries lie in blocks; a block stores its
    entries' weights and, for each term, their maximum. A query adds up the maxima, visits
    blocks in falling order of that bound, more at a time as it goes, and stops once the
    bound is below its k-th best cosine.
    """

    def __init__(self, examples: pa.Table, idf: np.ndarray, k: int = 15):
        self.idf, self.k = idf, k
        toxic, ids = examples["toxic"].to_numpy(), examples["doc_id"].to_numpy()
        vectors = self.vectors(examples)
        # Examples with the same telling words get into the same blocks, so that the bounds are tight.
        order = sorted(range(len(vectors)), key=lambda i: [*zip((-vectors[i][0]).tolist(), vectors[i][1].tolist())])
        vectors, toxic, ids = [vectors[i] for i in order], toxic[order], ids[order]
        entries: dict[bytes, int] = {}
        where = np.array([entries.setdefault(terms.tobytes() + weights.tobytes(), len(entries))
                          for terms, weights in vectors], int)
        first = np.unique(where, return_index=True)[1]
        self.size, self.toxic = np.bincount(where).astype(float), np.bincount(where, toxic)
        self.ids, self.prior = ids[first], (toxic.mean() if len(toxic) else 0.0)
        self.blocks = []
        self.highest = np.zeros((len(idf) + 1, -(-len(first) // BLOCK)))  # term, block
        for block, highest in enumerate(self.highest.T):
            own = [vectors[i] for i in first[block * BLOCK:(block + 1) * BLOCK]]
            terms, weights = (np.concatenate(part) for part in zip(*own))
            np.maximum.at(highest, terms, weights)
            self.blocks.append((block * BLOCK + np.arange(len(own)), [len(t) for t, _ in own], terms, weights))
        self.known: dict[bytes, tuple] = {}

    def vectors(self, rows: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        """The terms of each row's unit TF-IDF vector and their weights. A last term that every text
        has once keeps the cosine sensitive to how much of the other terms there is."""
        row, word, count = flat(rows)
        order = np.lexsort((word, row))
        row, word, weight = row[order], word[order], (np.log1p(count) * self.idf[word])[order]
        common = self.idf.mean() if len(self.idf) else 1.0
        length = np.sqrt(np.bincount(row, weight ** 2, len(rows)) + common ** 2)
        ends = np.cumsum(np.bincount(row, minlength=len(rows)))
        weight = (weight / length[row]).round(6)
        return [(np.append(word[start:end], len(self.idf)), np.append(weight[start:end], last))
                for start, end, last in zip([0, *ends], ends, (common / length).round(6))]

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k most similar entries and their cosines."""
        query = np.zeros(len(self.idf) + 1)
        query[terms] = weights
        bound = weights @ self.highest[terms]
        found, cosines = np.zeros(0, int), np.zeros(0)
        order, at, wave = np.argsort(-bound, kind="stable"), 0, 4
        while at < len(order):
            near = order[at:at + wave]
            if len(found) == self.k:
                near = near[bound[near] > cosines[-1]]
                if not len(near):
                    break
            at, wave = at + wave, wave * 2
            entries, sizes, held, weight = map(np.concatenate, zip(*(self.blocks[block] for block in near)))
            found = np.append(found, entries)
            cosines = np.append(cosines, np.add.reduceat(query[held] * weight, np.cumsum(sizes) - sizes))
            best = np.lexsort((found, -cosines))[:self.k]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def score(self, terms: np.ndarray, weights: np.ndarray) -> tuple[float, list[int]]:
        """The distance-weighted share of toxic examples, drawn to the prior where
        there are few near ones, and the ids of the nearest examples."""
        key = terms.tobytes() + weights.tobytes()
        if key not in self.known:
            found, cosines = self.nearest(terms, weights)
            votes = np.minimum(self.size[found], 50) * np.exp((cosines - cosines[0]) / 0.05)
            rate = self.toxic[found] / self.size[found]
            self.known[key] = (float((votes @ rate + 0.1 * self.prior) / (votes.sum() + 0.1)),
                               self.ids[found[:3]].tolist())
            if len(self.known) > 50_000:
                self.known.pop(next(iter(self.known)))
        return self.known[key]


def score_toxicity(docs: DataFrame, labels: DataFrame, most_examples: int = 20_000, threshold: float = 0.7) -> DataFrame:
    """How toxic each text is, judged by the labelled examples most like it.

    ``labels`` has doc_id and toxic (0 or 1; null rows don't count). At most
    ``most_examples`` of them, chosen by a hash of their id, serve as examples and
    choose the words that matter, so the index has a fixed bound; document
    frequencies come from all texts. Returns doc_id, score, predicted (1 from
    ``threshold`` on) and evidence (ids of up to three nearest examples). Null and
    empty texts are scored as texts without telling words; without any usable
    label every score is 0.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples))
    docs = docs.select("doc_id", "text")
    examples = docs.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
    words = telling_words(examples)
    counted = settle(count_words(docs, words))
    n, present = len(words), np.zeros(len(words))

    def occur(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = np.zeros(n, np.int64)
        for batch in batches:
            for found in batch["words"]:
                texts[found] += 1
        yield pd.DataFrame({"word": np.arange(n), "texts": texts})

    for row in (counted.select("words").mapInPandas(occur, "word int, texts long")
                .groupBy("word").agg(F.sum("texts").alias("texts")).collect()):
        present[row["word"]] = row["texts"]
    idf = np.log((1 + counted.count()) / (1 + present))
    sample = counted.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").limit(most_examples).toArrow()
    if not len(sample):
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"),
                           F.array().cast("array<long>").alias("evidence"))
    index = docs.sparkSession.sparkContext.broadcast(NearestExamples(sample, idf))
    result = pa.schema([("doc_id", sample.schema.field("doc_id").type), ("score", pa.float64()),
                        ("predicted", pa.int32()), ("evidence", pa.list_(pa.int64()))])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = index.value
        for batch in batches:
            found = [near.score(*vector) for vector in near.vectors(pa.Table.from_batches([batch]))]
            scores = [score for score, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32()),
                 pa.array([ids for _, ids in found], pa.list_(pa.int64()))], schema=result)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(judge, f"doc_id {id_type}, score double, predicted int, evidence array<long>")
