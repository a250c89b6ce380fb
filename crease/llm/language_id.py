"""Language identification with character language models."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.common import HashArray, pieces, settle

ORDER = 4  # characters in the longest n-gram; each takes 16 bits of its code
LOT = 1 << 18  # characters handled at once; longer texts are cut here, alike in learning and scoring
UNKNOWN = "und"


@cache
def _symbols() -> np.ndarray:
    """By code point: the symbol that models see. Letters stand for themselves, those
    beyond 16 bits for 0xFFFF, and everything else is a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    letters = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.minimum(points, 0xFFFF), 32).astype(np.uint64)


def ngrams(parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of the n-grams that end at each character of the parts, run of
    spaces counted once; the part each belongs to; and whether it ends in a letter.
    Spaces stand before and after each part, so none sees its neighbours."""
    padded = [" " * (ORDER - 1) + part.lower() + " " for part in parts]
    raw = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32)
    symbol = _symbols()[raw]
    code = symbol.copy()
    for back in range(1, ORDER):
        code[back:] |= symbol[:-back] << np.uint64(16 * back)
    sizes = np.array([len(p) for p in padded])
    part = np.repeat(np.arange(len(parts)), sizes)
    use = (code & np.uint64(0xFFFFFFFF)) != (32 << 16 | 32)
    use[np.cumsum(sizes) - sizes] = False  # the first space would follow the neighbour's last one
    code, part = code[use], part[use]
    return code, part, (code & np.uint64(0xFFFF)) != 32


def count_ngrams(docs: DataFrame) -> DataFrame:
    """lang, gram and n: how often each n-gram occurs in each language, over all rows.
    Rows without a lang count as a language of their own, null."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang", dropna=False)["text"]:
                for _, parts in pieces(texts, LOT):
                    grams, n = np.unique(ngrams(parts)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang if isinstance(lang, str) else None,
                                        "gram": grams.view(np.int64), "n": n})

    return (docs.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _each(languages: list[str], value: Callable[[int], Column]) -> Column:
    return F.array(*map(value, range(len(languages))))


def log_probabilities(counts: DataFrame, languages: list[str]) -> DataFrame:
    """gram, n and logs: for every n-gram of ``counts`` how often each language has it, and
    its interpolated Kneser-Ney log-probability in each language.

    The longest n-grams count by occurrence, shorter ones by how many different
    characters precede them; a discount taken from every count goes to the next
    shorter n-gram. N-grams that no language has are there with counts of 0, so all
    their contexts and endings are found, too.
    """
    def ending(size: int) -> Column:
        return F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1))

    levels = [settle(counts.groupBy("gram").agg(_each(languages, lambda i: F.coalesce(
        F.sum(F.when(F.col("lang") == languages[i], F.col("n"))), F.lit(0))).alias("n")))]
    for size in range(ORDER - 1, 0, -1):
        levels.append(settle(levels[-1].groupBy(ending(size).alias("gram")).agg(
            _each(languages, lambda i: F.count_if(F.col("n")[i] > 0)).alias("n"))))

    lower = None
    for size, level in enumerate(reversed(levels), 1):
        once, twice, kinds = level.agg(*(_each(languages, lambda i: F.count_if(test(F.col("n")[i]))) for test in (
            lambda n: n == 1, lambda n: n == 2, lambda n: n > 0))).first()
        discount = [a / (a + 2 * b) if a and b else 0.5 for a, b in zip(once, twice)]
        if lower is None:
            floor = F.array(*(F.lit(1 / (n + 1)) for n in kinds))
            rows = level.withColumn("lower", floor)
        else:
            rows = level.withColumn("ending", ending(size - 1)).join(
                lower.select(F.col("gram").alias("ending"), F.col("p").alias("lower")), "ending")
        context = F.shiftrightunsigned("gram", 16).alias("context")
        contexts = level.groupBy(context).agg(
            _each(languages, lambda i: F.sum(F.col("n")[i])).alias("total"),
            _each(languages, lambda i: F.count_if(F.col("n")[i] > 0)).alias("kinds"))

        def probability(i: int) -> Column:
            n, total, less = F.col("n")[i], F.col("total")[i], F.lit(discount[i])
            passed_on = less * F.col("kinds")[i] * F.col("lower")[i]
            return F.when(total > 0, (F.when(n > 0, n - less).otherwise(0.0) + passed_on) / total
                          ).otherwise(F.col("lower")[i])

        lower = rows.select("*", context).join(contexts, "context").select(
            "gram", "n", _each(languages, probability).alias("p"))
    return settle(lower.select("gram", "n", F.transform("p", lambda p: F.log(p)).alias("logs")))


def usual_costs(table: DataFrame, languages: list[str]) -> np.ndarray:
    """What a text of each language costs per character: mean and deviation over the counts."""
    def moment(power: int) -> Column:
        return _each(languages, lambda i: F.sum(F.col("n")[i] * F.pow(-F.col("logs")[i], F.lit(power))))

    total, first, second = map(np.array, table.agg(*map(moment, range(3))).first())
    mean = first / total
    return np.stack([mean, np.sqrt(np.maximum(second / total - mean ** 2, 0))], axis=1)


def add_costs(texts: DataFrame, block: DataFrame, n_languages: int) -> DataFrame:
    """Per text and language the negative log-probability of the n-grams in ``block``, how
    many of the text's n-grams are there, and how many of these end in a letter."""
    found = block.select("gram", F.col("logs").cast("array<float>").alias("logs")).toArrow()
    logs = found["logs"].combine_chunks().flatten().to_numpy().reshape(-1, n_languages)
    shared = texts.sparkSession.sparkContext.broadcast(HashArray(found["gram"].to_numpy().view(np.uint64), logs))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            cost = np.zeros((len(batch), n_languages))
            size, letters = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for rows, parts in pieces(batch["text"], LOT):
                grams, part, letter = ngrams(parts)
                at, there = known.find(grams)
                at, part, letter = at[there], part[there], letter[there]
                rows = np.asarray(rows)
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                if len(starts):
                    np.subtract.at(cost, rows[part[starts]],
                                   np.add.reduceat(known.values[0][at], starts, axis=0, dtype=np.float64))
                np.add.at(size, rows, np.bincount(part, minlength=len(parts)))
                np.add.at(letters, rows, np.bincount(part[letter], minlength=len(parts)))
            yield batch[["row", "doc_id"]].assign(cost=list(cost), size=size, letters=letters)

    return texts.mapInPandas(add, "row long, doc_id string, cost array<double>, size long, letters long")


def identify_language(docs: DataFrame, learn_from: Column, most_values: int = 1 << 24) -> DataFrame:
    """The language of every text, by models learned from the rows where ``learn_from`` holds.

    The language with the lowest cross-entropy per character wins. Returns doc_id,
    lang_pred (``und`` for null texts, texts without a letter, or if there was
    nothing to learn from), score (the winner's share of the probability, with
    evidence from at most 100 characters), cross_entropy and reliable: false when a
    text costs far more than the language's own texts do, as junk and unknown
    languages do; such texts get half the score.

    The models keep every n-gram. A task holds at most about ``most_values``
    log-probabilities; larger models are split into blocks by a hash of the n-gram,
    each block scores all texts, and the blocks' costs are added up per text.
    """
    counts = settle(count_ngrams(docs.select("text", F.when(learn_from, F.col("lang")).alias("lang"))))
    languages = sorted(row["lang"] for row in counts.where("lang IS NOT NULL").select("lang").distinct().collect())
    if not languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("cross_entropy"), F.lit(False).alias("reliable"))
    table = log_probabilities(counts, languages)
    usual = usual_costs(table, languages)
    blocks = -(-table.count() * len(languages) // most_values)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("doc_id"), "text")
    if blocks > 1:
        texts = settle(texts)  # every block must see the same row numbers
    costs = reduce(DataFrame.unionAll, (
        add_costs(texts, table.where(F.pmod(F.xxhash64("gram"), F.lit(blocks)) == block), len(languages))
        for block in range(blocks)))
    if blocks > 1:
        costs = costs.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), _each(languages, lambda i: F.sum(F.col("cost")[i])).alias("cost"),
            F.sum("size").alias("size"), F.sum("letters").alias("letters"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            if not len(batch):
                continue
            size, known = batch["size"].to_numpy(), batch["letters"].to_numpy() > 0
            cost = np.stack(batch["cost"]) / np.maximum(size, 1)[:, None]
            best = cost.argmin(axis=1)
            lowest = cost[np.arange(len(cost)), best]
            odds = np.exp((lowest[:, None] - cost) * np.minimum(size, 100)[:, None])
            mean, deviation = usual[best].T
            reliable = lowest <= mean + deviation * (0.5 + 4 / np.sqrt(np.maximum(size, 1)))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "lang_pred": names[np.where(known, best, len(names) - 1)],
                "score": np.where(known, np.where(reliable, 1, 0.5) / odds.sum(axis=1), 0.0),
                "cross_entropy": np.where(known, lowest, np.nan), "reliable": reliable & known})

    return (costs.select("doc_id", "cost", "size", "letters").mapInPandas(
        identify, "doc_id string, lang_pred string, score double, cross_entropy double, reliable boolean")
        .withColumn("doc_id", F.col("doc_id").cast(id_type)))
