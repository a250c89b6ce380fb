"""Near-duplicate documents: a self-join on the Jaccard similarity of word n-grams."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.llm.common import LOWER, SPREAD, UPPER, map_with_ids, settle, small_or_shuffled
from crease.llm.graph import components

SPACE = re.compile(r"[\x20\x09-\x0D]")
FOLD = bytes.maketrans(UPPER.encode() + b"\t\n\v\f\r", LOWER.encode() + b" " * 5)
FACTOR = np.uint64(0xD6E8FEB86659FD93)
LOT = 1 << 17  # characters hashed together, so that the arrays stay in cache
SLOTS = 18  # bits of a shingle that choose its counter


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * SPREAD
    return h ^ (h >> np.uint64(29))


def _stretches(text: str, limit: int) -> Iterator[bytes]:
    """The text in stretches of about ``limit`` characters, cut at white space."""
    at = 0
    while at < len(text):
        cut = SPACE.search(text, at + limit)
        end = cut.start() if cut else len(text)
        yield text[at:end].encode().translate(FOLD)
        at = end


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``FACTOR`` and of its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
    return np.cumprod(np.full(n, FACTOR)), np.cumprod(np.full(n, inverse))


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of folded data, and where the words start.

    A word's hash is the difference of two running sums, scaled back to its start.
    """
    chars = np.frombuffer(b" " + data + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(chars != 32))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(1 << max(LOT + 4096, len(chars)).bit_length())
    sums = np.cumsum(chars * power[:len(chars)], dtype=np.uint64)
    return _mix((sums[ends] - sums[starts]) * inverse[starts]), starts


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order."""
    lot: list[bytes] = []

    def finish() -> Iterator[np.ndarray]:
        hashes, starts = _hash_words(b" ".join(lot))
        ends = np.searchsorted(starts, np.cumsum([len(part) + 1 for part in lot]))
        for start, end in zip([0, *ends], ends):
            yield hashes[start:end]
        lot.clear()

    size = 0
    for text in texts:
        text = text or ""
        if lot and size + len(text) > LOT:
            yield from finish()
            size = 0
        if len(text) > LOT:
            yield np.concatenate([_hash_words(part)[0] for part in _stretches(text, LOT)])
        else:
            lot.append(text.encode().translate(FOLD))
            size += len(text)
    if lot:
        yield from finish()


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text its distinct runs of ``size`` words (A-Z lower-cased) as sorted hashes.

    A text with fewer words has them all as its one shingle; one without words has none.
    """
    for words in word_hashes(texts):
        n = max(min(1, len(words)), len(words) - size + 1)
        hashes = np.full(n, min(len(words), size), np.uint64)
        for i in range(min(size, len(words))):
            hashes = hashes * FACTOR + words[i:i + n]
        yield np.unique(_mix(hashes))


def rarity_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How common shingles are, by the top bits of their hash, from counts over all texts.

    The counters are of fixed number whatever the corpus, so they fit any task. They
    only arrange shingles; wrong guesses cost time but no links.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << SLOTS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], size):
                np.add.at(counts, (shingles >> np.uint64(64 - SLOTS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": used, "n": counts[used]})

    counts = np.zeros(1 << SLOTS)
    found = (docs.select("text").mapInPandas(count, "slot int, n long").groupBy("slot")
             .agg(F.sum("n").alias("n")).toPandas())
    counts[found["slot"]] = found["n"]
    usual = counts.mean() + 4 * counts.mean() ** 0.5 + 8
    return np.clip(np.log2(np.maximum(counts, 1) / usual) * 4 + 1, 0, 63).astype(np.uint64)


def ordered(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The shingles as integers whose natural order puts rare ones first."""
    level = levels[(shingles >> np.uint64(64 - SLOTS)).astype(np.int64)]
    return np.sort((level << np.uint64(58)) | (shingles & np.uint64((1 << 58) - 1)))


def needed_overlap(a: int, b: int, percent: int) -> int:
    """The fewest common elements with which sets of these sizes are similar enough."""
    return -(-percent * (a + b) // (100 + percent))


def similar_sets(probe: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the ordered sets are similar enough to the probe.

    The sets form a prefix tree: in sorted order, each one starts at the node where it
    leaves its predecessor and takes over the overlap counted up to there. A branch
    is left as soon as the rest of the probe can't lift the overlap to what even the
    smallest set would need; sets that start with it are not looked at.
    """
    similar = np.zeros(len(sets), bool)
    least = needed_overlap(len(probe), min(map(len, sets)), percent)
    before, overlap, dead = np.zeros(0, np.uint64), np.zeros(1, np.int64), None
    for i in sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes()):
        one = sets[i]
        common = min(len(before), len(one))
        differs = np.flatnonzero(before[:common] != one[:common])
        shared = int(differs[0]) if len(differs) else common
        if dead is not None and shared >= dead:
            continue
        new = one[shared:]
        at = np.searchsorted(probe, new)
        hit = probe[np.minimum(at, len(probe) - 1)] == new
        overlap = np.append(overlap[:shared + 1], overlap[shared] + np.cumsum(hit))
        hopeless = np.flatnonzero(overlap[shared + 1:] + len(probe) - at - hit < least)
        dead = shared + 1 + int(hopeless[0]) if len(hopeless) else None
        before = one
        similar[i] = overlap[-1] >= needed_overlap(len(probe), len(one), percent)
    return similar


def _could_begin(place: str, n: str, other_n: str, percent: int) -> Column:
    """Whether the rarest shingle shared with a similar set of size ``other_n`` can stand
    at ``place``: all others that they must share come after it."""
    return F.expr(f"{place} <= {n} - ({percent} * ({n} + {other_n}) + {99 + percent}) DIV {100 + percent}")


def _sharing_enough(pairs: DataFrame, meets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that share as many rare shingles as similar sets must.

    With an overlap of k, at most a_n - k shingles of a are missing in b. So of the
    a_n - percent * a_n + 1 rarest ones of whichever document ends its list first, at
    least k - percent * a_n + 1 are on both lists.
    """
    a, b = (meets.select(F.col("doc_id").alias(c), F.col("n").alias(f"{c}_n"), "token") for c in "ab")
    return (pairs.join(b, "b").join(a, ["a", "token"]).groupBy("a", "b", "a_n", "b_n")
            .agg(F.count("*").alias("shared"))
            .where(f"shared >= ({percent} * (a_n + b_n) + {99 + percent}) DIV {100 + percent}"
                   f" - ({percent} * greatest(a_n, b_n) + 99) DIV 100 + 1"))


def _verify(pairs: DataFrame, docs: DataFrame, levels, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough.

    Each b is read where its text lies and sent to a, so its set is shuffled once a pair.
    """
    def sets(side: str):
        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                text, texts = pd.factorize(batch["text"].fillna(""))
                found = pd.Series([ordered(s, levels.value).tobytes() for s in shingle_sets(texts, size)], dtype=object)
                yield batch.drop(columns="text").assign(**{f"{side}_set": found.reindex(text).to_numpy()})
        return read

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (_, probe), group in batch.groupby(["a", "a_set"]):
                good = similar_sets(np.frombuffer(probe, np.uint64),
                                    [np.frombuffer(s, np.uint64) for s in group["b_set"]], percent)
                yield group.loc[good, ["a", "b"]]

    pairs = small_or_shuffled(pairs.select("a", "b"))
    firsts = small_or_shuffled(pairs.select("a").distinct())
    a = (docs.join(firsts, F.col("doc_id") == F.col("a")).select("a", "text")
         .mapInPandas(sets("a"), "a long, a_set binary").where("length(a_set) > 0"))
    b = (docs.join(pairs, F.col("doc_id") == F.col("b")).select("a", "b", "text")
         .mapInPandas(sets("b"), "a long, b long, b_set binary").where("length(b_set) > 0"))
    return settle(b.join(a, "a").mapInPandas(verify, "a long, b long"))


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar texts, directly or over others.

    Two documents are linked when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``percent`` %. Returns doc_id, n_shingles and component_id (the
    smallest doc_id of the group), one row per input row. Texts without words and
    rows without an id are linked with nothing; rows that repeat an id count as one
    document with the sets of each.

    Equal sets are merged first. Similar sets share one of their rarest shingles, so
    only documents that meet in such a shingle, and share as many as similar sets must,
    are compared. To spare dense groups all their pairs, each document is first compared
    with one leader, the text that most of its group was copied from; then what still
    meets across groups is compared in full.
    """
    docs = docs.select("doc_id", "text")
    levels = docs.sparkSession.sparkContext.broadcast(rarity_levels(docs, size))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tokens in (ordered(s, levels.value) for s in shingle_sets(batch["text"], size)):
                n = len(tokens)
                rare = n - -(-percent * n // 100) + 1 if n else 0
                rows.append((n, hashlib.blake2b(tokens.tobytes(), digest_size=16).digest(),
                             tokens[:rare].view(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "same", "rare"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    read_docs = map_with_ids(docs, read, "n_shingles long, same binary, rare array<long>")
    firsts = read_docs.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("same").agg(F.min("doc_id").alias("first"), F.min_by(
        F.struct("n_shingles", "rare"), "doc_id").alias("set"))
    meets = firsts.select(F.col("first").alias("doc_id"), F.col("set.n_shingles").alias("n"),
                          F.posexplode("set.rare").alias("place", "token"))
    by_token = Window.partitionBy("token")
    meets = settle(meets.withColumn("others", F.count("*").over(by_token)).where("others > 1"))

    verify = partial(_verify, docs=docs, levels=levels, size=size, percent=percent)
    links = verify(_leader_pairs(meets, percent))
    groups = settle(components(links))
    rest = verify(_pairs_across(meets, groups, percent))
    # Read again without the shingles: they take more room than a second reading takes time.
    read_docs = settle(read_docs.drop("rare"))
    usable = read_docs.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = usable.groupBy("same").agg(F.min("doc_id").alias("first"))
    copies = (usable.join(firsts, "same")
              .select(F.col("first").alias("a"), F.col("doc_id").alias("b")).where("a <> b"))
    grouped = groups.select(F.col("component").alias("a"), F.col("id").alias("b"))
    whole = components(grouped.unionAll(rest).unionAll(copies))
    return (read_docs.join(whole.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _leader_pairs(meets: DataFrame, percent: int) -> DataFrame:
    """For each document the one that leads most of the shingles in which it meets others.

    A shingle is led by the document whose rare shingles are the most common ones. Edits
    make shingles of their own, so in a group of edited copies that is the original, or the
    copy nearest to it. Copies may be too far from each other but still near that one.
    """
    common = small_or_shuffled(meets.groupBy("doc_id").agg(
        (F.sum(F.log("others")) / F.first("n")).alias("common")))
    rank = F.struct(-F.col("common"), F.xxhash64("doc_id"), F.col("doc_id").alias("id"))
    first = meets.join(common, "doc_id").groupBy("token").agg(F.min(rank)["id"].alias("leader"))
    chosen = (meets.join(first, "token").where(F.col("leader") != F.col("doc_id"))
              .groupBy("doc_id", "leader").agg(F.count("*").alias("led"))
              .groupBy("doc_id").agg(F.max(F.struct("led", "leader"))["leader"].alias("a"))
              .select("a", F.col("doc_id").alias("b")))
    return _sharing_enough(chosen, meets, percent)


def _pairs_across(meets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents that meet, fit in size and aren't in one group yet.

    Documents are paired only by a shingle that can be the rarest one they share. One that
    comes too late in a document's list for every partner drops out, and so do shingles
    whose remaining documents are all in one group, before any pair is made.
    """
    by_token = Window.partitionBy("token")
    placed = (meets.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id"))
              .withColumn("least_n", F.min("n").over(by_token))
              .where(_could_begin("place", "n", "least_n", percent)))
    open_ones = settle(placed.withColumn("low", F.min("component").over(by_token))
                       .withColumn("high", F.max("component").over(by_token)).where("low < high")
                       .select("token", "doc_id", "n", "place", "component"))
    a, b = (open_ones.select("token", F.col("doc_id").alias(c), F.col("n").alias(f"{c}_n"),
                             F.col("place").alias(f"{c}_place"), F.col("component").alias(f"{c}_in")) for c in "ab")
    fits = ((F.struct("a_n", "a") < F.struct("b_n", "b")) & (F.col("a_in") != F.col("b_in"))
            & _could_begin("a_place", "a_n", "b_n", percent) & _could_begin("b_place", "b_n", "a_n", percent))
    return _sharing_enough(a.join(b, "token").where(fits).select("a", "b").distinct(), meets, percent)
