"""Removing long byte strings that already occurred, with a sparse distributed suffix array."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import map_with_ids, SPREAD

GRAM = 32  # bytes in the anchors' grams
SEGMENT = 1 << 17  # bytes of a text handled at once
BLOCK = 16  # neighbouring suffixes that travel together
PENDING = 10_000  # occurrences that wait for a left neighbour that differs


def _mix(h: np.ndarray) -> np.ndarray:
    h = h * SPREAD
    return h ^ (h >> np.uint64(31))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes that start at each place, doubling the length."""
    hashes, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        shift = np.uint64(pow(int(SPREAD), size, 1 << 64))  # else bytes could trade places
        hashes = hashes[:-size] * shift + hashes[size:]
        hashes = _mix(hashes) if size >= 4 else hashes
        size *= 2
    return hashes


def anchors(data: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Group the strings of ``least`` bytes by the gram with the smallest hash in each.

    Returns for each group the gram's hash, a hash of all bytes that its strings cover,
    where the first string starts, how many bytes they cover, and how far into them the
    gram is. Equal strings have
    equal anchors at the same offset, wherever they stand.
    """
    hashes = gram_hashes(data)
    places = np.arange(len(hashes), dtype=np.uint64)
    low = (hashes & ~np.uint64(0xFFFFF)) | places
    width, size = least - GRAM + 1, 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < width:
        low = np.minimum(low[:len(low) - (width - size)], low[width - size:])
    anchor = (low & np.uint64(0xFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    covers = np.diff(np.append(first, len(anchor))) - 1 + least
    content = covers.astype(np.uint64)
    for at in range(0, 2 * least, GRAM):  # the last grams overlap, so that every byte counts
        content = _mix(content + hashes[first + np.minimum(at, covers - GRAM)])
    return hashes[anchor[first]], content, first, covers, anchor[first] - first


def find_anchors(docs: DataFrame, least: int) -> DataFrame:
    """The anchors of all texts: gram, content, doc_id, start, covers and inside."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lot, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = np.frombuffer((text or "").encode(), np.uint8)
                for at in range(0, len(data) - least + 1, SEGMENT):
                    gram, content, start, covers, inside = anchors(data[at:at + SEGMENT + least - 1], least)
                    lot.append((gram, content, np.full(len(gram), doc_id), start + at, covers, inside))
                    size += len(gram)
                if size > 50_000:
                    yield _anchor_frame(lot)
                    lot, size = [], 0
            if lot:
                yield _anchor_frame(lot)

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(
        find, "gram long, content long, doc_id long, start long, covers int, inside int")


def _anchor_frame(lot: list[tuple]) -> pd.DataFrame:
    gram, content, doc_id, start, covers, inside = map(np.concatenate, zip(*lot))
    return pd.DataFrame({"gram": gram.view(np.int64), "content": content.view(np.int64),
                         "doc_id": doc_id, "start": start, "covers": covers, "inside": inside})


def repeated_anchors(found: DataFrame) -> DataFrame:
    """doc_id, start, covers, inside and whole, for anchors whose gram occurs more than once.

    ``whole`` marks those whose covered bytes all occurred earlier, at a smaller
    (doc_id, start). Of the others,
    those whose gram has company are candidates for shorter repeats.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = (None,) * 4
        for batch in batches:
            keys = batch[["gram", "content", "doc_id", "start"]].to_numpy()
            if not len(keys):
                continue
            # A repeated row brings the same anchors again; they did not occur earlier.
            new = np.append(tuple(keys[0]) != last, (keys[1:] != keys[:-1]).any(axis=1))
            batch, (gram, content) = batch[new], keys[new, :2].T
            if not len(gram):
                continue
            same_gram = np.append(gram[0] == last[0], gram[1:] == gram[:-1])
            whole = same_gram & np.append(content[0] == last[1], content[1:] == content[:-1])
            runs = np.flatnonzero(~same_gram | (np.arange(len(gram)) == 0))
            lengths = np.diff(np.append(runs, len(gram)))
            mixed = np.minimum.reduceat(content, runs) != np.maximum.reduceat(content, runs)
            mixed[[0, -1]] = True  # these may go on in the next batch or come from the last one
            last = tuple(keys[-1])
            yield batch.loc[whole | np.repeat(mixed, lengths), ["doc_id", "start", "covers", "inside"]].assign(
                whole=whole[whole | np.repeat(mixed, lengths)])

    return found.repartition("gram").sortWithinPartitions("gram", "content", "doc_id", "start").mapInPandas(
        split, "doc_id long, start long, covers int, inside int, whole boolean")


def candidate_suffixes(docs: DataFrame, candidates: DataFrame, least: int) -> DataFrame:
    """The suffixes that start in the candidates' stretches, sorted within partitions
    that hold all suffixes with the same first ``least`` bytes.

    A stretch travels in blocks of ``BLOCK`` neighbouring suffixes, counted from its gram.
    All of them have the same bytes in the middle, and so does every equal suffix in a
    block elsewhere; these bytes choose the partition. Returns suffix, before (the byte
    in front, -1 at a block's start), doc_id and start. A suffix ends with its block.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, stretches in zip(batch["doc_id"], batch["text"], batch["stretches"]):
                data = text.encode()
                for start, covers, inside in ((s["start"], s["covers"], s["inside"]) for s in stretches):
                    gram, last = start + inside, start + covers - least
                    for block in range((gram - last) // BLOCK, inside // BLOCK + 1):
                        high = gram - block * BLOCK  # where the block's last suffix starts
                        low, high_here = max(start, high - BLOCK + 1), min(last, high)
                        middle = data[high:high - BLOCK + 1 + least]
                        rows.append((zlib.crc32(middle) << 32 | zlib.adler32(middle),
                                     data[low:high_here + least], doc_id, low))
            yield pd.DataFrame(rows, columns=["middle", "bytes", "doc_id", "low"]).astype({"middle": "uint64"}
                                                                                       ).astype({"middle": "int64"})

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                yield pd.DataFrame([
                    (data[i:], data[i - 1] if i else -1, doc_id, low + i)
                    for data, doc_id, low in zip(part["bytes"], part["doc_id"].tolist(), part["low"].tolist())
                    for i in range(len(data) - least + 1)], columns=["suffix", "before", "doc_id", "start"])

    by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "covers", "inside")).alias("stretches"))
    blocks = _with_text(docs, by_doc, "inner").mapInPandas(
        cut, "middle long, bytes binary, doc_id long, low long")
    return (blocks.repartition("middle")
            .mapInPandas(spread, "suffix binary, before int, doc_id long, start long")
            .sortWithinPartitions("suffix", "doc_id", "start"))


def _with_text(docs: DataFrame, by_doc: DataFrame, how: str) -> DataFrame:
    """Join texts with a table by doc_id. The key is a struct, which is never null, so
    that inner and left joins shuffle the texts alike and Spark does it only once."""
    keyed = docs.select(F.struct("doc_id").alias("key"), "doc_id", "text")
    return keyed.join(by_doc.select(F.struct("doc_id").alias("key"), by_doc.columns[1]), "key", how)


def common_prefixes(suffixes: list[bytes]) -> np.ndarray:
    """How many bytes each suffix shares with the one before it; 0 for the first."""
    sizes = np.array([len(s) for s in suffixes])
    width = int(sizes.max(initial=0)) + 1
    matrix = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in suffixes), np.uint8).reshape(-1, width)
    differs = matrix[1:] != matrix[:-1]
    differs[:, -1] = True
    return np.append(0, np.minimum(differs.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1])))


class RepeatScan:
    """A stack scan over sorted suffixes that reports repeats as their intervals open and close.

    The stack holds the open intervals of suffixes with a common prefix, longest on
    top. An interval is a maximal repeat if its occurrences have different bytes in
    front; otherwise a longer repeat, one byte to the left, covers them. Each interval
    remembers its first occurrence in the corpus, and of two occurrences that meet the
    later one is reported with the interval's length. So every occurrence but the first
    comes out, and none has to wait in memory for the interval's end.
    """

    def __init__(self, least: int):
        self.least, self.stack, self.out = least, [], []

    def _lose(self, interval: list, place: tuple[int, int]) -> None:
        interval[3].append((*place, interval[0]))
        if interval[2] == -1 or len(interval[3]) > PENDING:
            self.out += interval[3]
            interval[3].clear()

    def _meet(self, interval: list, place: tuple[int, int], before: int) -> None:
        if interval[2] != before:
            interval[2] = -1
        if interval[1] != place:  # an inner interval may bring back this one's own first
            interval[1], later = sorted((interval[1], place))
            self._lose(interval, later)

    def step(self, common: int, last: tuple[tuple[int, int], int], place: tuple[int, int], before: int) -> None:
        """Take the next suffix, which shares ``common`` bytes with ``last``."""
        closed = None
        while self.stack and self.stack[-1][0] > common:
            top = self.stack.pop()
            if closed:
                self._meet(top, closed[1], closed[2])
            closed = top
        if common < self.least:
            self.stack.clear()
            return
        if not self.stack or self.stack[-1][0] < common:
            first, front = (closed[1], closed[2]) if closed else last
            self.stack.append([common, first, front, []])
        elif closed:
            self._meet(self.stack[-1], closed[1], closed[2])
        self._meet(self.stack[-1], place, before)


def later_occurrences(suffixes: DataFrame, least: int) -> DataFrame:
    """doc_id, start and covers of all occurrences of maximal repeats but the first ones."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scan, last = RepeatScan(least), None
        for batch in batches:
            if not len(batch):
                continue
            texts = batch["suffix"].tolist()
            common = common_prefixes(([last[2]] if last else [b""]) + texts)[1:]
            rows = list(zip(zip(batch["doc_id"].tolist(), batch["start"].tolist()), batch["before"].tolist()))
            for i in np.flatnonzero((common >= least) | (np.append(least, common[:-1]) >= least)):
                before = rows[i - 1] if i else last[:2] if last else (None, -1)
                scan.step(int(common[i]), before, *rows[i])
            last = (*rows[-1], texts[-1])
            yield pd.DataFrame(scan.out, columns=["doc_id", "start", "covers"], dtype=np.int64)
            scan.out = []
        if last:
            scan.step(0, last[:2], *last[:2])
            yield pd.DataFrame(scan.out, columns=["doc_id", "start", "covers"], dtype=np.int64)

    return suffixes.mapInPandas(scan, "doc_id long, start long, covers int")


def remove_repeats(docs: DataFrame, least: int = 100) -> DataFrame:
    """Remove every byte that lies in a string of ``least`` bytes which also starts earlier:
    in a document with a smaller id, or further ahead in the same one.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and
    kept (the remaining bytes), one row per input row. Texts are taken as UTF-8, so a
    cut may part a character; null texts are empty. Rows without an id keep their text;
    rows that repeat an id are cut alike. ``least`` is from 64 to 1,000.

    Only suffixes near places where repeats begin or end are sorted. Each string of
    ``least`` bytes is anchored at one of its grams; stretches around equal anchors
    that are equal as a whole (by a 64-bit hash) need no closer look, however many
    there are. For the rest a suffix array, spread over the cluster by the suffixes'
    content, yields the maximal repeats.
    """
    anchored = repeated_anchors(find_anchors(docs, least))
    suffixes = candidate_suffixes(docs, anchored.where("NOT whole"), least)
    spans = anchored.where("whole").select("doc_id", "start", "covers").unionAll(later_occurrences(suffixes, least))
    by_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "covers")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data, kept, end, n = (text or "").encode(), [], 0, 0
                for start, stop in sorted((s["start"], s["start"] + s["covers"]) for s in
                                          (spans if spans is not None else ())):
                    if start > end or not n:
                        kept.append(data[end:start])
                        n += 1
                    end = max(end, stop)
                rest = b"".join([*kept, data[end:]])
                rows.append((doc_id, len(data), len(data) - len(rest), n, hashlib.sha256(rest).hexdigest(), rest))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return map_with_ids(
        _with_text(docs, by_doc, "left"), cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
