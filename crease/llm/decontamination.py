"""Finding benchmark items in training text, with a budget for edits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import SPREAD, HashArray, map_with_ids, pieces

FILTER = 20  # bits of a q-gram's hash in the first, coarse test
LOT = 1 << 17  # characters searched together
HITS = 1 << 21  # places in items looked at together
Q = 12  # bytes in a q-gram: long enough to be rare in unrelated text


def normalise(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def qgrams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram that starts at each byte. Chance collisions only add
    regions to verify."""
    n = max(0, len(data) - Q + 1)
    fours = data[:len(data) - 3].astype(np.uint64)
    for i in range(1, 4):
        fours |= data[i:len(data) - 3 + i].astype(np.uint64) << np.uint64(8 * i)
    return ((fours[:n] * SPREAD + fours[4:n + 4]) * SPREAD + fours[8:n + 8]) * SPREAD


def edit_budget(length: np.ndarray, share: float) -> np.ndarray:
    """Allowed edits: a share of the length, and few enough that some q-gram survives."""
    return np.minimum((length * share).astype(int), (length - Q) // Q)


def banded_distance(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a stretch of ``region``, and where it ends.

    Row i, column o of the band compares i bytes of the item with a stretch that ends
    at region[i + o]; the band is as wide as the region is longer than the item.
    """
    width = len(region) - len(item) + 1
    columns = np.arange(width)
    cost = np.zeros(width, int)
    for i, byte in enumerate(item):
        skip_item = np.append(cost[1:], len(item) + 1) + 1
        cost = np.minimum(cost + (region[i:i + width] != byte), skip_item)
        cost = np.minimum.accumulate(cost - columns) + columns  # skipped bytes of the region
    best = int(cost.argmin())
    return int(cost[best]), best + len(item)


class ItemIndex:
    """The q-grams of all items with their places, ready to be counted in diagonal bands."""

    def __init__(self, ids: np.ndarray, texts: list[str], share: float):
        self.items = [np.frombuffer(t.encode(), np.uint8) for t in texts]
        self.ids, self.length = ids, np.array([len(i) for i in self.items])
        self.budget = edit_budget(self.length, share)
        self.least = self.length - Q + 1 - self.budget * Q
        grams = [qgrams(i) for i in self.items]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        known, start, n = np.unique(every[order], return_index=True, return_counts=True)
        self.known = HashArray(known, start, n)
        self.filter = np.zeros(1 << FILTER, bool)
        self.filter[known >> np.uint64(64 - FILTER)] = True
        self.band = int(self.budget.max()) + 1

    def shared(self, parts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The parts that share enough q-grams with the items to match one: the part's
        number, the shared q-grams and their places. No q-gram spans two parts, since
        normalised text has no line breaks."""
        grams = qgrams(np.frombuffer(b"\n".join(parts), np.uint8))
        where = np.flatnonzero(self.filter[grams >> np.uint64(64 - FILTER)])
        where = where[self.known.find(grams[where])[1]]
        starts = np.cumsum([0] + [len(part) + 1 for part in parts])
        limits = np.searchsorted(where, starts)
        for part in np.flatnonzero(np.diff(limits) >= self.least.min()):
            own = where[limits[part]:limits[part + 1]]
            yield int(part), grams[own], own - starts[part]

    def search(self, text: np.ndarray, grams: np.ndarray, where: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """item, place and edits for each region that an item matches.

        With at most k edits an item of n bytes keeps n - q + 1 - kq of its q-grams,
        and their diagonals (place in the text less place in the item) differ by at
        most k. So they fall in two neighbouring bands of more than k diagonals.
        """
        at, _ = self.known.find(grams)
        start, n = self.known.values[0][at], self.known.values[1][at]
        longest = int(self.length.max())
        bands = int(len(text) + longest) // self.band + 2
        key, shared = np.zeros(0, int), np.zeros(0, int)
        lots = np.searchsorted(np.cumsum(n), np.arange(HITS, n.sum(), HITS))
        for lot in np.split(np.arange(len(n)), lots):
            size = n[lot]
            hit = np.repeat(start[lot] - np.cumsum(size) + size, size) + np.arange(size.sum())
            diagonal = np.repeat(where[lot], size) - self.place[hit] + longest
            found, times = np.unique(self.item[hit] * bands + diagonal // self.band, return_counts=True)
            key, back = np.unique(np.append(key, found), return_inverse=True)
            shared = np.bincount(back, np.append(shared, times), len(key)).astype(int)
        after = np.append(np.where(np.diff(key) == 1, shared[1:], 0), 0)
        before = np.append(0, np.where(np.diff(key) == 1, shared[:-1], 0))
        likely = key[(shared + np.maximum(after, before)) >= self.least[key // bands]]
        # Neighbouring bands are one region: a text of one repeated character fills them all.
        breaks = np.flatnonzero((np.diff(likely) > 1) | (np.diff(likely // bands) > 0)) + 1
        for run in np.split(likely, breaks) if len(likely) else []:
            item, band = divmod(int(run[0]), bands)
            first = band * self.band - longest
            low = max(0, first - self.band - self.budget[item])
            high = first + (len(run) + 1) * self.band + self.length[item] + self.budget[item]
            # Room on both sides, for items that the text's start or end cuts short.
            room = int(self.budget[item]) + max(0, int(self.length[item]) - len(text[low:high]))
            edits, end = banded_distance(self.items[item], np.pad(text[low:high], room))
            if edits <= self.budget[item]:
                yield item, int(max(0, low + end - room - self.length[item])), edits


class ShortItems:
    """Items with fewer bytes than a q-gram, found as they are between spaces."""

    def __init__(self, ids: np.ndarray, texts: list[str]):
        self.ids = ids
        self.automaton = ahocorasick.Automaton()
        for number, text in enumerate(texts):
            word = f" {text} "
            self.automaton.add_word(word, (len(text), [*self.automaton.get(word, (0, []))[1], number]))
        self.automaton.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """Each item that the text contains, with the character where it first begins."""
        first: dict[int, int] = {}
        for last, (length, numbers) in self.automaton.iter(f" {text} "):
            if numbers[0] not in first:
                first.update(dict.fromkeys(numbers, last - 1 - length))
        return first


def find_items(docs: DataFrame, items: DataFrame, edit_share: float = 0.06, block_bytes: int = 8 << 20) -> DataFrame:
    """Which documents contain which benchmark items, whole but for a few edits.

    Texts are compared in lower case with single spaces. An item may differ by
    ``edit_share`` of its bytes (short items: by fewer; under 24 bytes: not at all).
    An item under 12 bytes must also stand between white space, the text's start or its end.
    Returns doc_id, item_id, place (about where the match starts, in bytes of the normalised
    text) and edits, one row per pair with its best match. Null and empty texts match nothing,
    as documents and as items; texts of any length are searched whole; repeated rows match
    alike; other columns of both tables are ignored; without items or documents the result is
    empty. Items are searched in blocks of ``block_bytes``, each sent to all tasks, so a
    benchmark may have any size.
    """
    usable = items.where(F.length("text") > 0).select("item_id", "text")
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"item_id {item_type}, place long, edits int"
    blocks = -(-total // block_bytes)
    found = [_find_block(docs, usable.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas(),
                         edit_share, schema) for block in range(blocks)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame(
        [], f"doc_id {id_type}, {schema}")


def _find_block(docs: DataFrame, items: pd.DataFrame, share: float, schema: str) -> DataFrame:
    ids, texts = items["item_id"].to_numpy(), items["text"].map(normalise)
    size = texts.map(lambda text: len(text.encode())).to_numpy(int)
    short, long = (size > 0) & (size < Q), size >= Q
    broadcast = docs.sparkSession.sparkContext.broadcast
    words = broadcast(ShortItems(ids[short], texts[short].tolist())) if short.any() else None
    shared = broadcast(ItemIndex(ids[long], texts[long].tolist(), share)) if long.any() else None

    def rows_of(batch: pd.DataFrame, ids: np.ndarray, best: dict[tuple[int, int], tuple[int, int]]) -> pd.DataFrame:
        rows, numbers = np.array(list(best) or np.zeros((0, 2)), int).reshape(-1, 2).T
        edits, places = np.array(list(best.values()) or np.zeros((0, 2)), int).reshape(-1, 2).T
        return pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[rows], "item_id": ids[numbers],
                             "place": places, "edits": edits})

    def find_long(batch: pd.DataFrame, index: ItemIndex) -> pd.DataFrame:
        overlap = int(index.length.max() + 4 * index.band)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        passed = np.zeros(len(batch), int)  # bytes of each text in earlier pieces
        for rows, parts in pieces(map(normalise, batch["text"]), LOT, overlap):
            data = [part.encode() for part in parts]
            for part, grams, where in index.shared(data):
                row = rows[part]
                for item, place, edits in index.search(np.frombuffer(data[part], np.uint8), grams, where):
                    found = edits, int(passed[row]) + place
                    best[row, item] = min(best.get((row, item), found), found)
            for row, part in zip(rows, parts):
                passed[row] += len(part[:LOT].encode()) if len(part) > LOT else len(part.encode())
        return rows_of(batch, index.ids, best)

    def find_short(batch: pd.DataFrame, index: ShortItems) -> pd.DataFrame:
        best = {}
        for row, text in enumerate(map(normalise, batch["text"])):
            for item, place in index.search(text).items():
                best[row, item] = 0, len(text[:place].encode())
        return rows_of(batch, index.ids, best)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if shared is not None:
                yield find_long(batch, shared.value)
            if words is not None:
                yield find_short(batch, words.value)

    return map_with_ids(docs.select("doc_id", "text"), search, schema)
