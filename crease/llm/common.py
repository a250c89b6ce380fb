"""Text rules and small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.session import scratch_path

# A word is a run of anything but ASCII white space; Java and Python regex syntax.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = str.maketrans(UPPER, LOWER)
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying by it maps codes one to one


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared storage folder and continue from there.

    The files outlive a lost executor, unlike cached blocks. Unlike a checkpoint, a write
    runs the last stage once and leaves the size of the result for planning.
    """
    path = scratch_path(df.sparkSession, "settled")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_with_ids(df: DataFrame, function: Callable, schema: str, id_col: str = "doc_id") -> DataFrame:
    """``df.mapInPandas`` with the ids passed as text: pandas would round large numbers beside nulls.
    ``schema`` gives the result's columns after the id."""
    id_type = df.schema[id_col].dataType.simpleString()
    return (df.withColumn(id_col, F.col(id_col).cast("string")).mapInPandas(function, f"`{id_col}` string, {schema}")
            .withColumn(id_col, F.col(id_col).cast(id_type)))


def unit_random(*cols: Column | str, seed: int) -> Column:
    """A number in (0, 1) that depends on the given values and the seed alone."""
    return (F.pmod(F.xxhash64(*cols, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def pieces(texts: Iterable[str | None], limit: int = 1 << 19, overlap: int = 0
           ) -> Iterator[tuple[list[int], list[str]]]:
    """Group texts into lots of about ``limit`` characters, cutting longer texts.

    Yields the texts' positions and the pieces. Consecutive pieces of one text
    share ``overlap`` characters, so that no n-gram of overlap + 1 characters is
    lost or counted twice. Memory stays bounded whatever the length of a text.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        text = text or ""
        for start in range(0, max(1, len(text) - overlap), limit):
            part = text[start:start + limit + overlap]
            if parts and size + len(part) > limit:
                yield rows, parts
                rows, parts, size = [], [], 0
            rows.append(row)
            parts.append(part)
            size += len(part)
    if parts:
        yield rows, parts


def small_or_shuffled(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """``df`` computed once, and marked to be sent to all tasks if it has few rows. Rows
    should be short, like ids; with more of them a join shuffles both sides."""
    df = settle(df)
    return F.broadcast(df) if df.count() <= most_rows else df


def keep_documents(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents whose id is not in ``dropped``; rows without an id stay."""
    gone = small_or_shuffled(dropped.select(F.col(id_col).alias("_gone")).distinct())
    return docs.join(gone, F.col(id_col) == F.col("_gone"), "left_anti")


class HashArray:
    """Values by key in arrays sorted by the keys' hashes, with an index on the top bits."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        hashes = keys * SPREAD
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        self.values = [np.append(v[order], np.zeros_like(v[:1]), axis=0) if len(v) else
                       np.zeros((1, *v.shape[1:]), v.dtype) for v in values]
        bits = max(1, int(len(keys)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        tops = np.arange((1 << bits) + 1, dtype=np.uint64)
        first = np.searchsorted(self.hashes[:-1], tops[:-1] << self.shift)
        self.first = first.astype(np.int32)
        self.longest = int(np.diff(np.append(first, len(keys))).max(initial=0))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The position of each key and whether it is there."""
        hashes = keys * SPREAD
        at = self.first[hashes >> self.shift]
        for _ in range(self.longest):
            at += self.hashes[at] < hashes
        return at, (self.hashes[at] == hashes) & (at < len(self.hashes) - 1)
