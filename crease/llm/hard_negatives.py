"""Hard negatives for contrastive training: near vectors with another label."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.common import settle
from crease.operators.ranks import number_rows
from crease.session import scratch_path

LARGEST = 1 << 20  # larger components count as this, so that every score is exact in a double
LOT = 256  # anchors scored at once
LEAST, MOST = -float(1 << 60), float(1 << 60)


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place of each row of ``cells`` (``bits``-bit coordinates) on a Hilbert curve
    through all its dimensions, as bytes that sort like the places (Skilling's transform)."""
    x = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    planes = np.concatenate([(x >> bit) & 1 for bit in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes.T, axis=1)]


def placed_vectors(vectors: DataFrame, is_anchor: Column, scale: int, dims: int) -> DataFrame:
    """vec_id, label, anchor, the vector in whole numbers, and its key on the Hilbert curve.

    Of rows with one id the smallest counts. The curve runs through cells that tell each
    component's sign, and whether it is above the root mean square of its vector.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    one = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("anchor"))).alias("row"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            sizes = batch["embedding"].map(len).to_numpy()
            exact = np.zeros((len(batch), dims))
            exact[np.arange(dims) < sizes[:, None]] = np.concatenate([*batch["embedding"]])
            numbers = np.clip(np.floor(exact * scale), -LARGEST, LARGEST)
            usual = np.sqrt((numbers ** 2).mean(axis=1, keepdims=True))
            cells = (numbers >= -usual).astype(np.int64) + (numbers >= 0) + (numbers >= usual)
            yield batch[["vec_id", "label", "anchor"]].assign(
                vector=[v.tobytes() for v in numbers.astype(np.int32)], place=hilbert_keys(cells, 2))

    return one.select("vec_id", "row.*").mapInPandas(
        place, "vec_id long, label long, anchor boolean, vector binary, place binary")


def write_blocks(placed: DataFrame, path: str, block_rows: int) -> None:
    """Store the vectors in the order of the curve, in blocks of ``block_rows`` rows.

    Each block is one row: its ids, labels and vectors, and the least and greatest value of
    each dimension (its zone map). Blocks of one range of the curve share a folder.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch]) if len(held) else batch
            while len(held) >= block_rows:
                yield block(held.iloc[:block_rows])
                held = held.iloc[block_rows:]
        if len(held):
            yield block(held)

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(rows["vector"]), np.int32).reshape(len(rows), -1)
        return pd.DataFrame({"ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                             "labels": [rows["label"].to_numpy(np.int64).tobytes()], "vectors": [values.tobytes()],
                             "low": [values.min(axis=0).tobytes()], "high": [values.max(axis=0).tobytes()]})

    order = ["place", "vec_id"]
    (placed.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "label", "vector")
     .mapInPandas(pack, "ids binary, labels binary, vectors binary, low binary, high binary")
     .withColumn("part", F.spark_partition_id()).write.partitionBy("part").parquet(path))


class Search:
    """For a lot of anchors, the best rows in given windows of scores, among the rows
    that share the anchor's label or among all others."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool,
                 low: np.ndarray, high: np.ndarray, best: int):
        self.ids, self.labels, self.vectors, self.same_label = ids, labels, vectors, same_label
        self.low, self.high = low, high  # anchor, window
        self.scores = np.full((*low.shape, best), LEAST)
        self.found = np.full((*low.shape, best), -1)

    def reach(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The anchors with a window that a block with this zone map could add to.

        A score's greatest (least) possible value takes, in each dimension, the end of the
        block's interval that gives the greater (smaller) product.
        """
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most, least = up @ high + down @ low, up @ low + down @ high
        floor = np.maximum(self.low, self.scores[:, :, -1])
        return np.flatnonzero(((floor <= self.high) & (most[:, None] >= floor) & (least[:, None] <= self.high)
                               ).any(axis=1))

    def read(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, who: np.ndarray) -> None:
        """Take a block's rows into account for the anchors ``who``."""
        for at in range(0, len(who), LOT):
            some = who[at:at + LOT]
            scores = self.vectors[some] @ vectors.T
            fits = ((self.labels[some, None] == labels) == self.same_label) & (self.ids[some, None] != ids)
            for window in range(self.low.shape[1]):
                last = self.scores[some, window, -1]
                floor = np.maximum(self.low[some, window], last)
                row, column = np.nonzero(fits & (scores >= floor[:, None])
                                         & (scores <= self.high[some, window][:, None]))
                score, found = scores[row, column], ids[column]
                better = (score > last[row]) | (found < self.found[some, window, -1][row])
                self._merge(some[row[better]], window, score[better], found[better])

    def _merge(self, anchor: np.ndarray, window: int, score: np.ndarray, found: np.ndarray) -> None:
        changed, best = np.unique(anchor), self.scores.shape[2]
        anchor = np.concatenate([anchor, np.repeat(changed, best)])
        score = np.concatenate([score, self.scores[changed, window].ravel()])
        found = np.concatenate([found, self.found[changed, window].ravel()])
        order = np.lexsort((found, -score, anchor))
        anchor, score, found = anchor[order], score[order], found[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        top = rank < best
        self.scores[anchor[top], window, rank[top]] = score[top]
        self.found[anchor[top], window, rank[top]] = found[top]

    def results(self) -> pd.DataFrame:
        anchor, window, rank = np.nonzero(self.scores > LEAST)
        return pd.DataFrame({"anchor": anchor, "window": window, "id": self.found[anchor, window, rank],
                             "score": self.scores[anchor, window, rank].astype(np.int64)})


def search_blocks(blocks: DataFrame, search: Search) -> DataFrame:
    """anchor (its number), window, rank (from 1), id and score of the best rows of all blocks.

    First the zone maps alone are read, and then the folders with a block that some
    anchor's windows could reach. Each task skips its blocks that can't improve what it has.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(search)

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reached = [len(shared.value.reach(np.frombuffer(low, np.int32), np.frombuffer(high, np.int32))) > 0
                       for low, high in zip(batch["low"], batch["high"])]
            yield batch.loc[np.array(reached, bool), ["part"]]

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        own = Search(own.ids, own.labels, own.vectors, own.same_label, own.low, own.high, own.scores.shape[2])
        for batch in batches:
            for block in batch.itertuples():
                who = own.reach(np.frombuffer(block.low, np.int32), np.frombuffer(block.high, np.int32))
                if len(who):
                    ids = np.frombuffer(block.ids, np.int64)
                    own.read(ids, np.frombuffer(block.labels, np.int64),
                             np.frombuffer(block.vectors, np.int32).reshape(len(ids), -1).astype(float), who)
        yield own.results()

    parts = blocks.select("part", "low", "high").mapInPandas(needed, "part int").distinct().collect()
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return (blocks.where(F.col("part").isin([row["part"] for row in parts]))
            .select("ids", "labels", "vectors", "low", "high")
            .mapInPandas(look, "anchor int, window int, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= search.scores.shape[2]))


def sure_scores(labels: np.ndarray, vectors: np.ndarray, best: int) -> np.ndarray:
    """A score that each anchor's ``best``-th row of its label reaches at least, from its
    neighbours on the curve among the anchors themselves."""
    sure = np.full(len(labels), LEAST)
    for at in range(0, len(labels), LOT):
        scores = vectors[at:at + LOT] @ vectors[at:at + LOT].T
        scores[labels[at:at + LOT, None] != labels[at:at + LOT]] = LEAST
        np.fill_diagonal(scores, LEAST)
        if len(scores) >= best:
            sure[at:at + LOT] = np.partition(scores, -best, axis=1)[:, -best]
    return sure


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256, block_rows: int = 4096,
                        most_values: int = 1 << 21) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels that score
    at least ``least_percent`` % of the positive's score and at most as much.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` says which rows are anchors. A
    score is the inner product of two vectors whose components are multiplied by ``scale``
    and rounded down. The positives are the anchor's first rows of its own label; ties go
    to the smaller vec_id. Returns anchor_id, positive_id, rank, negative_id, positive_score
    and negative_score. The search is exact.

    Anchors are taken in lots of ``most_values`` vector components, neighbours on the curve
    together, so a task and the driver hold a fixed amount; each lot looks through the blocks that its
    windows can reach. Rows without an id or a label, and vectors that are null or have a
    null or infinite component take no part. Shorter vectors are filled up with 0. Of rows that repeat an id
    one counts. Other columns are ignored, and empty tables give no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "label", "embedding", is_anchor.alias("is_anchor"))
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if dims < 1:
        return spark.createDataFrame([], result)
    placed = settle(placed_vectors(vectors, F.col("is_anchor"), scale, dims))
    path = scratch_path(spark, "blocks")
    write_blocks(placed, path, block_rows)
    blocks = spark.read.schema("ids binary, labels binary, vectors binary, low binary, high binary, part int"
                               ).parquet(path)
    anchors = number_rows(placed.where("anchor"), "place", "vec_id", name="lot").withColumn(
        "lot", F.floor(F.col("lot") / max(1, most_values // dims)))

    lots = []
    for number in range((anchors.agg(F.max("lot")).first()[0] or 0) + 1):
        lot = anchors.where(F.col("lot") == number).orderBy("place", "vec_id").toPandas()
        if not len(lot):
            continue
        ids, labels = lot["vec_id"].to_numpy(), lot["label"].to_numpy()
        values = np.frombuffer(b"".join(lot["vector"]), np.int32).reshape(len(lot), dims).astype(float)
        sure = sure_scores(labels, values, positives)[:, None]
        near = search_blocks(blocks, Search(ids, labels, values, True, sure, np.full_like(sure, MOST), positives)
                             ).toPandas()
        high = np.full((len(lot), positives), LEAST)
        high[near["anchor"], near["rank"] - 1] = near["score"]
        low = np.where(high > LEAST, np.ceil(high * least_percent / 100), MOST)
        hard = search_blocks(blocks, Search(ids, labels, values, False, low, high, negatives))
        names = spark.createDataFrame(pd.DataFrame({
            "anchor": near["anchor"], "window": near["rank"] - 1, "anchor_id": ids[near["anchor"]],
            "positive_id": near["id"], "positive_score": near["score"]}),
            "anchor int, window int, anchor_id long, positive_id long, positive_score long")
        lots.append(settle(hard.join(names, ["anchor", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))))
    if not lots:
        return spark.createDataFrame([], result)
    found = lots[0]
    for lot in lots[1:]:
        found = found.unionAll(lot)
    return found
