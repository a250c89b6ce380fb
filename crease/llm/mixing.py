"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.llm.common import WORD, settle, unit_random

# Characters that prose has few of; their share lowers a document's weight.
SYMBOLS = "0123456789#$%&*+/<=>@[]^_{|}~!"


def symbol_quality(text_col: str = "text") -> Column:
    """The share of a text that is not digits or symbols, from 0.05 to 1; empty texts get 0.05."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    share = F.try_divide(F.length(F.translate(text, SYMBOLS, "")), F.length(text))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Add each source's ``target``: its weighted share of all sizes, at most
    ``max_epochs`` times its own size, with the excess shared again by weight.

    Sources are few (each one has a weight), so ordering them takes one small task.
    Weights go to the sources in code-point order, repeating; a null source is last.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)
                          .cast("int"))
    fill = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    before, onward = (fill.rowsBetween(Window.unboundedPreceding, -1),
                      fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # With sources in the order in which they fill up, the common level per unit of
    # weight is the largest that any split into full and unfilled sources gives.
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sizes.withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * float(max_epochs))
            .withColumn("level", level)
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .select("source_key", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3,
                seed: int = 7, quality: Column | None = None) -> DataFrame:
    """How often a weighted mix of all sources takes each document.

    Returns doc_id, size (words), source_size, target (words its source should
    give), taken (words the mix takes from it) and repeats, one row per input row.
    A source whose target exceeds its size is taken whole as often as it fits;
    the rest is a sample without replacement in which each document has the key
    -ln(u) / quality and the smallest keys win (Efraimidis and Spirakis), up to
    the document whose inclusion brings the sum nearest the target.

    u depends on the id and the seed, so reruns agree. Keys are summed up within
    ranges first and then over the ranges' totals, both about the square root of
    the number of documents, so one source may hold any share of the rows. Null
    texts have size 0; null sources form a source of their own; of
    repeated rows each counts, and each is drawn by itself.
    """
    quality = symbol_quality() if quality is None else quality
    measured = settle(docs.select(
        "doc_id", "source",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.exp(F.log(unit_random("doc_id", seed=seed)) / quality).alias("luck")))
    ranges = max(1, int(measured.count() ** 0.5))
    ranged = measured.withColumn("range", F.floor((1 - F.col("luck")) * ranges))
    totals = ranged.groupBy("source_key", "range").agg(
        F.max("source").alias("source"), F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)
    targets = source_targets(
        totals.groupBy("source_key").agg(F.max("source").alias("source"),
                                         F.sum("range_size").alias("source_size")),
        weights, max_epochs)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets = (totals.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
               .join(targets, "source_key")
               .withColumn("epochs", epochs)
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
               .drop("source", "range_size"))
    within = Window.partitionBy("source_key", "range").orderBy(
        F.col("luck").desc(), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return (ranged.join(budgets, ["source_key", "range"])
            .withColumn("repeats", (F.col("epochs") + F.when(
                (F.col("rest") > 0) & (ahead + F.col("size") / 2 <= F.col("rest")), 1)
                .otherwise(0)).cast("int"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("repeats")).alias("taken"), "repeats"))
