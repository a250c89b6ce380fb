"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.common import settle


def components(edges: DataFrame) -> DataFrame:
    """id and component (its smallest id) of every vertex of the edges (a, b).

    In each round every vertex moves to the neighbour with the most edges, if that has
    more than itself (ties: a new random order each round), and on to where that one
    went; edges are rewritten to the new places. A star takes one round, and long chains
    shrink by a constant factor. All tables stay in Spark; the driver only learns
    whether edges are left.
    """
    edges = settle(edges.select("a", "b").distinct())
    left, rounds = edges.where("a <> b"), []
    while not left.isEmpty():
        def rank(vertex: str, degree: Column) -> Column:
            return F.struct((-degree).alias("degree"), F.xxhash64(vertex, F.lit(len(rounds))).alias("random"),
                            F.col(vertex).alias("id"))

        both = left.unionAll(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        degrees = both.groupBy("b").agg(F.count("*").alias("degree"))
        moves = (both.join(degrees, "b").groupBy("a")
                 .agg(F.min(rank("b", F.col("degree"))).alias("best"), F.count("*").alias("degree"))
                 .where(F.col("best") < rank("a", F.col("degree"))).select("a", F.col("best.id").alias("to")))
        onward = moves.select(F.col("a").alias("to"), F.col("to").alias("further"))
        moves = settle(moves.join(onward, "to", "left").select("a", F.coalesce("further", "to").alias("to")))
        rounds.append(moves)
        other = moves.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        left = settle(left.join(moves, "a", "left").join(other, "b", "left")
                      .select(F.coalesce("to", "a").alias("a"), F.coalesce("b_to", "b").alias("b"))
                      .where("a <> b").distinct())
    places = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("place", F.col("id"))
    for moves in rounds:
        places = (places.join(moves.withColumnRenamed("a", "place"), "place", "left")
                  .select("id", F.coalesce("to", "place").alias("place")))
    places = settle(places)
    smallest = places.groupBy("place").agg(F.min("id").alias("component"))
    return places.join(smallest, "place").select("id", "component")
