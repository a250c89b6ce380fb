"""Approximate aggregates for very large ball tables.

Distinct counts use HyperLogLog++ sketches and quantiles a fixed-size
quantile sketch: both merge map-side, so their memory does not grow with
the data and a hot season or competition costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAYER_QUANTILES = [0.25, 0.5, 0.75, 0.9]


def approx_distinct_players(balls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per season and competition: approximate distinct batters or bowlers, exact ball count."""
    played = balls.where(F.col("match_id").isNotNull())
    # Each ball contributes two names; count each ball once through the first of them.
    names = played.select("season", "competition",
                          F.inline(F.array(
                              F.struct(F.col("batter").alias("name"), F.lit(1).alias("ball")),
                              F.struct(F.col("bowler").alias("name"), F.lit(0).alias("ball")))))
    return (names.groupBy("season", "competition")
            .agg(F.approx_count_distinct("name", rsd).cast("bigint").alias("players"),
                 F.sum("ball").cast("bigint").alias("balls")))


def top_matchups(deliveries: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` batter-bowler pairs with the most balls (exact counts, per-partition top-k)."""
    counts = (deliveries.where(F.col("batter").isNotNull() & F.col("bowler").isNotNull())
              .groupBy("batter", "bowler").agg(F.count(F.lit(1)).cast("bigint").alias("balls")))
    return counts.orderBy(F.col("balls").desc(), "batter", "bowler").limit(k)


def points_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per season: row count and approximate quartiles and 90th percentile of fantasy points."""
    q = F.percentile_approx("fantasy_points", PLAYER_QUANTILES, accuracy)
    return (features.where(F.col("season").isNotNull())
            .groupBy("season")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q"))
            .select("season", "rows",
                    *[F.col("q")[i].cast("bigint").alias(n)
                      for i, n in enumerate(["p25", "p50", "p75", "p90"])]))
