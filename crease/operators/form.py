"""Recent form: rolling five-appearance averages and per-venue form.

All windows run over ``player_match_figures`` (one row per player and match)
rather than over balls, so a career is a few thousand rows even for the
busiest player. The venue form keeps the newest five matches per player and
venue with a ranking filter, which Spark executes as a partial window-group
limit before the shuffle: each map task forwards at most five matches per
player and venue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPEARANCE_ORDER = ["match_id", "player_team", "opponent_team"]


def _newest_matches(figures: DataFrame, appeared, n: int) -> DataFrame:
    """Figures rows where the player appeared (``appeared``), newest ``n`` per (player, venue)."""
    w = Window.partitionBy("player_name", "venue").orderBy(F.col("match_id").desc())
    return (figures.where(F.col("player_name").isNotNull() & F.col("match_id").isNotNull() & appeared)
            .withColumn("_recent", F.dense_rank().over(w))
            .where(F.col("_recent") <= n))


def venue_batting_form(figures: DataFrame, n: int = 5) -> DataFrame:
    """Per batter, team and stored venue: mean match runs over the newest ``n`` matches there.

    Matches are numbered per batter and venue across all teams; a kept match
    counts for every team the name batted for in it, with the name's runs in
    the whole match. NULL venues and teams form their own groups.
    """
    kept = _newest_matches(figures, F.col("runs").isNotNull(), n)
    return (kept.select("player_name", "venue", "match_id", "runs", F.explode("bat_teams").alias("t"))
            .groupBy(F.col("player_name").alias("player"), F.col("t.team").alias("team"), "venue")
            .agg(F.avg(F.col("runs").cast("double")).alias("avg_runs"),
                 F.count(F.lit(1)).cast("bigint").alias("matches"))
            .select("player", "team", "venue", "avg_runs", "matches"))


def venue_bowling_form(figures: DataFrame, n: int = 5) -> DataFrame:
    """Per bowler, team and stored venue: mean wickets of any kind over the newest ``n`` matches there.

    Matches are numbered over every match the name bowled at the venue;
    matches of those without a wicket are then left out of the mean, so a
    value is never below 1.
    """
    kept = _newest_matches(figures, F.size("bowl_teams") > 0, n)
    return (kept.where(F.col("any_wickets").isNotNull())
            .select("player_name", "venue", "match_id", "any_wickets",
                    F.explode("bowl_teams").alias("t"))
            .groupBy(F.col("player_name").alias("player"), F.col("t.team").alias("team"), "venue")
            .agg(F.avg(F.col("any_wickets").cast("double")).alias("avg_wickets"))
            .select("player", "team", "venue", "avg_wickets"))


def _order():
    return [F.col(c).asc_nulls_first() for c in APPEARANCE_ORDER]


def rolling_mean(column: str, partition: list[str], n: int = 5):
    """Mean of non-NULL ``column`` over the previous ``n`` appearances, current excluded.

    A NULL (did not bat, took no wicket) fills a slot but is not averaged;
    a debut gets NULL.
    """
    w = Window.partitionBy(*partition).orderBy(*_order()).rowsBetween(-n, -1)
    return F.avg(F.col(column).cast("double")).over(w)


def match_id_bounds(df: DataFrame, buckets: int) -> list[int]:
    """Approximate ``buckets``-quantiles of ``match_id`` (a handful of numbers)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx("match_id", probs, 1000).alias("q")).first()
    return sorted(set(int(v) for v in (row["q"] or []) if v is not None))


def rolling_means(df: DataFrame, partition: list[str], columns: dict[str, str], n: int = 5,
                  bounds: list[int] | None = None) -> DataFrame:
    """Add ``out = rolling_mean(value)`` for each ``out: value`` of ``columns``.

    With ``bounds`` the window is skew-safe: each partition (a player, or a
    player and venue) is split into match-id ranges and each range is
    computed in its own window partition, after receiving the ``n`` rows that
    precede it (the last ``n`` of the earlier ranges, found from at most
    ``n`` rows per range). So a player holding a third of all rows is spread
    over ``len(bounds) + 1`` tasks, and the result equals the plain window.
    """
    values = list(columns.values())
    if not bounds:
        for out, value in columns.items():
            df = df.withColumn(out, rolling_mean(value, partition, n))
        return df
    bucket = F.size(F.filter(F.array(*[F.lit(b).cast("bigint") for b in bounds]),
                             lambda x: x <= F.col("match_id")))
    keyed = df.withColumn("_bucket", bucket)
    keep = partition + ["_bucket"] + APPEARANCE_ORDER + values
    in_bucket = Window.partitionBy(*partition, "_bucket")
    tails = (keyed.select(*keep)
             .withColumn("_last", F.row_number().over(in_bucket.orderBy(
                 *[F.col(c).desc_nulls_last() for c in APPEARANCE_ORDER])))
             .where(F.col("_last") <= n).drop("_last"))
    ordered = Window.partitionBy(*partition).orderBy(*_order())
    carried = F.struct(*[F.col(c) for c in APPEARANCE_ORDER + values])
    first_of_range = F.coalesce(F.lag("_bucket", 1).over(ordered) != F.col("_bucket"), F.lit(True))
    halo = (tails.withColumn("_prev", F.collect_list(carried).over(ordered.rowsBetween(-n, -1)))
            .withColumn("_first", first_of_range)
            .where(F.col("_first"))
            .select(*partition, "_bucket", F.explode("_prev").alias("_h"))
            .select(*partition, "_bucket", *[F.col(f"_h.{c}").alias(c)
                                             for c in APPEARANCE_ORDER + values])
            .withColumn("_halo", F.lit(True)))
    both = keyed.withColumn("_halo", F.lit(False)).unionByName(halo, allowMissingColumns=True)
    frame = in_bucket.orderBy(*_order()).rowsBetween(-n, -1)
    for out, value in columns.items():
        both = both.withColumn(out, F.avg(F.col(value).cast("double")).over(frame))
    return both.where(~F.col("_halo")).drop("_bucket", "_halo")
