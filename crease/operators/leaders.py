"""Season leader boards, career totals and venue/season scoring profiles.

Leader boards rank within a season after aggregating to one row per player
and season, and the ``rank <= 10`` filter lets Spark apply a partial
window-group limit before the season shuffle, so a season's ranking task
sees at most the top rows of each map task. Careers aggregate per player and
match first (partial aggregation bounds the busiest player's data to one row
per match) and then per player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import count_when, credited_wicket, faced, legal, rate, whole_overs
from crease.functions.venues import canonical_venue


def _top_by_season(df: DataFrame, score: str, k: int) -> DataFrame:
    w = Window.partitionBy("season").orderBy(F.col(score).desc())
    return df.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def season_points_leaders(features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` players with the most fantasy points per season, ties included."""
    totals = (features.where(F.col("season").isNotNull() & F.col("player_name").isNotNull())
              .groupBy("season", "player_name")
              .agg(F.sum("fantasy_points").cast("bigint").alias("total_points"),
                   F.countDistinct("match_id").cast("bigint").alias("matches")))
    return _top_by_season(totals, "total_points", k).select(
        "season", "player_name", "total_points", "matches", "rank")


def fielding_leaders(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best fielders per season by catches plus run-outs, ties included."""
    totals = (stats.where(F.col("season").isNotNull() & F.col("player_name").isNotNull())
              .groupBy("season", "player_name")
              .agg(F.coalesce(F.sum("catches_taken"), F.lit(0)).cast("bigint").alias("catches"),
                   F.coalesce(F.sum("runouts"), F.lit(0)).cast("bigint").alias("runouts"))
              .withColumn("dismissals", F.col("catches") + F.col("runouts"))
              .where(F.col("dismissals") > 0))
    return _top_by_season(totals, "dismissals", k).select(
        "season", "player_name", "catches", "runouts", "dismissals", "rank")


def batter_career(deliveries: DataFrame) -> DataFrame:
    """Career batting totals per batter (exact name) over clean balls."""
    per_match = (deliveries.where(F.col("batter").isNotNull())
                 .groupBy("batter", "match_id")
                 .agg(F.sum("batsman_runs").alias("runs"),
                      count_when(faced()).alias("balls_faced"),
                      count_when((F.col("is_wicket") == 1)
                                 & (F.col("player_dismissed") == F.col("batter"))).alias("dismissals"),
                      count_when(F.col("batsman_runs") == 4).alias("fours"),
                      count_when(F.col("batsman_runs") == 6).alias("sixes")))
    career = (per_match.groupBy("batter")
              .agg(F.count(F.lit(1)).cast("bigint").alias("matches"),
                   F.sum("runs").cast("bigint").alias("runs"),
                   F.sum("balls_faced").cast("bigint").alias("balls_faced"),
                   F.sum("dismissals").cast("bigint").alias("dismissals"),
                   F.sum("fours").cast("bigint").alias("fours"),
                   F.sum("sixes").cast("bigint").alias("sixes"),
                   F.max("runs").cast("bigint").alias("highest_score")))
    return career.select("batter", "matches", "runs", "balls_faced",
                         rate("runs", "balls_faced", 100).alias("strike_rate"),
                         "dismissals", "fours", "sixes", "highest_score")


def bowler_career(deliveries: DataFrame) -> DataFrame:
    """Career bowling totals per bowler with truncated overs and credited wickets."""
    per_match = (deliveries.where(F.col("bowler").isNotNull())
                 .groupBy("bowler", "match_id")
                 .agg(F.count(F.lit(1)).alias("balls"),
                      F.sum("total_runs").alias("runs"),
                      count_when(credited_wicket()).alias("wickets")))
    career = (per_match.groupBy("bowler")
              .agg(F.count(F.lit(1)).cast("bigint").alias("matches"),
                   F.sum("balls").cast("bigint").alias("balls"),
                   F.sum("runs").cast("bigint").alias("runs_conceded"),
                   F.sum("wickets").cast("bigint").alias("wickets"),
                   F.max("wickets").cast("bigint").alias("best_match_wickets")))
    return career.select("bowler", "matches", "balls", whole_overs("balls").alias("overs_bowled"),
                         "runs_conceded", rate("runs_conceded", whole_overs("balls")).alias("economy"),
                         "wickets", "best_match_wickets")


def venue_season_scoring(balls: DataFrame) -> DataFrame:
    """Per canonical venue and season: matches, run rate, wickets per match, first-innings mean."""
    has_ball = F.col("match_id").isNotNull()
    per_match = (balls.withColumn("venue", canonical_venue("venue"))
                 .groupBy("venue", "season", "id")
                 .agg(F.max(has_ball).alias("played"),
                      F.sum("total_runs").alias("runs"),
                      count_when(has_ball & legal()).alias("legal_balls"),
                      count_when(F.col("is_wicket") == 1).alias("wickets"),
                      F.sum(F.when(F.col("inning") == 1, F.col("total_runs"))).alias("first_innings")))
    agg = (per_match.groupBy("venue", "season")
           .agg(F.count(F.lit(1)).cast("bigint").alias("matches"),
                count_when(F.col("played")).cast("bigint").alias("played"),
                F.sum("runs").cast("bigint").alias("runs"),
                F.sum("legal_balls").cast("bigint").alias("legal_balls"),
                F.sum("wickets").cast("bigint").alias("_wickets"),
                F.avg(F.col("first_innings").cast("double")).alias("avg_first_innings")))
    return agg.select("venue", "season", "matches", "played", "runs", "legal_balls",
                      rate(F.col("runs") * 6, "legal_balls").alias("run_rate"),
                      rate("_wickets", "played").alias("wickets_per_match"),
                      "avg_first_innings")


def points_by_pitch(training: DataFrame) -> DataFrame:
    """Mean fantasy points, distinct players and share of zero scores per pitch nature and season."""
    return (training.groupBy("pitch_nature", "season")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.avg(F.col("fantasy_points").cast("double")).alias("mean_points"),
                 F.countDistinct("player_name").cast("bigint").alias("players"),
                 F.avg(F.when(F.col("fantasy_points") == 0, 1.0).otherwise(0.0)).alias("share_zero")))


def player_team_seasons(stats: DataFrame) -> DataFrame:
    """Teams each player appeared for per season, with matches and the number of teams that season."""
    per_team = (stats.where(F.col("player_name").isNotNull() & F.col("season").isNotNull()
                            & F.col("player_team").isNotNull())
                .groupBy("player_name", "season", "player_team")
                .agg(F.countDistinct("match_id").cast("bigint").alias("matches")))
    w = Window.partitionBy("player_name", "season")
    return per_team.withColumn("teams_in_season", F.count(F.lit(1)).over(w).cast("bigint"))


def toss_effect(matches: DataFrame) -> DataFrame:
    """How often the toss winner wins, per canonical venue and toss decision.

    Only decided matches with a known toss count (a winner and a toss winner
    present); each clean match counts once.
    """
    decided = matches.where(F.col("winner").isNotNull() & F.col("toss_winner").isNotNull())
    return (decided.groupBy(canonical_venue("venue").alias("venue"), "toss_decision")
            .agg(F.count(F.lit(1)).cast("bigint").alias("matches"),
                 count_when(F.col("toss_winner") == F.col("winner")).cast("bigint")
                 .alias("toss_winner_won"))
            .withColumn("win_share", rate("toss_winner_won", "matches")))
