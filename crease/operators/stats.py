"""Per match and player figures, built in one pass over the balls.

Each ball contributes up to three player entries: the batter (runs), the
bowler (wicket flags) and the fielder (catch or run-out). One aggregation
keyed by match and name folds them into ``player_match_figures``; the key
includes the match, so even the busiest player is spread over all their
matches, and partial aggregation shrinks each ball-level partition to one
row per player and match before the shuffle. Everything player-level
(stats, venue form, rolling form, points) starts from this table, which is
two orders of magnitude smaller than the balls.

The teams a name appeared for are kept as small sets of structs (bounded
by the two sides of a match; a struct keeps a NULL team as a value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import any_wicket, credited_wicket, is_catch, is_run_out

FIGURE_KEY = ["match_id", "season", "venue", "player_name"]


def _entry(name, team, opp, runs, credited, anyw, catch, runout, role):
    return F.struct(
        name.alias("player_name"), team.alias("team"), opp.alias("opp"),
        runs.cast("bigint").alias("runs"), credited.alias("credited"), anyw.alias("anyw"),
        catch.alias("catch"), runout.alias("runout"), F.lit(role).alias("role"))


def player_entries(balls: DataFrame, keep: tuple[str, ...] = ("match_id", "season", "venue")) -> DataFrame:
    """One row per (ball, role): the batter, the bowler and, on a catch or run-out, the fielder.
    Each has the ball's columns named in ``keep``."""
    one = F.lit(1).cast("bigint")
    none_l = F.lit(None).cast("bigint")
    none_s = F.lit(None).cast("string")
    fielded = (is_catch() | is_run_out()) & F.col("fielder").isNotNull()
    entries = F.array(
        _entry(F.col("batter"), F.col("batting_team"), F.col("bowling_team"),
               F.col("batsman_runs"), none_l, none_l, none_l, none_l, "bat"),
        _entry(F.col("bowler"), F.col("bowling_team"), F.col("batting_team"), none_l,
               F.when(credited_wicket(), one), F.when(any_wicket(), one), none_l, none_l, "bowl"),
        _entry(F.when(fielded, F.col("fielder")), none_s, none_s, none_l, none_l, none_l,
               F.when(fielded & is_catch(), one), F.when(fielded & is_run_out(), one), "field"),
    )
    exploded = balls.select(*keep, F.inline(entries))
    # Balls without a catch or run-out give an empty fielder entry: drop it.
    return exploded.where((F.col("role") != "field") | F.col("player_name").isNotNull())


def player_match_figures(balls: DataFrame) -> DataFrame:
    """Per (match_id, season, venue, player_name): figures over all teams and the teams played for.

    ``runs`` is NULL when the name never batted; ``wickets`` (credited),
    ``any_wickets`` (any kind), ``catches`` and ``runouts`` are NULL when 0.
    ``sides`` holds the (team, opponent) pairs of batting and bowling
    appearances, ``bat_teams``/``bowl_teams`` the teams batted/bowled for.
    A NULL name gets NULL figures, as an equality join on the name would.
    """
    # Sums alone can be hashed in flat memory; the sets are built from their few rows.
    sums = ["runs", "credited", "anyw", "catch", "runout"]
    e = player_entries(balls).groupBy(*FIGURE_KEY, "team", "opp", "role").agg(
        *[F.sum(c).alias(c) for c in sums])
    bat, bowl = F.col("role") == "bat", F.col("role") == "bowl"
    side = F.struct(F.col("team").alias("team"), F.col("opp").alias("opp"))
    agg = e.groupBy(*FIGURE_KEY).agg(
        F.sum("runs").alias("runs"),
        F.sum("credited").alias("wickets"),
        F.sum("anyw").alias("any_wickets"),
        F.sum("catch").alias("catches"),
        F.sum("runout").alias("runouts"),
        F.collect_set(F.when(bat | bowl, side)).alias("sides"),
        F.collect_set(F.when(bat, F.struct(F.col("team").alias("team")))).alias("bat_teams"),
        F.collect_set(F.when(bowl, F.struct(F.col("team").alias("team")))).alias("bowl_teams"),
    )
    named = F.col("player_name").isNotNull()
    return agg.select(*FIGURE_KEY, *[F.when(named, F.col(c)).alias(c) for c in
                                     ["runs", "wickets", "any_wickets", "catches", "runouts"]],
                      "sides", "bat_teams", "bowl_teams")


def stats_from_figures(figures: DataFrame, keep_any_wickets: bool = False) -> DataFrame:
    """Explode figures into one row per (team, opponent) appearance."""
    extra = ["any_wickets"] if keep_any_wickets else []
    return (figures.select(*FIGURE_KEY, "runs", "wickets", "catches", "runouts", *extra,
                           F.explode("sides").alias("s"))
            .select("match_id", "season", "venue", "player_name",
                    F.col("s.team").alias("player_team"), F.col("s.opp").alias("opponent_team"),
                    F.col("runs").alias("runs_scored"), F.col("wickets").alias("wickets_taken"),
                    F.col("catches").alias("catches_taken"), "runouts", *extra))


def player_match_stats(balls: DataFrame) -> DataFrame:
    """Per match and player who batted or bowled: team, opponent, runs, wickets, catches, run-outs.

    A name on both sides of a match has a row per side with the same
    figures; fielding-only players have no row; a match without balls leaves
    one row per (season, venue) with every other column NULL.
    """
    return stats_from_figures(player_match_figures(balls))
