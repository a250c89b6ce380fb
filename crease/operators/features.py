"""The player-match feature table, its point-in-time variant and the training table.

One row per player appearance (as ``player_match_stats``) with the match
figures, rolling form over the previous five appearances, venue form and
fantasy points. The default venue form follows the established definition:
the newest five matches at the venue in the whole table, which can include
the row's own and later matches (so it leaks the label into training), and
the venue wickets column repeats the venue runs average. The point-in-time
variant fixes both. The training table drops some seasons only after every
average has been computed over all seasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import venues as venue_fns
from crease.functions.columns import fantasy_points
from crease.operators.form import match_id_bounds, rolling_means, venue_batting_form
from crease.operators.stats import player_match_figures, stats_from_figures

FEATURE_COLUMNS = [
    "match_id", "season", "venue", "player_name", "player_team", "opponent_team",
    "runs_scored", "wickets_taken", "catches_taken", "runouts",
    "avg_runs_last_5", "avg_runs_last_5_venue", "avg_wickets_last_5",
    "avg_wickets_last_5_venue", "fantasy_points",
]

TRAINING_COLUMNS = [
    "match_id", "season", "venue", "player_name", "player_team", "opponent_team",
    "avg_runs_last_5_innings", "avg_runs_last_5_innings_at_that_venue", "avg_wickets_last_5",
    "avg_wickets_last_5_innings_at_that_venue", "fantasy_points", "pitch_nature",
]

# Seasons left out of the training table (their matches still feed the averages).
EXCLUDED_SEASONS = ["2013", "2012", "2011", "2009/10", "2009", "2007/08"]


# Match-id ranges a player's appearances are split into for the rolling windows.
SKEW_BUCKETS = 32


def _with_rolling(stats: DataFrame, n: int, bounds: list[int]) -> DataFrame:
    return rolling_means(stats, ["player_name"], {"avg_runs_last_5": "runs_scored",
                                                  "avg_wickets_last_5": "wickets_taken"}, n, bounds)


def _bounds(figures: DataFrame, bounds, skew_buckets: int) -> list[int]:
    return match_id_bounds(figures, skew_buckets) if bounds is None else bounds


def player_match_features(balls: DataFrame, n: int = 5, figures: DataFrame | None = None,
                          skew_buckets: int = SKEW_BUCKETS, bounds: list[int] | None = None) -> DataFrame:
    """The feature table over all matches (look-ahead venue form, as established).

    Each player's rolling window is split over match-id ranges: ``bounds``
    (ascending ids, e.g. quantiles of the match table's ids, which are cheap
    to compute) or, without them, ``skew_buckets`` quantiles of the figures.
    """
    figures = player_match_figures(balls) if figures is None else figures
    bounds = _bounds(figures, bounds, skew_buckets)
    stats = _with_rolling(stats_from_figures(figures), n, bounds)
    form = venue_batting_form(figures, n).select(
        F.col("player").alias("_p"), F.col("team").alias("_t"), F.col("venue").alias("_v"),
        F.col("avg_runs").alias("avg_runs_last_5_venue"))
    joined = stats.join(
        form, (stats["player_name"] == form["_p"]) & (stats["player_team"] == form["_t"])
        & (stats["venue"] == form["_v"]), "left")
    return joined.select(
        "match_id", "season", "venue", "player_name",
        F.coalesce(F.col("player_team"), F.lit("")).alias("player_team"), "opponent_team",
        "runs_scored", "wickets_taken", "catches_taken", "runouts",
        "avg_runs_last_5", "avg_runs_last_5_venue", "avg_wickets_last_5",
        F.col("avg_runs_last_5_venue").alias("avg_wickets_last_5_venue"),
        fantasy_points().alias("fantasy_points"))


def features_point_in_time(balls: DataFrame, n: int = 5, figures: DataFrame | None = None,
                           skew_buckets: int = SKEW_BUCKETS, bounds: list[int] | None = None) -> DataFrame:
    """The feature table without look-ahead.

    Venue form is the mean over the player's previous ``n`` appearances at the
    same stored venue (any team), and the venue wickets column holds wickets
    of any kind, so no value depends on a later match.
    """
    figures = player_match_figures(balls) if figures is None else figures
    bounds = _bounds(figures, bounds, skew_buckets)
    stats = _with_rolling(stats_from_figures(figures, keep_any_wickets=True), n, bounds)
    stats = rolling_means(stats, ["player_name", "venue"],
                          {"avg_runs_last_5_venue": "runs_scored",
                           "avg_wickets_last_5_venue": "any_wickets"}, n, bounds)
    return stats.select(
        "match_id", "season", "venue", "player_name",
        F.coalesce(F.col("player_team"), F.lit("")).alias("player_team"), "opponent_team",
        "runs_scored", "wickets_taken", "catches_taken", "runouts",
        "avg_runs_last_5", "avg_runs_last_5_venue", "avg_wickets_last_5",
        "avg_wickets_last_5_venue", fantasy_points().alias("fantasy_points"))


def canonical_venues(matches: DataFrame) -> DataFrame:
    """Every distinct stored venue (NULL included) with its canonical ground name."""
    return (matches.select("venue").distinct()
            .select("venue", venue_fns.canonical_venue("venue").alias("canonical_venue")))


def pitch_natures(canonical: DataFrame) -> DataFrame:
    """Every distinct canonical venue (NULL included) with its pitch class."""
    return (canonical.select("canonical_venue").distinct()
            .select("canonical_venue", venue_fns.pitch_nature("canonical_venue").alias("pitch_nature")))


def exclude_seasons(df: DataFrame, seasons: list[str] | None = None) -> DataFrame:
    """Drop rows of the listed seasons and rows with no season."""
    seasons = EXCLUDED_SEASONS if seasons is None else seasons
    return df.where(F.col("season").isNotNull() & ~F.col("season").isin(*seasons))


def training_set(features: DataFrame, seasons: list[str] | None = None) -> DataFrame:
    """The model training table: canonical venues, pitch nature, seasons dropped, renamed."""
    canon = venue_fns.canonical_venue("venue")
    t = features.withColumn("venue", canon).withColumn("pitch_nature", venue_fns.pitch_nature("venue"))
    return exclude_seasons(t, seasons).select(
        "match_id", "season", "venue", "player_name", "player_team", "opponent_team",
        F.col("avg_runs_last_5").alias("avg_runs_last_5_innings"),
        F.col("avg_runs_last_5_venue").alias("avg_runs_last_5_innings_at_that_venue"),
        "avg_wickets_last_5",
        F.col("avg_wickets_last_5_venue").alias("avg_wickets_last_5_innings_at_that_venue"),
        "fantasy_points", "pitch_nature")


def best_performances(features: DataFrame) -> DataFrame:
    """The feature table by player (NULL first), each player's highest points first."""
    return features.orderBy(F.col("player_name").asc_nulls_first(), F.col("fantasy_points").desc())


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _canonical_sql(col: str) -> str:
    cases = " ".join(f"WHEN {col} IN ({_sql_list(sp)}) THEN '{name}'"
                     for name, sp in venue_fns.VENUE_ALIASES.items())
    aliased = f"(CASE {cases} ELSE {col} END)"
    return (f"(CASE WHEN lower({aliased}) LIKE lower('{venue_fns.ST_GEORGE_PATTERN}') "
            f"THEN '{venue_fns.ST_GEORGE_NAME}' ELSE {aliased} END)")


def _pitch_sql(col: str) -> str:
    cases = " ".join(f"WHEN {col} IN ({_sql_list(v)}) THEN '{label}'"
                     for label, v in venue_fns.PITCH_CLASSES.items())
    return f"(CASE {cases} ELSE '{venue_fns.DEFAULT_PITCH}' END)"


CANONICAL_VENUES_SQL_TAIL = f"""
SELECT venue, {_canonical_sql('venue')} AS canonical_venue
FROM (SELECT DISTINCT venue FROM clean_matches)
"""

PITCH_NATURE_SQL_TAIL = f"""
SELECT canonical_venue, {_pitch_sql('canonical_venue')} AS pitch_nature
FROM (SELECT DISTINCT {_canonical_sql('venue')} AS canonical_venue FROM clean_matches)
"""
