"""Jobs over a folder of feeds: each reads, computes and returns one table.

Lookups take their arguments as keywords; without them they pick a spot
check from the data (the busiest pair, the first match of the report
period), so a scheduled run always exercises a real, heavy key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import balls as ball_ops
from crease.operators import features as feature_ops
from crease.operators import (approx, form, grounds, innings, leaders, matchups, profile, quality, ratings, reports,
                              revisions, scorecards)
from crease.operators.commentary import commentary_ball_link as link_commentary
from crease.operators.commentary import extract_commentary as extract_pages
from crease.plans import inputs
from crease.session import scratch_path, small_scans, table_path
from crease.sources.clean import CLEAN_TABLES_SQL, latest_balls_in_order, latest_matches, split_valid
from crease.sources.schemas import TRAINING_SCHEMA
from crease.plans.sql_reports import call_report, register_reports
from crease.sources.sinks import materialize, read_table, write_table


# ---------------------------------------------------------------- loading
def load_matches(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Keep the latest version of every match and write the clean match table.

    With ``out`` the table is written there, replacing any previous one;
    otherwise it is the shared clean table of this version of the feed.
    """
    if out is None:
        inputs.clean_tables(spark, data_dir, rewrite="matches")
        return inputs.clean_matches(spark, data_dir)
    write_table(latest_matches(inputs.raw_matches(spark, data_dir)), out)
    return read_table(spark, out)


def load_deliveries(spark: SparkSession, data_dir: str, out: str | None = None,
                    quarantine_out: str | None = None) -> DataFrame:
    """Keep each ball's latest version, quarantine invalid ones, write the clean ball table.

    The latest versions are written once and both outputs are read from that
    table, so the dedupe shuffle runs a single time. Without ``out`` the
    tables are the shared clean tables of this version of the feed.
    """
    if out is None:
        inputs.clean_tables(spark, data_dir, rewrite="deliveries")
        return inputs.clean_balls(spark, data_dir)
    quarantine_out = quarantine_out or f"{out}_quarantine"
    loader = small_scans(spark)
    latest = loader.read.parquet(write_table(latest_balls_in_order(inputs.raw_deliveries(loader, data_dir)),
                                             f"{out}_latest"))
    clean, quarantine = split_valid(latest)
    write_table(quarantine, quarantine_out)
    write_table(clean, out)
    return read_table(spark, out)


def ball_by_ball(spark: SparkSession, data_dir: str, name: str = "ball_by_ball") -> DataFrame:
    """Join clean matches to clean balls and register the result under ``name``."""
    return materialize(inputs.balls(spark, data_dir), name)


# ---------------------------------------------------------------- ball listings
def first_report_match(spark: SparkSession, data_dir: str) -> int | None:
    """The smallest id of a match with balls dated in the report period."""
    row = (inputs.balls_since(spark, data_dir).where(F.col("match_id").isNotNull())
           .agg(F.min("id").alias("id")).first())
    return None if row is None else row["id"]


def match_timeline(spark: SparkSession, data_dir: str, match_id: int | None = None) -> DataFrame:
    """One match's balls in playing order (by default the first match of the report period)."""
    if match_id is None:
        match_id = first_report_match(spark, data_dir)
    return ball_ops.match_timeline(inputs.balls(spark, data_dir), match_id if match_id is not None else -1)


def latest_first_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """All balls with match data, newest season first, then newest date."""
    return ball_ops.latest_first(inputs.balls(spark, data_dir))


def busiest_batter_pattern(spark: SparkSession, data_dir: str) -> str:
    """A LIKE pattern for the surname of the busiest batter, upper-cased."""
    top = inputs.busiest(inputs.balls_since(spark, data_dir), "batter")
    if top is None:
        return "%"
    surname = top[0].strip(" ").split(" ")[-1]
    return f"%{surname.upper()}%"


def batter_search(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """Balls from 2010 whose batter matches a LIKE pattern, case ignored."""
    if pattern is None:
        pattern = busiest_batter_pattern(spark, data_dir)
    return ball_ops.search_batters(inputs.balls(spark, data_dir), pattern)


def filter_balls(spark: SparkSession, data_dir: str, **equals) -> DataFrame:
    """Balls from 2010 of a given match, batter, bowler or team, or any combination of these."""
    return ball_ops.filter_balls(inputs.balls(spark, data_dir), **equals)


# ---------------------------------------------------------------- reports
def opponent_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting average per day, strike rate and bowling economy per player and team."""
    return reports.opponent_report(inputs.balls(spark, data_dir))


def _both_or_neither(*names: str | None) -> None:
    if names.count(None) == 1:
        raise ValueError("a lookup needs both names, or neither for the busiest pair")


def opponent_report_lookup(spark: SparkSession, data_dir: str, player: str | None = None,
                           opponent: str | None = None) -> DataFrame:
    """The opponent report for one player and team (by default the busiest pair)."""
    _both_or_neither(player, opponent)
    b = inputs.balls_since(spark, data_dir)
    if player is None:
        player, opponent = inputs.busiest(b, "batter", "bowling_team") or ("", "")
    return reports.opponent_report_lookup(reports.opponent_report(b, since=None), player, opponent)


def bowling_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole overs, runs conceded and economy per bowler and batting team from 2010."""
    return reports.bowling_economy(inputs.balls(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, balls faced, strike rate and dismissals per batter, bowler, venue and season."""
    return reports.head_to_head(inputs.balls(spark, data_dir))


def head_to_head_lookup(spark: SparkSession, data_dir: str, batter: str | None = None,
                        bowler: str | None = None) -> DataFrame:
    """One batter against one bowler (by default the pair with the most balls from 2010)."""
    _both_or_neither(batter, bowler)
    b = inputs.balls_since(spark, data_dir)
    if batter is None:
        batter, bowler = inputs.busiest(b, "batter", "bowler") or ("", "")
    return reports.head_to_head_lookup(reports.head_to_head(b, since=None), batter, bowler)


def matchup_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals of every batter against every bowler."""
    return reports.matchup_matrix(inputs.balls(spark, data_dir))


def bowling_type_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batter's record against pace and against spin."""
    return matchups.bowling_type_matchups(inputs.clean_balls(spark, data_dir), inputs.team_sheets(spark, data_dir))


# ---------------------------------------------------------------- scorecards
def player_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team, opponent, runs, credited wickets, catches and run-outs per match and player."""
    return inputs.stats(spark, data_dir)


def match_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard of every match: runs and wickets of any kind per player and team."""
    return scorecards.match_scorecard(inputs.balls(spark, data_dir))


def latest_played_match(spark: SparkSession, data_dir: str) -> int | None:
    """The largest id of a match that has balls."""
    row = inputs.balls(spark, data_dir).agg(F.max("match_id").alias("m")).first()
    return None if row is None else row["m"]


def match_scorecard_lookup(spark: SparkSession, data_dir: str,
                           match_id: int | None = None) -> DataFrame:
    """Scorecard of one match (by default the latest match with balls)."""
    if match_id is None:
        match_id = latest_played_match(spark, data_dir)
    return scorecards.match_scorecard(inputs.balls(spark, data_dir),
                                      match_id if match_id is not None else -1)


def rank_in_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batters of every match ranked by runs scored."""
    return scorecards.rank_in_match(inputs.balls(spark, data_dir))


def innings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting side, runs, wickets, legal balls, extras and overs per match innings."""
    return scorecards.innings_summary(inputs.clean_balls(spark, data_dir))


def match_result_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose stated winner or margin disagrees with their balls."""
    return scorecards.match_result_consistency(
        inputs.clean_matches(spark, data_dir),
        scorecards.innings_summary(inputs.clean_balls(spark, data_dir)))


def chase_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of successful chases per canonical venue and first-innings total band."""
    return scorecards.chase_success(inputs.clean_matches(spark, data_dir),
                                    scorecards.innings_summary(inputs.clean_balls(spark, data_dir)))


# ---------------------------------------------------------------- form and features
def venue_batting_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean match runs over each batter's newest five matches at a venue, per team."""
    return form.venue_batting_form(inputs.figures(spark, data_dir))


def venue_bowling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wickets over each bowler's newest five matches at a venue, per team."""
    return form.venue_bowling_form(inputs.figures(spark, data_dir))


def player_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-match feature table over all matches."""
    return inputs.features(spark, data_dir)


def features_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with venue form from earlier matches only."""
    return feature_ops.features_point_in_time(inputs.balls(spark, data_dir),
                                              figures=inputs.figures(spark, data_dir),
                                              bounds=inputs.match_bounds(spark, data_dir))


def points_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose fantasy points changed after their match was first published."""
    return revisions.points_revisions(inputs.raw_deliveries(spark, data_dir), inputs.clean_matches(spark, data_dir))


def venue_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One suggested name per ground for all its stored spellings."""
    return grounds.venue_alias_suggestions(inputs.clean_matches(spark, data_dir))


def best_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table by player, highest points first."""
    return feature_ops.best_performances(
        inputs.features(spark, data_dir))


def canonical_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored venue spelling with its canonical ground name."""
    return feature_ops.canonical_venues(inputs.clean_matches(spark, data_dir))


def pitch_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every canonical venue with its pitch class."""
    return feature_ops.pitch_natures(
        feature_ops.canonical_venues(inputs.clean_matches(spark, data_dir)))


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table as a lazy plan (not written)."""
    return feature_ops.training_set(
        inputs.features(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the training table and write it in match_id order as the table's new version."""
    out = out or table_path(spark, "training_set")
    write_table(build_training_set(spark, data_dir), out, sort_by=["match_id"])
    return read_table(spark, out, TRAINING_SCHEMA)


# ---------------------------------------------------------------- leaders and careers
def season_points_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten players with the most fantasy points in each season."""
    return leaders.season_points_leaders(
        inputs.features(spark, data_dir))


def fielding_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best fielders by catches plus run-outs in each season."""
    return leaders.fielding_leaders(inputs.stats(spark, data_dir))


def batter_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting totals per batter."""
    return leaders.batter_career(inputs.clean_balls(spark, data_dir))


def bowler_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career bowling totals per bowler."""
    return leaders.bowler_career(inputs.clean_balls(spark, data_dir))


def venue_season_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring profile per canonical venue and season."""
    return leaders.venue_season_scoring(inputs.balls(spark, data_dir))


def points_by_pitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fantasy points per pitch nature and season of the training table."""
    return leaders.points_by_pitch(build_training_set(spark, data_dir))


def player_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams each player appeared for per season, with match counts."""
    return leaders.player_team_seasons(inputs.stats(spark, data_dir))


def toss_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of decided matches won by the toss winner, per canonical venue and toss decision."""
    return leaders.toss_effect(inputs.clean_matches(spark, data_dir))


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's rating before and after each of its matches."""
    return ratings.team_ratings(inputs.clean_matches(spark, data_dir))


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match: raw ball rows that are repeats, superseded, late or invalid."""
    return quality.delivery_quality_report(inputs.raw_deliveries(spark, data_dir),
                                           inputs.clean_matches(spark, data_dir))


# ---------------------------------------------------------------- profiles and sketches
TRAINING_NUMERIC = [("match_id", "bigint"), ("avg_runs_last_5_innings", "double"),
                    ("avg_runs_last_5_innings_at_that_venue", "double"),
                    ("avg_wickets_last_5", "double"),
                    ("avg_wickets_last_5_innings_at_that_venue", "double"),
                    ("fantasy_points", "bigint")]


def profile_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, count, mean, deviation, min, quartiles and max of the training table's numbers."""
    return profile.profile(build_training_set(spark, data_dir), TRAINING_NUMERIC)


def approx_profile_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``profile_training_set`` with sketched quartiles."""
    return profile.approx_profile(build_training_set(spark, data_dir), TRAINING_NUMERIC)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players and exact balls per season and competition."""
    return approx.approx_distinct_players(inputs.balls(spark, data_dir))


def approx_top_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 batter-bowler pairs with the most balls."""
    return approx.top_matchups(inputs.clean_balls(spark, data_dir))


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 90th percentile of fantasy points per season."""
    return approx.points_quantiles(inputs.features(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB definitions over the raw feeds; spot-check arguments are picked the
# same way as the jobs pick them.
MATCH_TIMELINE_SQL = CLEAN_TABLES_SQL + """
SELECT * FROM balls_2010
WHERE id = (SELECT min(id) FROM balls_2010 WHERE match_id IS NOT NULL)
ORDER BY inning, over_no, ball
"""

LATEST_FIRST_BALLS_SQL = CLEAN_TABLES_SQL + """
SELECT * FROM balls ORDER BY season DESC NULLS LAST, date DESC NULLS LAST
"""

BATTER_SEARCH_SQL = CLEAN_TABLES_SQL + """
, top AS (
  SELECT batter FROM balls_2010 WHERE batter IS NOT NULL
  GROUP BY batter ORDER BY count(*) DESC, batter LIMIT 1
), pat AS (
  SELECT '%' || upper(string_split(trim(batter, ' '), ' ')[-1]) || '%' AS pattern FROM top
)
SELECT b.* FROM balls_2010 b, pat WHERE lower(b.batter) LIKE lower(pat.pattern)
"""

OPPONENT_REPORT_LOOKUP_SQL = reports.OPPONENT_REPORT_SQL.replace(
    "\nSELECT b.player_name,", """
, top AS (
  SELECT batter, bowling_team FROM balls_2010
  WHERE batter IS NOT NULL AND bowling_team IS NOT NULL
  GROUP BY 1, 2 ORDER BY count(*) DESC, batter, bowling_team LIMIT 1
), report AS (
SELECT b.player_name,""", 1) + """
)
SELECT r.* FROM report r, top
WHERE lower(r.player_name) = lower(top.batter) AND lower(r.opponent) = lower(top.bowling_team)
"""

HEAD_TO_HEAD_LOOKUP_SQL = reports.HEAD_TO_HEAD_SQL.replace(
    "\nSELECT batter, bowler, venue, runs_scored,", """
, top AS (
  SELECT batter AS tb, bowler AS tw FROM balls_2010
  WHERE batter IS NOT NULL AND bowler IS NOT NULL
  GROUP BY 1, 2 ORDER BY count(*) DESC, batter, bowler LIMIT 1
), report AS (
SELECT batter, bowler, venue, runs_scored,""", 1) + """
)
SELECT r.* FROM report r, top
WHERE lower(r.batter) = lower(top.tb) AND lower(r.bowler) = lower(top.tw)
"""

CANONICAL_VENUES_SQL = CLEAN_TABLES_SQL + feature_ops.CANONICAL_VENUES_SQL_TAIL
PITCH_NATURE_SQL = CLEAN_TABLES_SQL + feature_ops.PITCH_NATURE_SQL_TAIL
RANK_IN_MATCH_SQL = CLEAN_TABLES_SQL + scorecards.RANK_IN_MATCH_SQL_TAIL
INNINGS_SUMMARY_SQL = CLEAN_TABLES_SQL + scorecards.INNINGS_CTES + "SELECT * FROM innings"
MATCH_RESULT_CONSISTENCY_SQL = (CLEAN_TABLES_SQL + scorecards.INNINGS_CTES
                                + scorecards.RESULT_CONSISTENCY_SQL_TAIL)


BATTER_CAREER_SQL = CLEAN_TABLES_SQL + """
, pm AS (
  SELECT batter, match_id, sum(batsman_runs) AS runs,
         count_if(extras_type IS NULL OR extras_type = 'legbyes') AS faced,
         count_if(is_wicket = 1 AND player_dismissed = batter) AS outs,
         count_if(batsman_runs = 4) AS fours, count_if(batsman_runs = 6) AS sixes
  FROM clean_deliveries WHERE batter IS NOT NULL GROUP BY 1, 2
)
SELECT batter, CAST(count(*) AS BIGINT) AS matches, CAST(sum(runs) AS BIGINT) AS runs,
       CAST(sum(faced) AS BIGINT) AS balls_faced,
       CAST(sum(runs) AS DOUBLE) / NULLIF(sum(faced), 0) * 100 AS strike_rate,
       CAST(sum(outs) AS BIGINT) AS dismissals, CAST(sum(fours) AS BIGINT) AS fours,
       CAST(sum(sixes) AS BIGINT) AS sixes, CAST(max(runs) AS BIGINT) AS highest_score
FROM pm GROUP BY 1
"""

BOWLER_CAREER_SQL = CLEAN_TABLES_SQL + """
, pm AS (
  SELECT bowler, match_id, count(*) AS balls, sum(total_runs) AS runs,
         count_if(is_wicket = 1 AND dismissal_kind IS NOT NULL AND dismissal_kind <> 'run out') AS w
  FROM clean_deliveries WHERE bowler IS NOT NULL GROUP BY 1, 2
)
SELECT bowler, CAST(count(*) AS BIGINT) AS matches, CAST(sum(balls) AS BIGINT) AS balls,
       CAST(sum(balls) // 6 AS BIGINT) AS overs_bowled, CAST(sum(runs) AS BIGINT) AS runs_conceded,
       CAST(sum(runs) AS DOUBLE) / NULLIF(sum(balls) // 6, 0) AS economy,
       CAST(sum(w) AS BIGINT) AS wickets, CAST(max(w) AS BIGINT) AS best_match_wickets
FROM pm GROUP BY 1
"""

VENUE_SEASON_SCORING_SQL = CLEAN_TABLES_SQL + """
, cb AS (SELECT * REPLACE (""" + feature_ops._canonical_sql("venue") + """ AS venue) FROM balls
), pm AS (
  SELECT venue, season, id, bool_or(match_id IS NOT NULL) AS played, sum(total_runs) AS runs,
         count_if(match_id IS NOT NULL AND (extras_type IS NULL
                  OR extras_type NOT IN ('wides', 'noballs'))) AS legal,
         count_if(is_wicket = 1) AS w,
         sum(CASE WHEN inning = 1 THEN total_runs END) AS first
  FROM cb GROUP BY 1, 2, 3
)
SELECT venue, season, CAST(count(*) AS BIGINT) AS matches, CAST(count_if(played) AS BIGINT) AS played,
       CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(legal) AS BIGINT) AS legal_balls,
       CAST(sum(runs) * 6 AS DOUBLE) / NULLIF(sum(legal), 0) AS run_rate,
       CAST(sum(w) AS DOUBLE) / NULLIF(count_if(played), 0) AS wickets_per_match,
       avg(CAST(first AS DOUBLE)) AS avg_first_innings
FROM pm GROUP BY 1, 2
"""


DELIVERY_QUALITY_REPORT_SQL = CLEAN_TABLES_SQL + quality.DELIVERY_QUALITY_SQL_TAIL


# ---------------------------------------------------------------- commentary
def extract_commentary(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Extract (over label, commentary) records of every page and write the commentary table."""
    out = out or table_path(spark, "commentary")
    write_table(extract_pages(inputs.pages(spark, data_dir)), out)
    return read_table(spark, out)


def commentary_ball_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extracted commentary line with its ball's batter, bowler and runs.

    The lines are stored first: the link reads them twice, and pages should be parsed once.
    """
    p = inputs.pages(spark, data_dir)
    lines = spark.read.parquet(write_table(extract_pages(p), scratch_path(spark, "commentary-lines")))
    return link_commentary(lines, p, inputs.clean_balls(spark, data_dir))


# ---------------------------------------------------------------- SQL access
def sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both reports as SQL table functions and call the head-to-head one for the busiest pair."""
    b = inputs.balls(spark, data_dir)
    register_reports(spark, b)
    batter, bowler = inputs.busiest(ball_ops.matches_since(b), "batter", "bowler") or ("", "")
    return call_report(spark, "stats_against_bowler_by_venue", batter, bowler)


# ---------------------------------------------------------------- innings breakdowns
def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, legal balls and wickets per batting pair and innings."""
    return innings.partnerships(inputs.clean_balls(spark, data_dir))


def innings_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and wickets after each over of every innings."""
    return innings.innings_progress(inputs.clean_balls(spark, data_dir))


def phase_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, wickets and run rate per team, season and innings phase."""
    return innings.phase_scoring(inputs.balls(spark, data_dir))


def dismissal_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dismissals per player and kind, with the share of the player's total."""
    return innings.dismissal_modes(inputs.clean_balls(spark, data_dir))


def partnership_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career stands, runs, balls and best stand per batting pair."""
    return innings.partnership_records(innings.partnerships(inputs.clean_balls(spark, data_dir)))


def bowler_phase_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls, overs, runs, wickets and economy per bowler and innings phase."""
    return innings.bowler_phase_economy(inputs.clean_balls(spark, data_dir))


INNINGS_PROGRESS_SQL = CLEAN_TABLES_SQL + innings.INNINGS_PROGRESS_SQL_TAIL
MATCH_SCORECARD_SQL = CLEAN_TABLES_SQL + scorecards.MATCH_SCORECARD_SQL_TAIL
BOWLING_TYPE_MATCHUPS_SQL = CLEAN_TABLES_SQL + matchups.BOWLING_TYPE_MATCHUPS_SQL_TAIL
POINTS_REVISIONS_SQL = CLEAN_TABLES_SQL + revisions.POINTS_REVISIONS_SQL_TAIL
VENUE_ALIAS_SUGGESTIONS_SQL = CLEAN_TABLES_SQL + grounds.VENUE_ALIAS_SUGGESTIONS_SQL_TAIL
FILTER_BALLS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM balls_2010 WHERE match_id IS NOT NULL"
PARTNERSHIPS_SQL = CLEAN_TABLES_SQL + innings.PARTNERSHIPS_SQL_TAIL
PARTNERSHIP_RECORDS_SQL = CLEAN_TABLES_SQL + innings.PARTNERSHIP_RECORDS_SQL_TAIL
BOWLER_PHASE_ECONOMY_SQL = CLEAN_TABLES_SQL + innings.BOWLER_PHASE_ECONOMY_SQL_TAIL
PHASE_SCORING_SQL = CLEAN_TABLES_SQL + innings.PHASE_SCORING_SQL_TAIL
DISMISSAL_MODES_SQL = CLEAN_TABLES_SQL + innings.DISMISSAL_MODES_SQL_TAIL

TOSS_EFFECT_SQL = CLEAN_TABLES_SQL + """
SELECT """ + feature_ops._canonical_sql("venue") + """ AS venue, toss_decision,
       CAST(count(*) AS BIGINT) AS matches,
       CAST(count_if(coalesce(toss_winner = winner, false)) AS BIGINT) AS toss_winner_won,
       CAST(count_if(coalesce(toss_winner = winner, false)) AS DOUBLE) / count(*) AS win_share
FROM clean_matches WHERE winner IS NOT NULL AND toss_winner IS NOT NULL
GROUP BY 1, 2
"""

CHASE_SUCCESS_SQL = (CLEAN_TABLES_SQL + scorecards.INNINGS_CTES
                     + scorecards.CHASE_SUCCESS_SQL_TAIL.replace(
                         "{venue}", feature_ops._canonical_sql("venue")))
