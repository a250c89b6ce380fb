"""Innings-level breakdowns: batting partnerships, scoring by phase, modes of dismissal.

All three aggregate clean balls with partial aggregation on keys that
include the match (partnerships) or are small after the map-side combine
(phases, dismissal kinds), so a hot team or player never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import count_when, credited_wicket, legal, rate, whole_overs

# Innings phases by over number (overs count from 0): powerplay 0-5, middle 6-14, death 15 on.
PHASES = [("powerplay", 0, 5), ("middle", 6, 14), ("death", 15, None)]


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Runs and legal balls per batting pair in each innings.

    The pair is the batter and the non-striker, in name order, so a pair's
    balls count together whoever is on strike. Runs are all runs of those
    balls, extras included.
    """
    b = deliveries.where(F.col("batter").isNotNull() & F.col("non_striker").isNotNull())
    return (b.groupBy("match_id", "inning", "batting_team",
                      F.least("batter", "non_striker").alias("batter_1"),
                      F.greatest("batter", "non_striker").alias("batter_2"))
            .agg(F.sum("total_runs").cast("bigint").alias("runs"),
                 count_when(legal()).cast("bigint").alias("balls"),
                 count_when(F.col("is_wicket") == 1).cast("bigint").alias("wickets")))


def innings_progress(deliveries: DataFrame) -> DataFrame:
    """Runs and wickets in each over of an innings and up to its end, legal balls and run rate.

    Overs without a ball have no row. Balls are added up per over before the shuffle, so
    the running totals go over the few rows of one innings.
    """
    overs = deliveries.groupBy("match_id", "inning", "over_no").agg(
        F.sum("total_runs").cast("bigint").alias("over_runs"),
        count_when(F.col("is_wicket") == 1).cast("bigint").alias("over_wickets"),
        count_when(legal()).cast("bigint").alias("over_legal"))
    so_far = (Window.partitionBy("match_id", "inning").orderBy("over_no")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (overs.withColumn("runs", F.sum("over_runs").over(so_far))
            .withColumn("wickets", F.sum("over_wickets").over(so_far))
            .withColumn("legal_balls", F.sum("over_legal").over(so_far))
            .select("match_id", "inning", "over_no", "over_runs", "over_wickets", "runs", "wickets", "legal_balls",
                    rate(F.col("runs") * 6, "legal_balls").alias("run_rate")))


def partnership_records(stands: DataFrame) -> DataFrame:
    """Career record of every batting pair: stands, runs, balls and the best stand."""
    return (stands.groupBy("batter_1", "batter_2")
            .agg(F.count(F.lit(1)).cast("bigint").alias("stands"),
                 F.sum("runs").cast("bigint").alias("runs"),
                 F.sum("balls").cast("bigint").alias("balls"),
                 F.max("runs").cast("bigint").alias("best")))


def phase_of(over):
    expr = None
    for name, lo, hi in PHASES:
        cond = (over >= lo) if hi is None else over.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def phase_scoring(balls: DataFrame) -> DataFrame:
    """Per batting team, season and phase of the two main innings: runs, wickets and run rate."""
    b = balls.where(F.col("inning").isin(1, 2) & F.col("batting_team").isNotNull())
    agg = (b.groupBy("batting_team", "season", phase_of(F.col("over_no")).alias("phase"))
           .agg(F.countDistinct("match_id", "inning").cast("bigint").alias("innings"),
                F.sum("total_runs").cast("bigint").alias("runs"),
                count_when(legal()).cast("bigint").alias("legal_balls"),
                count_when(F.col("is_wicket") == 1).cast("bigint").alias("wickets")))
    return agg.withColumn("run_rate", rate(F.col("runs") * 6, "legal_balls"))


def bowler_phase_economy(deliveries: DataFrame) -> DataFrame:
    """Per bowler and phase of innings 1 and 2: balls, whole overs, runs, credited wickets, economy.

    Overs and economy follow the bowling report's rules: every ball counts
    and overs are truncated; fewer than six balls give a NULL economy.
    """
    b = deliveries.where(F.col("inning").isin(1, 2) & F.col("bowler").isNotNull())
    agg = (b.groupBy("bowler", phase_of(F.col("over_no")).alias("phase"))
           .agg(F.count(F.lit(1)).alias("_balls"),
                F.sum("total_runs").cast("bigint").alias("runs_conceded"),
                count_when(credited_wicket()).cast("bigint").alias("wickets")))
    return agg.select("bowler", "phase", F.col("_balls").cast("bigint").alias("balls"),
                      whole_overs("_balls").alias("overs_bowled"), "runs_conceded", "wickets",
                      rate("runs_conceded", whole_overs("_balls")).alias("economy"))


def dismissal_modes(deliveries: DataFrame) -> DataFrame:
    """How each dismissed player got out: dismissals per kind and the share of their total."""
    out = (deliveries.where((F.col("is_wicket") == 1) & F.col("player_dismissed").isNotNull())
           .groupBy(F.col("player_dismissed").alias("player"), "dismissal_kind")
           .agg(F.count(F.lit(1)).cast("bigint").alias("dismissals")))
    total = F.sum("dismissals").over(Window.partitionBy("player"))
    return out.withColumn("share", rate("dismissals", total))


# Reference definitions in DuckDB SQL (tails after the clean-table WITH list).
PARTNERSHIPS_SQL_TAIL = """
SELECT match_id, inning, batting_team, least(batter, non_striker) AS batter_1,
       greatest(batter, non_striker) AS batter_2, CAST(sum(total_runs) AS BIGINT) AS runs,
       CAST(count_if(extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS BIGINT) AS balls,
       CAST(count_if(is_wicket = 1) AS BIGINT) AS wickets
FROM clean_deliveries WHERE batter IS NOT NULL AND non_striker IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

PHASE_SCORING_SQL_TAIL = """
, ph AS (
  SELECT *, CASE WHEN over_no BETWEEN 0 AND 5 THEN 'powerplay'
                 WHEN over_no BETWEEN 6 AND 14 THEN 'middle'
                 WHEN over_no >= 15 THEN 'death' END AS phase
  FROM balls WHERE inning IN (1, 2) AND batting_team IS NOT NULL
)
SELECT batting_team, season, phase,
       CAST(count(DISTINCT (match_id, inning)) AS BIGINT) AS innings,
       CAST(sum(total_runs) AS BIGINT) AS runs,
       CAST(count_if(extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS BIGINT)
         AS legal_balls,
       CAST(count_if(is_wicket = 1) AS BIGINT) AS wickets,
       CAST(sum(total_runs) * 6 AS DOUBLE)
         / NULLIF(count_if(extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')), 0)
         AS run_rate
FROM ph GROUP BY 1, 2, 3
"""

DISMISSAL_MODES_SQL_TAIL = """
, d AS (
  SELECT player_dismissed AS player, dismissal_kind, CAST(count(*) AS BIGINT) AS dismissals
  FROM clean_deliveries WHERE is_wicket = 1 AND player_dismissed IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(dismissals AS DOUBLE) / sum(dismissals) OVER (PARTITION BY player) AS share FROM d
"""

PARTNERSHIP_RECORDS_SQL_TAIL = """
, stands AS (""" + PARTNERSHIPS_SQL_TAIL + """)
SELECT batter_1, batter_2, CAST(count(*) AS BIGINT) AS stands, CAST(sum(runs) AS BIGINT) AS runs,
       CAST(sum(balls) AS BIGINT) AS balls, CAST(max(runs) AS BIGINT) AS best
FROM stands GROUP BY 1, 2
"""

BOWLER_PHASE_ECONOMY_SQL_TAIL = """
, bp AS (
  SELECT bowler, CASE WHEN over_no BETWEEN 0 AND 5 THEN 'powerplay'
                      WHEN over_no BETWEEN 6 AND 14 THEN 'middle'
                      WHEN over_no >= 15 THEN 'death' END AS phase,
         count(*) AS n, sum(total_runs) AS runs,
         count_if(is_wicket = 1 AND dismissal_kind IS NOT NULL AND dismissal_kind <> 'run out') AS w
  FROM clean_deliveries WHERE inning IN (1, 2) AND bowler IS NOT NULL GROUP BY 1, 2
)
SELECT bowler, phase, CAST(n AS BIGINT) AS balls, CAST(n // 6 AS BIGINT) AS overs_bowled,
       CAST(runs AS BIGINT) AS runs_conceded, CAST(w AS BIGINT) AS wickets,
       CAST(runs AS DOUBLE) / NULLIF(n // 6, 0) AS economy
FROM bp
"""


INNINGS_PROGRESS_SQL_TAIL = """
, overs AS (
  SELECT match_id, inning, over_no, sum(total_runs) AS r, count_if(is_wicket = 1) AS w,
         count_if(extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS l
  FROM clean_deliveries GROUP BY ALL
), totals AS (
  SELECT *, sum(r) OVER so_far AS runs, sum(w) OVER so_far AS wickets, sum(l) OVER so_far AS legal
  FROM overs WINDOW so_far AS (PARTITION BY match_id, inning ORDER BY over_no)
)
SELECT match_id, inning, over_no, CAST(r AS BIGINT) AS over_runs, CAST(w AS BIGINT) AS over_wickets,
       CAST(runs AS BIGINT) AS runs, CAST(wickets AS BIGINT) AS wickets, CAST(legal AS BIGINT) AS legal_balls,
       CAST(6 * runs AS DOUBLE) / NULLIF(legal, 0) AS run_rate
FROM totals
"""
