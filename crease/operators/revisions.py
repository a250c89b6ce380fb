"""Fantasy points that changed after they were first published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import fantasy_points
from crease.operators.stats import player_entries
from crease.sources.clean import invalid_reason, tasks_for
from crease.sources.schemas import BALL_KEY, DELIVERY_COLUMNS

FIRST, FINAL = "first", "final"


def ball_states(deliveries: DataFrame, matches: DataFrame, days: int) -> DataFrame:
    """Each ball as it stood when its match was first published, and as it stands now.

    A match is published at midnight (UTC) ``days`` days after its date. One aggregation keeps, per ball,
    the latest version before that time and the latest of all, whatever else was sent. Balls are
    dealt by match once, which also serves the lookup of the date and all sums per match.
    """
    rest = [c for c in DELIVERY_COLUMNS if c not in BALL_KEY and c != "ingested_at"]
    in_time = F.unix_seconds("ingested_at") < F.unix_date(F.date_add("date", days)).cast("bigint") * 86400
    version = F.struct("ingested_at", *rest)
    known = deliveries.repartition(tasks_for(deliveries), "match_id").join(matches.select(F.col("id").alias("match_id"), "date"), "match_id")
    latest = known.groupBy(*BALL_KEY).agg(
        F.max(F.when(in_time, version)).alias(FIRST), F.max(version).alias(FINAL))
    states = F.array(*(F.struct(F.lit(state).alias("state"), F.col(state).alias("ball_version"))
                       for state in (FIRST, FINAL)))
    return (latest.select(*BALL_KEY, F.inline(states)).where(F.col("ball_version").isNotNull())
            .select(*BALL_KEY, "state", "ball_version.*").where(invalid_reason().isNull()))


def points_revisions(deliveries: DataFrame, matches: DataFrame, days: int = 2) -> DataFrame:
    """Players whose points in a match differ between its first publication and now.

    ``deliveries`` is the raw feed with all its versions and ``matches`` the clean match table.
    Only who batted or bowled has points, so a player can gain or lose those for fielding with
    a first ball that came late. Balls of unknown matches are left out.
    """
    def of(state: str, column: str) -> Column:
        return F.sum(F.when(F.col("state") == state, F.col(column)))

    counted = ["credited", "runs", "catch", "runout"]
    entries = player_entries(ball_states(deliveries, matches, days), keep=("match_id", "state"))
    figures = (entries.where(F.col("player_name").isNotNull())
               .withColumn("played", (F.col("role") != "field").cast("int"))
               .groupBy("match_id", "player_name")
               .agg(*(of(state, column).alias(f"{state}_{column}") for state in (FIRST, FINAL)
                      for column in [*counted, "played"])))

    def points(state: str) -> Column:
        return F.when(F.col(f"{state}_played") > 0, fantasy_points(*(f"{state}_{c}" for c in counted))).otherwise(F.lit(0))

    return (figures.select("match_id", "player_name", points(FIRST).cast("bigint").alias("first_points"),
                           points(FINAL).cast("bigint").alias("final_points"))
            .withColumn("change", F.col("final_points") - F.col("first_points")).where("change <> 0"))


POINTS_REVISIONS_SQL_TAIL = """
, dated AS (
  SELECT d.*, d.ingested_at < m.date + INTERVAL 2 DAY AS in_time
  FROM deliveries d JOIN clean_matches m ON m.id = d.match_id
), states AS (
  SELECT 'first' AS state, * FROM dated WHERE in_time
  UNION ALL SELECT 'final', * FROM dated
), versions AS (
  SELECT * FROM states
  QUALIFY row_number() OVER (PARTITION BY state, match_id, inning, over_no, ball ORDER BY ingested_at DESC) = 1
), valid AS (
  SELECT * FROM versions
  WHERE NOT (batsman_runs < 0 OR total_runs <> batsman_runs + extra_runs OR is_wicket NOT IN (0, 1))
), scored AS (
  SELECT state, match_id, batter AS player_name, 2 * batsman_runs AS points, 1 AS played FROM valid
  UNION ALL
  SELECT state, match_id, bowler, CASE WHEN is_wicket = 1 AND dismissal_kind <> 'run out' THEN 25 ELSE 0 END, 1 FROM valid
  UNION ALL
  SELECT state, match_id, fielder, 4, 0 FROM valid WHERE dismissal_kind IN ('caught', 'run out')
), points AS (
  SELECT state, match_id, player_name, CASE WHEN max(played) = 1 THEN sum(points) ELSE 0 END AS points
  FROM scored WHERE player_name IS NOT NULL GROUP BY ALL
), both_states AS (
  SELECT match_id, player_name,
         CAST(coalesce(sum(points) FILTER (state = 'first'), 0) AS BIGINT) AS first_points,
         CAST(coalesce(sum(points) FILTER (state = 'final'), 0) AS BIGINT) AS final_points
  FROM points GROUP BY 1, 2
)
SELECT *, final_points - first_points AS change FROM both_states WHERE first_points <> final_points
"""
