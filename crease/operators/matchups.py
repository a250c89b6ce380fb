"""Batters against the types of bowling they faced, with types looked up on team sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import count_when, faced, rate

UNKNOWN = "unknown"


def bowling_styles(sheets: DataFrame) -> DataFrame:
    """match_id, bowler (blanks trimmed) and style of the names whose sheet rows agree on one style.

    Sheets sent twice, and a namesake of the same style or of none, change nothing; two namesakes with
    different styles in one match leave the style open.
    """
    styles = F.min("bowling_style"), F.max("bowling_style")
    return (sheets.groupBy("match_id", F.trim("player_name").alias("sheet_name"))
            .agg(styles[0].alias("style"), styles[1].alias("other"))
            .where("style = other").select("match_id", "sheet_name", "style"))


def bowling_type_matchups(deliveries: DataFrame, sheets: DataFrame) -> DataFrame:
    """Runs, balls faced, strike rate and dismissals of every batter against each type of bowling.

    Balls are added up per match, batter and bowler first, so the lookup joins a small
    table, and a batter's many balls reach the last aggregation as one row per task.
    """
    out = (F.col("is_wicket") == 1) & (F.col("player_dismissed") == F.col("batter"))
    spells = (deliveries.where(F.col("batter").isNotNull())
              .groupBy("match_id", "batter", F.trim("bowler").alias("sheet_name"))
              .agg(F.sum("batsman_runs").alias("runs"), count_when(faced()).alias("balls_faced"),
                   count_when(out).alias("dismissals")))
    return (spells.join(bowling_styles(sheets), ["match_id", "sheet_name"], "left")
            .groupBy("batter", F.coalesce("style", F.lit(UNKNOWN)).alias("bowling_type"))
            .agg(*(F.sum(c).cast("bigint").alias(c) for c in ("runs", "balls_faced", "dismissals")))
            .select("batter", "bowling_type", "runs", "balls_faced",
                    rate("runs", "balls_faced", 100).alias("strike_rate"), "dismissals"))


BOWLING_TYPE_MATCHUPS_SQL_TAIL = """
, styles AS (
  SELECT match_id, trim(player_name, ' ') AS name, any_value(bowling_style) AS style
  FROM team_sheets GROUP BY 1, 2 HAVING count(DISTINCT bowling_style) = 1
), typed AS (
  SELECT d.*, coalesce(style, 'unknown') AS bowling_type
  FROM clean_deliveries d LEFT JOIN styles s ON s.match_id = d.match_id AND s.name = trim(d.bowler, ' ')
  WHERE batter IS NOT NULL
)
SELECT batter, bowling_type, CAST(sum(batsman_runs) AS BIGINT) AS runs,
       CAST(count_if(extras_type IS NULL OR extras_type = 'legbyes') AS BIGINT) AS balls_faced,
       100 * CAST(sum(batsman_runs) AS DOUBLE)
         / NULLIF(count_if(extras_type IS NULL OR extras_type = 'legbyes'), 0) AS strike_rate,
       CAST(count_if(is_wicket = 1 AND player_dismissed = batter) AS BIGINT) AS dismissals
FROM typed GROUP BY 1, 2
"""
