"""Cleaning of the raw feeds: latest version per key and quarantine of bad balls.

Both feeds carry several versions of a row. The latest version wins
(greatest ``updated_at`` for a match, greatest ``ingested_at`` for a ball);
rows equal in key and version time are exact copies, so any one of them is
the answer. The choice is a ``row_number() == 1`` filter over a window keyed
by the row key. A load of the ball feed deals the balls by ranges in playing
order first, so one shuffle serves the choice and the stored order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.schemas import BALL_KEY, DELIVERY_COLUMNS, MATCH_COLUMNS


def latest_version(df: DataFrame, key: list[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``."""
    w = Window.partitionBy(*key).orderBy(F.col(version_col).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def latest_matches(matches: DataFrame) -> DataFrame:
    """The clean match table: per ``id`` the version with the greatest ``updated_at``."""
    return latest_version(matches, ["id"], "updated_at").select(*MATCH_COLUMNS)


def invalid_reason(df: DataFrame | None = None):
    """Why a ball is invalid, or NULL for a valid ball.

    A ball is invalid when runs off the bat are negative, when its total is
    not runs plus extras, or when the wicket flag is neither 0 nor 1.
    """
    checks = [
        (F.col("batsman_runs") < 0, "negative batsman_runs"),
        (F.col("total_runs") != F.col("batsman_runs") + F.col("extra_runs"),
         "total_runs is not batsman_runs + extra_runs"),
        (~F.col("is_wicket").isin(0, 1), "is_wicket is not 0 or 1"),
    ]
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(text)) for cond, text in checks]
    reason = F.concat_ws("; ", *parts)
    return F.when(reason != "", reason)


def latest_balls(deliveries: DataFrame) -> DataFrame:
    """Per ball the latest version, valid or not, with ``invalid_reason``."""
    return (latest_version(deliveries, BALL_KEY, "ingested_at")
            .select(*DELIVERY_COLUMNS)
            .withColumn("invalid_reason", invalid_reason()))


ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """Over how many tasks to deal the rows of a feed, so that a task's sort stays small in one of any size."""
    return max(1, -(-rows.count() // ROWS_PER_TASK))


def latest_balls_in_order(deliveries: DataFrame) -> DataFrame:
    """As ``latest_balls``, in playing order within each partition and from one to the next.

    All versions of a ball lie in one range of balls, so one shuffle serves both the choice
    and the order.
    """
    return latest_balls(deliveries.repartitionByRange(tasks_for(deliveries), *BALL_KEY))


def split_valid(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split latest ball versions into (clean balls, quarantined balls with a reason).

    An invalid latest version is quarantined even when an earlier version of
    the same ball was valid: a later correction that is wrong must not
    silently fall back to the superseded figures.
    """
    clean = latest.where(F.col("invalid_reason").isNull()).select(*DELIVERY_COLUMNS)
    quarantine = (latest.where(F.col("invalid_reason").isNotNull())
                  .select(*DELIVERY_COLUMNS, F.col("invalid_reason").alias("reason")))
    return clean, quarantine


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """The clean ball table: latest valid version of every ball."""
    return split_valid(latest_balls(deliveries))[0]


def quarantined_deliveries(deliveries: DataFrame) -> DataFrame:
    """Balls whose latest version is invalid, with the reason."""
    return split_valid(latest_balls(deliveries))[1]


# Reference definition of the clean tables and the joined ball table, in
# DuckDB SQL over the raw feeds registered as views under their table names.
# The other reference definitions in SQL start with this WITH list.
CLEAN_TABLES_SQL = """
WITH clean_matches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
    FROM cricket_matches) WHERE rn = 1
), latest_balls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY match_id, inning, over_no, ball ORDER BY ingested_at DESC) AS rn
    FROM deliveries) WHERE rn = 1
), clean_deliveries AS (
  SELECT * FROM latest_balls
  WHERE NOT (batsman_runs < 0 OR total_runs <> batsman_runs + extra_runs
             OR is_wicket NOT IN (0, 1))
), quarantine AS (
  SELECT *, concat_ws('; ',
      CASE WHEN batsman_runs < 0 THEN 'negative batsman_runs' END,
      CASE WHEN total_runs <> batsman_runs + extra_runs
           THEN 'total_runs is not batsman_runs + extra_runs' END,
      CASE WHEN is_wicket NOT IN (0, 1) THEN 'is_wicket is not 0 or 1' END) AS reason
  FROM latest_balls
  WHERE batsman_runs < 0 OR total_runs <> batsman_runs + extra_runs OR is_wicket NOT IN (0, 1)
), balls AS (
  SELECT m.*, d.* FROM clean_matches m LEFT JOIN clean_deliveries d ON m.id = d.match_id
), balls_2010 AS (
  SELECT * FROM balls WHERE date >= DATE '2010-01-01'
)
"""

LOAD_MATCHES_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_matches"
LOAD_DELIVERIES_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_deliveries"
BALL_BY_BALL_SQL = CLEAN_TABLES_SQL + "SELECT * FROM balls"
