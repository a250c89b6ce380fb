"""Validation of the raw ball feed: repeats, superseded versions, late rows, bad balls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.clean import invalid_reason
from crease.sources.schemas import BALL_KEY


def delivery_quality_report(deliveries: DataFrame, matches: DataFrame,
                            late_after_days: int = 2) -> DataFrame:
    """Per match id of the raw ball feed: row counts by kind of defect.

    ``repeat_rows`` are exact copies beyond the first, ``superseded_rows``
    older versions of a ball, ``late_rows`` rows ingested at or after midnight
    UTC ``late_after_days`` days after the match date (NULL for an unknown
    match), ``invalid_balls`` balls whose latest version is invalid, and
    ``has_match`` whether the match is in the match table. By construction
    ``raw_rows = repeat_rows + superseded_rows + balls``.

    The feed is collapsed to versions of balls with their multiplicity first (a
    partially aggregated shuffle), then to balls, then to matches. Rows of one ball
    with the same ingestion time are copies of one version.
    """
    rows = (deliveries.withColumn("_invalid", invalid_reason().isNotNull())
            .groupBy(*BALL_KEY, "ingested_at")
            .agg(F.count(F.lit(1)).alias("copies"), F.max("_invalid").alias("_invalid")))
    dates = matches.select(F.col("id").alias("_id"), F.col("date").alias("_date"))
    dated = rows.join(dates, rows["match_id"] == dates["_id"], "left")
    # Midnight UTC of the cut-off day, independent of the session time zone.
    cutoff = F.timestamp_seconds(
        (F.unix_date(F.col("_date")) + F.lit(late_after_days)).cast("bigint") * F.lit(86400))
    late = F.when(F.col("_id").isNotNull(),
                  F.when(F.col("ingested_at") >= cutoff, F.col("copies")).otherwise(F.lit(0)))
    per_ball = (dated.groupBy(*BALL_KEY)
                .agg(F.sum("copies").alias("raw"),
                     F.count(F.lit(1)).alias("distinct_rows"),
                     F.sum(late).alias("late"),
                     F.max_by("_invalid", "ingested_at").alias("invalid"),
                     F.max(F.col("_id").isNotNull()).alias("known")))
    per_match = (per_ball.groupBy("match_id")
                 .agg(F.sum("raw").cast("bigint").alias("raw_rows"),
                      F.sum("distinct_rows").cast("bigint").alias("_distinct"),
                      F.count(F.lit(1)).cast("bigint").alias("_balls"),
                      F.sum("late").cast("bigint").alias("late_rows"),
                      F.count(F.when(F.col("invalid"), 1)).cast("bigint").alias("invalid_balls"),
                      F.max("known").alias("has_match")))
    return per_match.select(
        "match_id", "raw_rows",
        (F.col("raw_rows") - F.col("_distinct")).alias("repeat_rows"),
        (F.col("_distinct") - F.col("_balls")).alias("superseded_rows"),
        F.when(F.col("has_match"), F.col("late_rows")).alias("late_rows"),
        "invalid_balls", "has_match")


# Reference definition in DuckDB SQL (tail after the clean-table WITH list).
DELIVERY_QUALITY_SQL_TAIL = """
, dr AS (
  SELECT d.*, count(*) AS copies FROM deliveries d GROUP BY ALL
), dated AS (
  SELECT dr.*, m.id AS mid, m.date AS mdate FROM dr LEFT JOIN clean_matches m ON m.id = dr.match_id
), pb AS (
  SELECT match_id, inning, over_no, ball, sum(copies) AS raw, count(*) AS distinct_rows,
         sum(CASE WHEN mid IS NULL THEN NULL
                  WHEN ingested_at >= (CAST(mdate + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') THEN copies
                  ELSE 0 END) AS late,
         arg_max(batsman_runs < 0 OR total_runs <> batsman_runs + extra_runs
                 OR is_wicket NOT IN (0, 1), ingested_at) AS invalid,
         bool_or(mid IS NOT NULL) AS known
  FROM dated GROUP BY 1, 2, 3, 4
)
SELECT match_id, CAST(sum(raw) AS BIGINT) AS raw_rows,
       CAST(sum(raw) - sum(distinct_rows) AS BIGINT) AS repeat_rows,
       CAST(sum(distinct_rows) - count(*) AS BIGINT) AS superseded_rows,
       CASE WHEN bool_or(known) THEN CAST(sum(late) AS BIGINT) END AS late_rows,
       CAST(count_if(invalid) AS BIGINT) AS invalid_balls,
       bool_or(known) AS has_match
FROM pb GROUP BY 1
"""
