"""The joined ball table and the row-level operators on it.

``ball_by_ball`` is the input of every report: each clean ball carrying the
columns of its clean match, plus one NULL-padded row for every match that has
no balls. It is written as an inner join plus the ball-less matches instead
of a single left outer join: an outer join must shuffle the large ball side,
while the inner join can broadcast the match side when its measured size is
under the broadcast threshold (adaptive execution decides at run time, so
the size bound is checked, not assumed) and the ball-less matches come from
an anti join against the distinct match ids of the balls, a small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.schemas import DELIVERIES_SCHEMA, DELIVERY_COLUMNS, MATCH_COLUMNS

REPORT_START = "2010-01-01"


def ball_by_ball(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every clean ball with its match columns; a ball-less match gives one NULL-padded row.

    Columns: all match columns, then all ball columns (``id`` and ``match_id``
    both kept). Balls of unknown matches are left out.
    """
    m = matches.select(*MATCH_COLUMNS)
    d = deliveries.select(*DELIVERY_COLUMNS)
    played = m.join(d, m["id"] == d["match_id"], "inner")
    ball_ids = d.select(F.col("match_id").alias("_mid")).distinct()
    empty = (m.join(ball_ids, m["id"] == ball_ids["_mid"], "left_anti")
             .select(*MATCH_COLUMNS,
                     *[F.lit(None).cast(f.dataType).alias(f.name) for f in DELIVERIES_SCHEMA.fields]))
    return played.select(*MATCH_COLUMNS, *DELIVERY_COLUMNS).unionByName(empty)


def matches_since(df: DataFrame, since: str | None = REPORT_START) -> DataFrame:
    """Rows dated on or after ``since`` (inclusive); ``None`` keeps everything."""
    if since is None:
        return df
    return df.where(F.col("date") >= F.lit(since).cast("date"))


def filter_balls(balls: DataFrame, since: str | None = REPORT_START, match_id: int | None = None,
                 batter: str | None = None, bowler: str | None = None, batting_team: str | None = None,
                 bowling_team: str | None = None) -> DataFrame:
    """Balls that equal every given argument in the column of that name.

    Names compare without regard to case; blanks and accents count. A NULL never
    equals an argument, and matches without balls have no rows here.
    """
    found = matches_since(balls, since).where(F.col("match_id").isNotNull())
    if match_id is not None:
        found = found.where(F.col("match_id") == F.lit(match_id).cast("bigint"))
    names = {"batter": batter, "bowler": bowler, "batting_team": batting_team, "bowling_team": bowling_team}
    for column, name in names.items():
        if name is not None:
            found = found.where(F.lower(column) == F.lower(F.lit(name)))
    return found


def search_batters(balls: DataFrame, pattern: str, since: str | None = REPORT_START) -> DataFrame:
    """Balls whose batter matches a LIKE pattern, case ignored on both sides.

    ``%`` matches any run of characters and ``_`` exactly one; blanks and
    accents are significant and a NULL batter never matches.
    """
    return matches_since(balls, since).where(
        F.lower(F.col("batter")).like(pattern.lower()))


def match_timeline(balls: DataFrame, match_id: int, since: str | None = REPORT_START) -> DataFrame:
    """One match's rows in playing order (inning, over, ball)."""
    return (matches_since(balls, since)
            .where(F.col("id") == F.lit(match_id).cast("bigint"))
            .orderBy("inning", "over_no", "ball"))


def latest_first(balls: DataFrame) -> DataFrame:
    """All rows, newest season (compared as text) first, then newest date; NULL seasons last."""
    return balls.orderBy(F.col("season").desc_nulls_last(), F.col("date").desc_nulls_last())


