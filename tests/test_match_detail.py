"""Hand-worked cases on invented balls: scorecards, ball filters, progress, bowling types, revisions, grounds."""

import datetime as dt

from crease.operators.balls import ball_by_ball, filter_balls
from crease.operators.innings import innings_progress
from crease.operators.matchups import bowling_type_matchups
from crease.operators.revisions import ball_states, points_revisions
from crease.sources import clean
from crease.sources.schemas import DELIVERIES_SCHEMA, TEAM_SHEETS_SCHEMA

from .fixtures import ball_rows, balls_df, deliveries_df, matches_df


def ball(match, over, n, batter, bowler, runs=0, wicket=0, kind=None, fielder=None, extra=None, teams=("X", "Y")):
    return (match, 1, over, n, *teams, batter, bowler, runs, runs + (extra is not None), extra, wicket, kind, fielder)


def test_filter_balls(spark):
    balls = balls_df(spark)
    assert filter_balls(balls).count() == 12  # match 1 is from 2009, match 9 has no balls
    assert filter_balls(balls, batter="a").count() == 9 == filter_balls(balls, batter="A").count()
    assert filter_balls(balls, batter="A", bowling_team="y", match_id=5).count() == 2
    assert filter_balls(balls, batter="_").count() == 0


def test_innings_progress(spark):
    rows = [ball(2, 0, 1, "A", "B", 4), ball(2, 0, 2, "A", "B", 0, extra="wides"), ball(2, 2, 1, "A", "B", 2, 1, "bowled")]
    got = [tuple(r)[2:] for r in innings_progress(deliveries_df(spark, rows)).orderBy("over_no").collect()]
    assert got == [(0, 5, 0, 5, 0, 1, 30.0), (2, 2, 1, 7, 1, 2, 21.0)]


def test_bowling_types(spark):
    """B bowls pace (its sheet came twice), G's two rows disagree, D is on no sheet of match 2."""
    rows = [ball(2, 0, 1, "A", "B ", 4), ball(2, 0, 2, "A", "B", 0, 1, "bowled"), ball(2, 1, 1, "A", "G", 1),
            ball(2, 2, 1, "A", "D", 6, extra="noballs")]
    sheets = spark.createDataFrame([(2, "Y", "B", None, "pace"), (2, "Y", "B", None, "pace"), (2, "X", "B", None, None),
                                    (2, "Y", "G", None, "pace"), (2, "X", "G", None, "spin"), (3, "Y", "D", None, "spin")],
                                   TEAM_SHEETS_SCHEMA)
    got = {r.bowling_type: tuple(r)[2:] for r in bowling_type_matchups(deliveries_df(spark, rows), sheets).collect()}
    assert got == {"pace": (4, 2, 200.0, 1), "unknown": (7, 1, 700.0, 0)}


def test_revisions_deal_a_large_feed_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 1)
    feed = deliveries_df(spark)
    assert ball_states(feed, matches_df(spark), 2).rdd.getNumPartitions() == feed.count()


def test_points_revisions(spark):
    """Match 2 is from 1 April 2014, so balls count as published until the 3rd. A's four was sent
    as a single; C's catch came late, and C has no points before facing a ball; G's wicket was in time."""
    early, late = dt.datetime(2014, 4, 2, 23, 59), dt.datetime(2014, 4, 3)
    first = [ball(2, 0, 1, "A", "B", 1), ball(2, 0, 2, "A", "G", 0, 1, "bowled")]
    then = [ball(2, 0, 1, "A", "B", 4), ball(2, 0, 3, "C", "B", 3), ball(2, 0, 4, "A", "B", 0, 1, "caught", "C"),
            ball(77, 0, 1, "A", "B", 1)]
    feed = spark.createDataFrame(ball_rows(first, early) * 2 + ball_rows(then, late), DELIVERIES_SCHEMA)
    got = {r.player_name: tuple(r)[2:] for r in points_revisions(feed, matches_df(spark)).collect()}
    assert got == {"A": (2, 8, 6), "C": (0, 10, 10), "B": (0, 25, 25)}
    in_time = spark.createDataFrame(ball_rows(first + then[:3], early), DELIVERIES_SCHEMA)
    assert points_revisions(in_time, matches_df(spark)).count() == 0
