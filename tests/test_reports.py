"""Hand-worked report cases on the small invented tables."""

import pytest
from crease.operators.balls import ball_by_ball, latest_first, match_timeline, search_batters
from crease.operators.features import best_performances
from tests.fixtures import balls_df


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ball_by_ball_keeps_ballless_match(spark):
    b = balls_df(spark)
    assert b.count() == 13 + 1
    (empty,) = b.where("id = 9").collect()
    assert empty.match_id is None and empty.batter is None


def test_timeline_order_and_cutoff(spark):
    b = balls_df(spark)
    got = [(r.inning, r.over_no, r.ball) for r in match_timeline(b, 5).collect()]
    assert got == [(1, 0, 1), (1, 0, 2), (1, 0, 3), (1, 1, 1)]
    assert match_timeline(b, 1).count() == 0                 # before 2010


def test_latest_first_order(spark):
    got = [(r.season, r.date) for r in latest_first(balls_df(spark)).collect()]
    assert got == sorted(got, key=lambda t: (t[0], t[1]), reverse=True)


def test_search_batters_case_insensitive(spark):
    b = balls_df(spark)
    assert search_batters(b, "%a%").count() == 9             # A's balls from 2010
    assert search_batters(b, "_").count() == 12              # every one-letter batter from 2010


def test_best_performances_order(spark):
    rows = [("B", 3), ("A", 1), (None, 2), ("A", 9), ("B", None), ("A", 4)]
    got = best_performances(spark.createDataFrame(rows, "player_name string, fantasy_points long")).collect()
    assert [tuple(r) for r in got] == [(None, 2), ("A", 9), ("A", 4), ("A", 1), ("B", 3), ("B", None)]
