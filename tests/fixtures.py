"""Small hand-built match and ball tables (invented names) used across tests."""

from __future__ import annotations

import datetime as dt

from crease.sources.schemas import DELIVERIES_SCHEMA, MATCHES_SCHEMA

MATCHES = [  # id, season, date, venue
    (1, "2009", "2009-04-20", "Wankhede Stadium"),
    (2, "2014", "2014-04-01", "Wankhede Stadium"),
    (3, "2014", "2014-04-01", "Wankhede Stadium"),
    (4, "2015", "2015-04-01", "Wankhede Stadium"),
    (5, "2015", "2015-04-05", "Wankhede Stadium"),
    (6, "2016", "2016-04-01", "Wankhede Stadium"),
    (7, "2016", "2016-04-09", "Wankhede Stadium, Mumbai"),
    (8, "2017", "2017-04-01", "Sharjah Cricket Stadium"),
    (9, "2017", "2017-04-02", "Eden Gardens"),
]

BALLS = [  # match, inning, over, ball, bat_team, bowl_team, batter, bowler, runs, total, extra, wkt, kind, fielder
    (1, 1, 0, 1, "X", "Y", "A", "B", 6, 6, None, 0, None, None),
    (2, 1, 0, 1, "X", "Y", "A", "B", 4, 4, None, 0, None, None),
    (2, 1, 0, 2, "X", "Y", "A", "B", 0, 0, None, 1, "caught", "C"),
    (3, 1, 0, 1, "X", "Y", "A", "B", 2, 2, None, 0, None, None),
    (3, 1, 0, 2, "X", "Y", "A", "B", 0, 1, "legbyes", 0, None, None),
    (4, 1, 0, 1, "X", "Y", "A", "B", 1, 1, None, 1, "run out", "B"),
    (5, 1, 0, 1, "X", "Y", "A", "B", 4, 5, "noballs", 0, None, None),
    (5, 1, 0, 2, "X", "Y", "A", "B", 0, 0, None, 1, "bowled", None),
    (5, 1, 0, 3, "X", "Y", "E", "B", 0, 0, None, 1, "caught", "G"),
    (5, 1, 1, 1, "X", "Y", "F", "G", 1, 1, None, 0, None, None),
    (6, 1, 0, 1, "X", "Y", "A", "B", 3, 3, None, 0, None, None),
    (7, 1, 0, 1, "X", "Y", "A", "B", 0, 1, "wides", 0, None, None),
    (8, 1, 0, 1, "Y", "X", "B", "A", 2, 2, None, 0, None, None),
]

T0 = dt.datetime(2020, 1, 1)


def match_rows(rows=MATCHES):
    out = []
    for mid, season, date, venue in rows:
        d = dt.date.fromisoformat(date)
        out.append((mid, season, d, "Test League", "League", venue, None, "X", "Y", None, None,
                    None, "no result", None, None, T0))
    return out


def ball_rows(rows=BALLS, ingested=T0):
    out = []
    for (mid, inn, over, ball, bat_t, bowl_t, batter, bowler, runs, total, extra, wkt, kind,
         fielder) in rows:
        out.append((mid, inn, over, ball, bat_t, bowl_t, batter, bowler, "NS", runs,
                    total - runs, total, extra, wkt, batter if wkt else None, kind, fielder,
                    ingested))
    return out


def matches_df(spark, rows=None):
    return spark.createDataFrame(match_rows(rows or MATCHES), MATCHES_SCHEMA)


def deliveries_df(spark, rows=None):
    return spark.createDataFrame(ball_rows(rows or BALLS), DELIVERIES_SCHEMA)


def balls_df(spark):
    from crease.operators.balls import ball_by_ball
    return ball_by_ball(matches_df(spark), deliveries_df(spark))
