"""Latest versions, quarantine and the feed quality report on invented rows."""

import datetime as dt

from crease.operators.quality import delivery_quality_report
from crease.sources import clean as cleaning
from crease.sources.clean import latest_matches, split_valid, latest_balls
from crease.sources.schemas import BALL_KEY, DELIVERIES_SCHEMA
from tests.fixtures import ball_rows, matches_df

T1, T2 = dt.datetime(2014, 4, 1, 18), dt.datetime(2014, 4, 5, 9)


def feed(spark):
    base = [(2, 1, 0, 1, "X", "Y", "A", "B", 4, 4, None, 0, None, None),
            (2, 1, 0, 2, "X", "Y", "A", "B", 0, 0, None, 0, None, None)]
    rows = ball_rows(base, T1)
    rows.append(rows[0])                                       # exact repeat
    fixed = list(ball_rows(base[1:], T2)[0])
    fixed[9], fixed[11] = 6, 6                                 # later correction, arrives late
    bad = list(ball_rows([(9, 1, 0, 1, "X", "Y", "A", "B", 1, 1, None, 0, None, None)], T1)[0])
    bad[11] = 0                                                # total_runs wrongly 0
    return spark.createDataFrame(rows + [tuple(fixed), tuple(bad)], DELIVERIES_SCHEMA)


def test_latest_version_and_quarantine(spark):
    clean, quarantine = split_valid(latest_balls(feed(spark)))
    got = sorted((r.match_id, r.ball, r.batsman_runs) for r in clean.collect())
    assert got == [(2, 1, 4), (2, 2, 6)]
    (q,) = quarantine.collect()
    assert q.match_id == 9 and "total_runs" in q.reason


def test_balls_are_chosen_and_ordered_in_small_ranges(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10)
    base = [(m, 1, o, b, "X", "Y", "A", "B", 1, 1, None, 0, None, None) for m in (3, 1, 2) for o in range(4) for b in range(1, 7)]
    rows = spark.createDataFrame(ball_rows(base, T2) + ball_rows(base, T1), DELIVERIES_SCHEMA)
    ordered = cleaning.latest_balls_in_order(rows)
    parts = ordered.select(*BALL_KEY, "ingested_at").rdd.glom().collect()
    assert len(parts) == 15 and max(map(len, parts)) < 30
    assert [tuple(r) for part in parts for r in part] == [(m, 1, o, b, T2) for m in (1, 2, 3) for o in range(4) for b in range(1, 7)]


def test_latest_match_version(spark):
    m = matches_df(spark).unionByName(matches_df(spark))      # every match twice
    assert latest_matches(m).count() == 9


def test_quality_report_law(spark):
    rep = {r.match_id: r for r in delivery_quality_report(feed(spark), matches_df(spark)).collect()}
    r2 = rep[2]
    assert (r2.raw_rows, r2.repeat_rows, r2.superseded_rows) == (4, 1, 1)
    assert r2.raw_rows == r2.repeat_rows + r2.superseded_rows + 2
    assert r2.late_rows == 1 and r2.has_match
    assert rep[9].invalid_balls == 1
