"""Ratings, chances of a chase and errors of predictions, on made-up matches and over a folder."""

import pytest
from pyspark.sql import functions as F

from crease.models import chases
from crease.operators.ratings import team_ratings
from crease.plans import jobs, model_jobs


def test_team_ratings(spark):
    """Two wins of A, the second for less; a tie; other competitions and matches that don't count."""
    rows = [(3, "L", "B", "A", "tie", "A"), (1, "L", "A", "B", "runs", "A"), (2, "L", "B", "A", "wickets", "A"),
            (4, "L", "A", "A", "runs", "A"), (5, "L", "A", "B", "runs", None), (6, "L", "A", "B", "runs", "C"),
            (7, "L", "A", "B", "no result", None), (8, "M", "A", "B", "runs", "B")]
    matches = spark.createDataFrame(rows, "id long, competition string, team1 string, team2 string, result string, winner string")
    got = {(r.id, r.team): r for r in team_ratings(matches).collect()}
    assert set(got) == {(i, t) for i in (1, 2, 3, 8) for t in "AB"}
    assert (got[1, "A"].rating_after, got[1, "B"].rating_after, got[8, "A"].rating_after) == (1510, 1490, 1490)
    expected = 1 / (1 + 10 ** (-20 / 400))
    assert got[2, "A"].expected == pytest.approx(expected)
    assert got[2, "A"].rating_after == pytest.approx(1510 + 20 * (1 - expected)) == got[3, "A"].rating_before
    assert got[3, "A"].score == 0.5 and got[3, "A"].rating_after < got[3, "A"].rating_before
    assert team_ratings(matches.where("id < 0")).count() == 0


def test_ratings_over_a_folder_keep_their_sum(spark, tiny_dir):
    per_match = jobs.team_ratings(spark, tiny_dir).groupBy("id").agg(
        F.count("*").alias("n"), F.sum("expected").alias("one"), F.sum(F.expr("rating_after - rating_before")).alias("zero")).collect()
    assert per_match and all(r.n == 2 and abs(r.one - 1) < 1e-12 and abs(r.zero) < 1e-9 for r in per_match)


def test_win_chances_add_up_to_the_wins(spark, tiny_dir):
    got = model_jobs.chase_win_chances(spark, tiny_dir).cache()
    off = F.col("win_chance") - F.col("won").cast("double")
    sums = got.agg(F.sum(off), *(F.sum(off * F.col(c)) / F.sum(c) for c in chases.STATE)).first()
    assert got.count() > 100 and all(abs(s) < 1e-6 for s in sums)
    assert got.where("win_chance <= 0 OR win_chance >= 1").count() == 0


def test_chases_that_all_ended_alike(spark):
    states = spark.createDataFrame([(1, 0, 50, 60, 7, True), (1, 1, 40, 54, 7, True)],
                                   "match_id long, over_no int, runs_needed long, balls_left long, wickets_left long, won boolean")
    assert [r.win_chance for r in chases.chase_win_chances(states).collect()] == [1.0, 1.0]
    assert chases.chase_win_chances(states.where("NOT won")).count() == 0
