"""Preprocessing, the regressors, metrics and profiles on small invented tables."""

import pytest
from pyspark.sql import functions as F
from crease.operators.profile import approx_profile, profile


def training_rows(spark, xs, labels, names=None):
    names = names or ["p"] * len(xs)
    return spark.createDataFrame(
        [(i, "2020", "V", n, "T", "O", float(x), 0.0, 0.0, 0.0, int(y), "Balanced")
         for i, (x, y, n) in enumerate(zip(xs, labels, names))],
        "match_id bigint, season string, venue string, player_name string, player_team string, "
        "opponent_team string, avg_runs_last_5_innings double, "
        "avg_runs_last_5_innings_at_that_venue double, avg_wickets_last_5 double, "
        "avg_wickets_last_5_innings_at_that_venue double, fantasy_points bigint, pitch_nature string")


def test_profile_exact_and_approx(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x bigint")
    (p,) = profile(df).collect()
    assert (p["dtype"], p["count"], p["mean"]) == ("bigint", 4, 2.5)
    assert (p.q25, p.q50, p.q75) == (1.75, 2.5, 3.25)
    assert p.std == pytest.approx(1.2910, abs=1e-4)
    (q,) = approx_profile(df).collect()
    assert q.q50 in (2.0, 3.0) and q.min == 1.0 and q.max == 4.0


def test_exact_quartiles_over_many_partitions(spark):
    rows = [(i * 37 % 1009 / 7, i % 5 if i % 3 else None) for i in range(1000)]
    df = spark.createDataFrame(rows, "a double, b int").repartition(9)
    got = {r.column: (r.q25, r.q50, r.q75) for r in profile(df).collect()}
    for column in "ab":
        want = df.agg(F.percentile(column, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).first()[0]
        assert got[column] == pytest.approx(tuple(want))
    assert [r.q50 for r in profile(df.where("a < 0")).collect()] in ([], [None, None])
