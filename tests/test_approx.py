"""Sketch-based queries against exact answers computed on the same tables."""

from pyspark.sql import functions as F

from crease.operators import approx
from crease.operators.profile import approx_profile, profile
from crease.plans import inputs, jobs


def test_distinct_players_within_bounds(spark, tiny_dir):
    b = inputs.balls(spark, tiny_dir)
    got = {(r.season, r.competition): r for r in approx.approx_distinct_players(b).collect()}
    names = b.where("match_id IS NOT NULL").select(
        "season", "competition", F.explode(F.array("batter", "bowler")).alias("n"))
    exact = names.groupBy("season", "competition").agg(
        F.countDistinct("n").alias("players"), (F.count(F.lit(1)) / 2).alias("balls"))
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        g = got[(r.season, r.competition)]
        assert g.balls == r.balls
        tol = 2 if r.players < 100 else 0.05 * r.players
        assert abs(g.players - r.players) <= tol


def test_top_matchups_are_the_heaviest(spark, tiny_dir):
    d = inputs.clean_balls(spark, tiny_dir)
    got = approx.top_matchups(d).collect()
    counts = sorted((r["count"] for r in d.where("batter IS NOT NULL AND bowler IS NOT NULL")
                     .groupBy("batter", "bowler").count().collect()), reverse=True)
    assert len(got) == min(100, len(counts))
    kth = counts[len(got) - 1]
    assert all(r.balls >= kth for r in got)
    assert sorted((r.balls for r in got), reverse=True) == counts[:len(got)]


def test_points_quantiles_rank_error(spark, tiny_dir):
    f = inputs.features(spark, tiny_dir)
    got = {r.season: r for r in approx.points_quantiles(f).collect()}
    values = {}
    for r in f.where("season IS NOT NULL").select("season", "fantasy_points").collect():
        values.setdefault(r.season, []).append(r.fantasy_points)
    for season, vs in values.items():
        g, n = got[season], len(vs)
        assert g.rows == n
        for p, q in [(0.25, g.p25), (0.5, g.p50), (0.75, g.p75), (0.9, g.p90)]:
            assert q in vs
            rank = sum(1 for v in vs if v <= q)
            assert abs(rank - p * n) <= max(1.0, 0.01 * n) + vs.count(q)


def test_approx_profile_agrees_with_exact(spark, tiny_dir):
    t = jobs.build_training_set(spark, tiny_dir)
    exact = {r["column"]: r for r in profile(t, jobs.TRAINING_NUMERIC).collect()}
    rough = {r["column"]: r for r in approx_profile(t, jobs.TRAINING_NUMERIC).collect()}
    for c, e in exact.items():
        a = rough[c]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert abs(a["mean"] - e["mean"]) <= 1e-9 * max(1.0, abs(e["mean"]))
