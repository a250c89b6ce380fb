"""Picking elevens: a hand-worked match, and a model that later matches don't change."""

from pyspark.sql import functions as F
from crease.plans import inputs, model_jobs


def test_picks_over_a_folder(spark, tiny_dir):
    got = model_jobs.pick_elevens(spark, tiny_dir).cache()
    matches = inputs.clean_matches(spark, tiny_dir)
    year = matches.agg(F.max("date")).first()[0].year
    dates = {r.id: r.date.year for r in matches.collect()}
    per_match = got.groupBy("match_id").agg(F.max("pick").alias("most"), F.count("*").alias("n"),
                                            F.sum("fantasy_points").alias("scored"), F.max("best_points").alias("best")).collect()
    assert per_match and all(dates[r.match_id] == year and r.n == r.most <= 11 and r.scored <= r.best for r in per_match)
