"""The chasing side's chance of winning, learned from how earlier chases went."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE = ["runs_needed", "balls_left", "wickets_left"]
BALLS, WICKETS = 120, 10  # of a twenty-over innings


def chase_states(matches: DataFrame, innings: DataFrame, progress: DataFrame) -> DataFrame:
    """What a chase still needed and had left after each over, and whether it was won.

    Takes clean matches decided by runs or wickets, the innings summary and the innings progress.
    Overs after which the chase was over (no runs needed, no balls or no wickets left) are left out.
    """
    decided = matches.where(F.col("result").isin("runs", "wickets") & F.col("winner").isNotNull()).select(
        F.col("id").alias("match_id"), "winner")
    first = innings.where("inning = 1").select("match_id", F.col("runs").alias("target"))
    second = innings.where("inning = 2").select("match_id", F.col("batting_team").alias("chaser"))
    # One row per match on every side; only the overs have several.
    chases = decided.join(first, "match_id").join(second, "match_id")
    return (progress.where("inning = 2").join(chases, "match_id")
            .select("match_id", "over_no", (F.col("target") + 1 - F.col("runs")).alias("runs_needed"),
                    (BALLS - F.col("legal_balls")).alias("balls_left"), (WICKETS - F.col("wickets")).alias("wickets_left"),
                    F.coalesce(F.col("winner") == F.col("chaser"), F.lit(False)).alias("won"))
            .where(F.least(*STATE) >= 1))


def chase_win_chances(states: DataFrame) -> DataFrame:
    """``states`` with ``win_chance``, by an unpenalised logistic regression on the three numbers.

    Equal states are counted together before the fit, so it works on as many rows as there are
    different states, however many chases there were. If all chases ended alike, that is the chance.
    ``states`` is read three times; pass a stored table.
    """
    counted = states.groupBy(*STATE).agg(F.count("*").cast("double").alias("times"),
                                         F.avg(F.col("won").cast("double")).alias("share"))
    least, most = counted.agg(F.min("share"), F.max("share")).first()
    if least == most and least in (None, 0.0, 1.0):
        return states.withColumn("win_chance", F.lit(least).cast("double"))
    vectors = VectorAssembler(inputCols=STATE, outputCol="state")
    model = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="state", labelCol="share",
                                        weightCol="times", predictionCol="win_chance", tol=1e-12, maxIter=100
                                        ).fit(vectors.transform(counted))
    return model.transform(vectors.transform(states)).drop("state")
