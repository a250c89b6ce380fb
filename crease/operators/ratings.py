"""Team ratings that move from match to match."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, STEP, SPREAD = 1500.0, 20.0, 400.0


def team_ratings(matches: DataFrame) -> DataFrame:
    """Each team's Elo rating before and after every decided or tied match, a row per match and team.

    A win over a stronger side moves both ratings further than one over a weaker side. Ratings
    belong to a competition, start at 1500 there and last through all seasons. Matches without a
    result, of a team with itself, or won by neither team don't count.

    A rating depends on all earlier ones, so a competition's matches pass through one task, in the
    order of their ids. It streams them and holds one number per team, however many there are.
    """
    tied = F.col("result") == "tie"
    score = F.when(tied, 0.5).when(F.col("winner") == F.col("team1"), 1.0).when(F.col("winner") == F.col("team2"), 0.0)
    used = (matches.where(F.col("result").isin("runs", "wickets", "tie") & (F.col("team1") != F.col("team2")))
            .select("id", "competition", "team1", "team2", score.alias("score")).where("score IS NOT NULL"))

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        competition, ratings = None, {}
        for batch in batches:
            rows = []
            for match in batch.itertuples(index=False):
                if match.competition != competition:
                    competition, ratings = match.competition, {}
                one, two = ratings.get(match.team1, START), ratings.get(match.team2, START)
                expected = 1 / (1 + 10 ** ((two - one) / SPREAD))
                change = STEP * (match.score - expected)
                ratings[match.team1], ratings[match.team2] = one + change, two - change
                rows += [(match.id, competition, match.team1, match.team2, one, expected, match.score, one + change),
                         (match.id, competition, match.team2, match.team1, two, 1 - expected, 1 - match.score, two - change)]
            yield pd.DataFrame(rows, columns=["id", "competition", "team", "opponent", "rating_before", "expected",
                                              "score", "rating_after"])

    return used.repartition("competition").sortWithinPartitions("competition", "id").mapInPandas(
        follow, "id long, competition string, team string, opponent string, rating_before double, "
                "expected double, score double, rating_after double")
