"""The range-split rolling window equals the plain window on random careers."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from crease.operators.form import rolling_means


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=6))
def test_split_window_equals_plain(spark, seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        player = rng.choice(["hot"] * 6 + ["p1", "p2", None])
        match = rng.choice([None] + list(range(1, 60)))
        runs = rng.choice([None, 0, 4, 10, 31])
        rows.append((match, player, rng.choice(["T1", "T2", None]), f"O{i}", runs))
    df = spark.createDataFrame(rows, "match_id bigint, player_name string, player_team string, "
                                     "opponent_team string, runs long")
    cols = {"avg": "runs"}
    plain = rolling_means(df, ["player_name"], cols, n)
    bounds = [5, 12, 13, 30, 44, 58]
    split = rolling_means(df, ["player_name"], cols, n, bounds)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_split_window_shuffles_by_player_and_range(spark):
    import re
    rows = [(m, "hot", "T", "O", m % 7) for m in range(1, 200)]
    df = spark.createDataFrame(rows, "match_id bigint, player_name string, player_team string, "
                                     "opponent_team string, runs long")
    out = rolling_means(df, ["player_name"], {"avg": "runs"}, 5, [50, 100, 150])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(player_name#\d+, _bucket#\d+", plan)
    keys = {r["_b"] for r in out.selectExpr(
        "size(filter(array(50L, 100L, 150L), x -> x <= match_id)) AS _b").collect()}
    assert keys == {0, 1, 2, 3}                               # the hot player spans four ranges
