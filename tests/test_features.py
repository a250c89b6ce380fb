"""Hand-worked player-match figures, rolling and venue form, points and the training table."""

import pytest

from crease.operators import features, form
from crease.operators.stats import player_match_figures, player_match_stats
from tests.fixtures import balls_df


def by_player(df, name):
    return sorted((r for r in df.collect() if r.player_name == name), key=lambda r: r.match_id)


def test_feature_table_hand_worked(spark):
    f = features.player_match_features(balls_df(spark))
    assert f.count() == 20
    a = by_player(f, "A")
    assert [r.runs_scored for r in a] == [6, 4, 2, 1, 4, 3, 0, None]
    assert [r.avg_runs_last_5 for r in a][1:] == pytest.approx([6.0, 5.0, 4.0, 3.25, 3.4, 2.8, 2.0])
    assert a[0].avg_runs_last_5 is None
    assert [r.avg_runs_last_5_venue for r in a][:6] == pytest.approx([2.8] * 6)
    assert a[6].avg_runs_last_5_venue == 0.0 and a[7].avg_runs_last_5_venue is None
    assert all(r.avg_wickets_last_5_venue == r.avg_runs_last_5_venue for r in a)
    assert [r.fantasy_points for r in a] == [12, 8, 4, 2, 8, 6, 0, 0]
    b = by_player(f, "B")
    assert [r.wickets_taken for r in b] == [None, 1, None, None, 2, None, None, None]
    assert [r.avg_wickets_last_5 for r in b][2:] == pytest.approx([1.0, 1.0, 1.0, 1.5, 1.5, 2.0])
    assert [r.fantasy_points for r in b] == [0, 25, 0, 4, 50, 0, 0, 4]
    pts = {r.player_name: r.fantasy_points for r in f.where("match_id = 5").collect()}
    assert (pts["E"], pts["F"], pts["G"]) == (0, 2, 4)
    assert "C" not in {r.player_name for r in f.collect()}   # fielding only
    (empty,) = f.where("match_id IS NULL").collect()
    assert (empty.player_name, empty.player_team, empty.fantasy_points) == (None, "", 0)


def test_venue_bowling_form_counts_any_wicket(spark):
    v = {(r.player, r.team, r.venue): r.avg_wickets
         for r in form.venue_bowling_form(player_match_figures(balls_df(spark))).collect()}
    assert v[("B", "Y", "Wankhede Stadium")] == pytest.approx(4 / 3)


def test_stats_name_on_both_sides(spark):
    from crease.operators.balls import ball_by_ball
    from tests.fixtures import deliveries_df, matches_df
    rows = [(2, 1, 0, 1, "X", "Y", "A", "B", 4, 4, None, 0, None, None),
            (2, 1, 0, 2, "X", "Y", "C", "A", 1, 1, None, 1, "bowled", None)]
    b = ball_by_ball(matches_df(spark), deliveries_df(spark, rows))
    s = [r for r in player_match_stats(b).collect() if r.player_name == "A"]
    assert len(s) == 2 and {r.player_team for r in s} == {"X", "Y"}
    assert all((r.runs_scored, r.wickets_taken) == (4, 1) for r in s)


def test_point_in_time_never_looks_ahead(spark):
    f = features.features_point_in_time(balls_df(spark))
    a = by_player(f, "A")
    assert a[0].avg_runs_last_5_venue is None
    assert a[1].avg_runs_last_5_venue == 6.0                 # only match 1 before it


def test_training_set_hand_worked(spark):
    t = features.training_set(features.player_match_features(balls_df(spark)))
    got = t.collect()
    assert len(got) == 18
    venues = {r.match_id: (r.venue, r.pitch_nature) for r in got if r.match_id is not None}
    assert all(venues[m] == ("Wankhede Stadium", "Balanced") for m in range(2, 8))
    assert venues[8] == ("Sharjah Cricket Stadium", "Batting-friendly")
