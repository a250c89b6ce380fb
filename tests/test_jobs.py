"""Jobs over small hand-built feeds: what they read, their columns and worked figures."""

import pytest
from crease.operators.stats import player_match_stats
from crease.plans import jobs

from .fixtures import BALLS, ball_rows, deliveries_df, matches_df


@pytest.fixture
def feeds(spark, tmp_path):
    matches_df(spark).write.parquet(str(tmp_path / "cricket_matches.parquet"))
    deliveries_df(spark, BALLS[:3]).write.parquet(str(tmp_path / "deliveries.parquet" / "part=1"))
    return tmp_path


def test_new_files_in_subfolders_are_read(spark, feeds):
    assert jobs.load_deliveries(spark, str(feeds)).count() == 3
    assert jobs.player_match_stats(spark, str(feeds)).where("runs_scored > 5").count() == 1
    deliveries_df(spark, BALLS[3:]).write.mode("append").parquet(str(feeds / "deliveries.parquet" / "part=1"))
    assert jobs.load_deliveries(spark, str(feeds)).count() == len(ball_rows())
    assert jobs.player_match_stats(spark, str(feeds)).where("match_id = 8").count() == 2


def test_lookups_need_both_names(spark, tiny_dir):
    with pytest.raises(ValueError, match="both names"):
        jobs.opponent_report_lookup(spark, tiny_dir, player="A")
    with pytest.raises(ValueError, match="both names"):
        jobs.head_to_head_lookup(spark, tiny_dir, bowler="B")
