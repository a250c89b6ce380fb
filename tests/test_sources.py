"""Readers, ball flags and table versions on small invented inputs."""

from crease.functions.columns import delivery_flags
from crease.operators.commentary import extract_commentary
from crease.sources.readers import read_page_files, read_training_set
from crease.sources.sinks import complete_versions, read_table, write_table
from tests.fixtures import deliveries_df
from tests.test_commentary import PAGE


def test_delivery_flags(spark):
    flags = {(r.match_id, r.over_no, r.ball): r
             for r in delivery_flags(deliveries_df(spark)).collect()}
    out = flags[(4, 0, 1)]
    assert out.any_wicket and not out.credited_wicket and out.run_out
    assert flags[(5, 0, 2)].credited_wicket and flags[(5, 0, 2)].catch is False
    assert flags[(3, 0, 2)].faced and not flags[(5, 0, 1)].faced   # leg-bye faced, no-ball not
    assert flags[(1, 0, 1)].catch is None                          # no dismissal kind


def test_training_table_csv_round_trip(spark, tmp_path):
    rows = [(1, "2020", "V", "p", "T", "O", None, 2.5, 0.0, None, 12, "Balanced")]
    df = spark.createDataFrame(rows, (
        "match_id bigint, season string, venue string, player_name string, player_team string, "
        "opponent_team string, avg_runs_last_5_innings double, "
        "avg_runs_last_5_innings_at_that_venue double, avg_wickets_last_5 double, "
        "avg_wickets_last_5_innings_at_that_venue double, fantasy_points bigint, "
        "pitch_nature string"))
    path = str(tmp_path / "training_csv")
    df.write.option("header", "true").csv(path)
    back = read_training_set(spark, path, fmt="csv")
    assert [tuple(r) for r in back.collect()] == rows


def test_page_files_are_read_whole(spark, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    (folder / "innings-1.html").write_text(PAGE, encoding="utf-8")
    pages = read_page_files(spark, str(folder))
    got = extract_commentary(pages).collect()
    assert [(r.block_no, r.over_label) for r in got] == [(0, "19.6"), (1, "19.3")]
    assert got[0].page_id.endswith("innings-1.html")


def test_versions_replace_without_deleting(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    write_table(spark.range(5), path)
    assert len(complete_versions(spark, path)) == 2
    assert read_table(spark, path).count() == 5
