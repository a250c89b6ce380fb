"""Declared schemas of the feeds and of the exported training table."""

from pyspark.sql import types as T

MATCHES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("season", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("competition", T.StringType()),
    T.StructField("match_type", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("team1", T.StringType()),
    T.StructField("team2", T.StringType()),
    T.StructField("toss_winner", T.StringType()),
    T.StructField("toss_decision", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("result_margin", T.IntegerType()),
    T.StructField("player_of_match", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("inning", T.IntegerType()),
    T.StructField("over_no", T.IntegerType()),
    T.StructField("ball", T.IntegerType()),
    T.StructField("batting_team", T.StringType()),
    T.StructField("bowling_team", T.StringType()),
    T.StructField("batter", T.StringType()),
    T.StructField("bowler", T.StringType()),
    T.StructField("non_striker", T.StringType()),
    T.StructField("batsman_runs", T.IntegerType()),
    T.StructField("extra_runs", T.IntegerType()),
    T.StructField("total_runs", T.IntegerType()),
    T.StructField("extras_type", T.StringType()),
    T.StructField("is_wicket", T.IntegerType()),
    T.StructField("player_dismissed", T.StringType()),
    T.StructField("dismissal_kind", T.StringType()),
    T.StructField("fielder", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.StringType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("inning", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

REQUEST_MATCHES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("venue", T.StringType()),
    T.StructField("player_team", T.StringType()),
    T.StructField("opponent_team", T.StringType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("pitch_nature", T.StringType()),
    T.StructField("avg_runs_last_5_innings", T.DoubleType()),
    T.StructField("avg_runs_last_5_innings_at_that_venue", T.DoubleType()),
    T.StructField("avg_wickets_last_5", T.DoubleType()),
    T.StructField("avg_wickets_last_5_innings_at_that_venue", T.DoubleType()),
])

TEAM_SHEETS_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("batting_hand", T.StringType()),
    T.StructField("bowling_style", T.StringType()),
])

TRAINING_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("season", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("player_team", T.StringType()),
    T.StructField("opponent_team", T.StringType()),
    T.StructField("avg_runs_last_5_innings", T.DoubleType()),
    T.StructField("avg_runs_last_5_innings_at_that_venue", T.DoubleType()),
    T.StructField("avg_wickets_last_5", T.DoubleType()),
    T.StructField("avg_wickets_last_5_innings_at_that_venue", T.DoubleType()),
    T.StructField("fantasy_points", T.LongType()),
    T.StructField("pitch_nature", T.StringType()),
])

BALL_KEY = ["match_id", "inning", "over_no", "ball"]
MATCH_COLUMNS = [f.name for f in MATCHES_SCHEMA.fields]
DELIVERY_COLUMNS = [f.name for f in DELIVERIES_SCHEMA.fields]
