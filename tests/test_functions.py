"""Column functions and venue tables."""

from pyspark.sql import functions as F

from crease.functions import venues
from crease.functions.columns import overs_text, rate, strip_text


def test_canonical_venue_rules_and_idempotence(spark):
    names = ["Feroz Shah Kotla", "M Chinnaswamy Stadium", "Wankhede Stadium", "st george's oval",
             "Unlisted Ground", None]
    df = spark.createDataFrame([(n,) for n in names], "venue string")
    once = df.select(venues.canonical_venue("venue").alias("v"))
    twice = once.select(venues.canonical_venue("v").alias("v"))
    got = [r.v for r in once.collect()]
    assert got == ["Arun Jaitley Stadium", "M. Chinnaswamy Stadium", "Wankhede Stadium",
                   "St Georges Park", "Unlisted Ground", None]
    assert [r.v for r in twice.collect()] == got


def test_pitch_nature_defaults_to_balanced(spark):
    df = spark.createDataFrame([("Sharjah Cricket Stadium",), ("Kingsmead, Durban",),
                                ("Wankhede Stadium",), (None,)], "v string")
    got = [r.p for r in df.select(venues.pitch_nature("v").alias("p")).collect()]
    assert got == ["Batting-friendly", "Bowling-friendly", "Balanced", "Balanced"]


def test_rate_overs_and_strip(spark):
    df = spark.createDataFrame([(14, 9, 112, "\n\t 19.4  ")], "a int, b int, l long, s string")
    r = df.select(rate("a", "b", 100).alias("sr"), rate("a", F.lit(0)).alias("z"),
                  overs_text("l").alias("o"), strip_text("s").alias("t")).first()
    assert abs(r.sr - 1400 / 9) < 1e-9 and r.z is None and r.o == "18.4" and r.t == "19.4"
