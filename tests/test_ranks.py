import pytest
from pyspark.sql import functions as F

from crease.operators.ranks import number_rows


@pytest.mark.parametrize("parts", [1, 7])
def test_number_rows(spark, parts):
    values = [(i * 37 % 101, i, "ab"[i % 2] if i % 5 else None) for i in range(400)]
    df = spark.createDataFrame(values, "v int, i int, g string").repartition(parts)
    got = {(r.v, r.i): r.position for r in number_rows(df, F.desc("v"), "i").collect()}
    assert got == {(v, i): n for n, (v, i, _) in enumerate(sorted(values, key=lambda r: (-r[0], r[1])))}

    per = {r.i: r.position for r in number_rows(df, "g", "v", "i", per="g").collect()}
    for g in ("a", "b", None):
        assert [per[i] for v, i, h in sorted(r for r in values if r[2] == g)] == list(
            range(sum(r[2] == g for r in values)))


def test_number_rows_of_nothing(spark):
    assert number_rows(spark.createDataFrame([], "v int"), "v").columns == ["v", "position"]
    assert number_rows(spark.createDataFrame([], "v int"), "v").count() == 0
