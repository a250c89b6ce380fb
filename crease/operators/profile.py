"""Summary statistics of the numeric columns of a table, exact or approximate.

The columns are unpivoted into (column, value) rows and aggregated per
column in one scan. The exact quantiles interpolate linearly between the
sorted values at position ``p * (count - 1)``. These are found from the values'
places in a global order (see ``crease.operators.ranks``), so no task holds a
column. The approximate variant needs no sort: its sketch has a fixed size
and a rank error of ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.operators.ranks import number_rows

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
QUARTILES = [0.25, 0.5, 0.75]


def numeric_columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES)]


def _long_form(df: DataFrame, columns: list[tuple[str, str]] | None) -> DataFrame:
    columns = numeric_columns(df) if columns is None else columns
    pairs = F.array(*[F.struct(F.lit(name).alias("column"), F.lit(dtype).alias("dtype"),
                               F.col(name).cast("double").alias("value"))
                      for name, dtype in columns])
    return df.select(F.inline(pairs))


def _profile(long: DataFrame, quantiles) -> DataFrame:
    agg = long.groupBy("column", "dtype").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        quantiles.alias("q"),
        F.max("value").alias("max"))
    return agg.select("column", "dtype", "count", "mean", "std", "min",
                      F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"), "max")


def exact_quartiles(long: DataFrame) -> DataFrame:
    """column and q, the array of its quartiles, for (column, value) rows."""
    placed = number_rows(long.where("value IS NOT NULL").select("column", "value"), "column", "value", per="column")
    last = placed.groupBy("column").agg(F.max("position").alias("last"))
    wanted = last.select("column", F.posexplode(F.array(*(F.lit(p) * F.col("last") for p in QUARTILES))).alias("i", "at"))
    # The two neighbours of each quartile's position, weighted by nearness, add up to it.
    nearness = F.when(F.col("position") == F.floor("at"), F.floor("at") + 1 - F.col("at")).otherwise(F.col("at") - F.floor("at"))
    return (placed.join(F.broadcast(wanted), "column").where("position IN (floor(at), floor(at) + 1)")
            .groupBy("column", "i").agg(F.sum(F.col("value") * nearness).alias("quartile"))
            .groupBy("column").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "quartile"))),
                                               lambda q: q["quartile"]).alias("q")))


def profile(df: DataFrame, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per numeric column: type, count, mean, sample deviation, min, exact quartiles, max."""
    long = _long_form(df, columns)
    summary = _profile(long, F.lit(None).cast("array<double>")).drop("q25", "q50", "q75")
    quartiles = exact_quartiles(long).withColumnRenamed("column", "_column")
    return summary.join(quartiles, F.col("column") == F.col("_column"), "left").select(
        "column", "dtype", "count", "mean", "std", "min", *(F.col("q")[i].alias(name) for i, name in enumerate(
            ("q25", "q50", "q75"))), "max")


def approx_profile(df: DataFrame, columns: list[tuple[str, str]] | None = None,
                   accuracy: int = 10000) -> DataFrame:
    """As ``profile`` with quartiles from a fixed-size sketch (each an observed value)."""
    return _profile(_long_form(df, columns),
                    F.percentile_approx("value", QUARTILES, accuracy).cast("array<double>"))
