"""Positions in a global order, found without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import scratch_path

PART_BITS = 33  # monotonically_increasing_id: partition above these bits, position below


def number_rows(df: DataFrame, *order: Column | str, name: str = "position", per: str | None = None) -> DataFrame:
    """``df`` with a column ``name``: each row's place from 0 in the given order, which must
    start with ``per`` if that is set; places then start anew for each value of that column.

    The rows are range-partitioned, sorted within each partition and written once in the
    shared storage folder. A row's place is its place in its partition plus the sizes
    of the partitions before. Equal rows get places next to each other; name enough
    columns for a total order, else places within ties differ between runs.
    """
    path = scratch_path(df.sparkSession, "numbered")
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn(name, F.monotonically_increasing_id()).write.parquet(path))
    placed = df.sparkSession.read.parquet(path)
    part = F.shiftright(name, PART_BITS)
    keys = [] if per is None else [per]
    sizes = placed.groupBy(part.alias("_part"), *(F.col(k).alias("_per") for k in keys)).agg(
        F.count("*").alias("_size"), F.min(name).alias("_first"))
    # One row per partition and value: as many as there are partitions and values together.
    before = Window.partitionBy(*(["_per"] if keys else [])).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select("_part", *(["_per"] if keys else []), (
        F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    same = part == F.col("_part")
    if keys:
        same &= F.col(per).eqNullSafe(F.col("_per"))
    else:
        starts = F.broadcast(starts)
    return placed.join(starts, same).withColumn(name, F.col(name) + F.col("_start")).select(*df.columns, name)
