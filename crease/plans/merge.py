"""Keeping a stored feature table current as matches arrive or change.

The table is kept as changes per epoch (see ``crease.streaming.changelog``): the first holds
every row, each merge adds the rows that it changed, and readers take the newest of each. Beside them
lies a digest of every match's figures, which tells a merge what arrived since.

All of a player's features come from that player's own figures. So a merge computes the
features of players who appear in a changed match, before or after the change, and of these
it writes the rows that differ from the stored ones. Digests are written last: after a stop the
next merge does the same again, and merging the same arrivals twice writes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.features import FEATURE_COLUMNS, player_match_features
from crease.operators.stats import FIGURE_KEY
from crease.session import scratch_path
from crease.streaming.changelog import epoch_writer, newest_epoch, newest_epoch_rows, newest_per_key, read_changes


def match_digests(figures: DataFrame) -> DataFrame:
    """match_id and a digest of the figures of everyone in the match."""
    sets = ("sides", "bat_teams", "bowl_teams")
    row = F.xxhash64(*(F.sort_array(c) if c in sets else F.col(c) for c in sorted(figures.columns)))
    return figures.groupBy("match_id").agg(F.bit_xor(row).alias("digest"))


def _lookup(df: DataFrame, other: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Join on equality in ``columns``, NULL being equal to NULL; those of ``other`` get a leading underscore."""
    other = other.withColumnsRenamed({c: f"_{c}" for c in columns})
    return df.join(other, reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns)), how)


def write_feature_table(path: str, figures: DataFrame, bounds: list[int] | None = None) -> None:
    """Start a stored feature table at a new ``path`` with the features of all figures."""
    features = player_match_features(None, figures=figures, bounds=bounds)
    epoch_writer(f"{path}/rows")(features.withColumn("present", F.lit(True)), 0)
    epoch_writer(f"{path}/matches")(match_digests(figures), 0)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored feature table as of the last merge."""
    rows = newest_epoch_rows(read_changes(spark, f"{path}/rows"), FIGURE_KEY)
    return rows.where("present").select(*FEATURE_COLUMNS)


def changed_matches(spark: SparkSession, path: str, figures: DataFrame) -> DataFrame:
    """match_id and the new digest (NULL if there are no figures any more) of matches that changed."""
    before = newest_per_key(read_changes(spark, f"{path}/matches"), ["match_id"]).withColumnRenamed("digest", "before")
    return (_lookup(match_digests(figures), before, ["match_id"], "full")
            .where(~F.col("digest").eqNullSafe(F.col("before")))
            .select(F.coalesce("match_id", "_match_id").alias("match_id"), "digest"))


def changed_rows(stored: DataFrame, figures: DataFrame, matches: DataFrame,
                 bounds: list[int] | None = None) -> DataFrame:
    """The feature rows that the changed ``matches`` make different from the ``stored`` ones.

    They come as all rows of a match and player; ``present`` is false for one that is gone.
    """
    matches = matches.select("match_id")
    players = reduce(DataFrame.unionByName, (
        _lookup(rows, matches, ["match_id"], "left_semi").select("player_name") for rows in (figures, stored))).distinct()
    fresh = player_match_features(None, figures=_lookup(figures, players, ["player_name"], "left_semi"), bounds=bounds)
    old = _lookup(stored, players, ["player_name"], "left_semi")
    different = (fresh.withColumn("times", F.lit(1)).unionByName(old.withColumn("times", F.lit(-1)))
                 .groupBy(*FEATURE_COLUMNS).agg(F.sum("times").alias("times")).where("times <> 0")
                 .select(*FIGURE_KEY).distinct())
    rest = [c for c in FEATURE_COLUMNS if c not in FIGURE_KEY]
    return _lookup(different, fresh.withColumn("present", F.lit(True)), FIGURE_KEY, "left").select(
        *FIGURE_KEY, *rest, F.coalesce("present", F.lit(False)).alias("present"))


def merge_new_match_features(spark: SparkSession, path: str, figures: DataFrame,
                             bounds: list[int] | None = None) -> DataFrame:
    """Bring the stored table at ``path`` up to date with ``figures``, the per player and match
    figures of all clean data; return the stored table."""
    found = scratch_path(spark, "changed-matches")
    changed_matches(spark, path, figures).write.parquet(found)
    matches = spark.read.parquet(found)
    if not matches.isEmpty():
        rows = changed_rows(read_feature_table(spark, path), figures, matches, bounds)
        epoch_writer(f"{path}/rows")(rows, newest_epoch(spark, f"{path}/rows") + 1)
        epoch_writer(f"{path}/matches")(matches, newest_epoch(spark, f"{path}/matches") + 1)
    return read_feature_table(spark, path)
