"""Clean inputs of the jobs, built lazily from the raw feeds in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import hashlib

from crease.operators.balls import REPORT_START, ball_by_ball, matches_since
from crease.session import data_file, small_scans, storage_root
from crease.sources.clean import latest_balls_in_order, latest_matches, split_valid
from crease.sources.readers import (read_deliveries, read_matches, read_pages, read_request_matches, read_requests,
                                    read_team_sheets)
from crease.sources.schemas import DELIVERIES_SCHEMA, MATCHES_SCHEMA
from crease.sources.sinks import current_version, filesystem, read_table, write_table


def raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_matches(spark, data_file(data_dir, "cricket_matches"))


def raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, data_file(data_dir, "deliveries"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, data_file(data_dir, "commentary_pages"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, data_file(data_dir, "points_requests"))


def request_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_request_matches(spark, data_file(data_dir, "request_matches"))


def team_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_team_sheets(spark, data_file(data_dir, "team_sheets"))


def _feed_version(spark: SparkSession, path: str) -> str:
    """Identity of one version of a feed: path, length and modification time of every
    file in it, those in subfolders included."""
    fs, p = filesystem(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


# Layout of the shared clean tables and figures; a change to how they are
# computed bumps it, so tables written by earlier code are not reused.
SHARED_LAYOUT = 3


def shared_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the tables shared by all jobs over this version of the feeds."""
    m_path, d_path = data_file(data_dir, "cricket_matches"), data_file(data_dir, "deliveries")
    key = f"{_feed_version(spark, m_path)}-{_feed_version(spark, d_path)}"
    return f"{storage_root(spark)}/clean/layout{SHARED_LAYOUT}/{key}"


def clean_tables(spark: SparkSession, data_dir: str, rewrite: str | None = None) -> dict[str, str]:
    """Paths of the clean match, ball and quarantine tables of the feeds in ``data_dir``.

    They are written once per version of the raw feed files under the storage
    root and then shared by every job, as the load jobs' outputs are: the
    de-duplication shuffles run once, later jobs scan the stored tables, and
    a lost executor recomputes from them rather than from the raw feeds. ``rewrite``
    names a table, ``matches`` or ``deliveries``, to read from its feed and write anew.
    Balls are stored in playing order, so a search for one match skips the other files.
    """
    root = shared_root(spark, data_dir)
    paths = {"matches": f"{root}/matches", "deliveries": f"{root}/deliveries",
             "quarantine": f"{root}/quarantine", "latest": f"{root}/latest_deliveries"}
    if rewrite == "matches" or current_version(spark, paths["matches"]) is None:
        write_table(latest_matches(raw_matches(spark, data_dir)), paths["matches"])
    if rewrite == "deliveries" or current_version(spark, paths["deliveries"]) is None:
        loader = small_scans(spark)
        latest = loader.read.parquet(
            write_table(latest_balls_in_order(raw_deliveries(loader, data_dir)), paths["latest"]))
        clean, quarantine = split_valid(latest)
        write_table(quarantine, paths["quarantine"])
        write_table(clean, paths["deliveries"])
    return paths


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean match table: the latest version of every match."""
    return read_table(spark, clean_tables(spark, data_dir)["matches"], MATCHES_SCHEMA)


def clean_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ball table: the latest valid version of every ball."""
    return read_table(spark, clean_tables(spark, data_dir)["deliveries"], DELIVERIES_SCHEMA)


def balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined ball table over all matches."""
    return ball_by_ball(clean_matches(spark, data_dir), clean_balls(spark, data_dir))


def balls_since(spark: SparkSession, data_dir: str, since: str = REPORT_START) -> DataFrame:
    return matches_since(balls(spark, data_dir), since)


def busiest(df: DataFrame, *keys: str) -> tuple | None:
    """The key with the most rows (ties to the smallest key), as a tuple; None when empty.

    Used to pick spot-check arguments from the data: one small aggregate
    whose single winning row is fetched.
    """
    nonnull = df.where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
    row = (nonnull.groupBy(*keys).count()
           .orderBy(F.col("count").desc(), *[F.col(k).asc() for k in keys])
           .first())
    return None if row is None else tuple(row[k] for k in keys)


def match_bounds(spark: SparkSession, data_dir: str, buckets: int = 32) -> list[int]:
    """Quantiles of the clean match ids, for splitting per-player windows by match range."""
    from crease.operators.form import match_id_bounds
    return match_id_bounds(clean_matches(spark, data_dir).select(F.col("id").alias("match_id")),
                           buckets)


def figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and match figures of a data folder, stored once per feed version.

    Every player-level job (stats, venue and rolling form, features, leader
    boards) starts from this table; storing it makes each of them a scan of
    a table about fifty times smaller than the balls, instead of one
    aggregation of the balls per branch of their plans.
    """
    from crease.operators.stats import player_match_figures
    path = f"{shared_root(spark, data_dir)}/figures"
    if current_version(spark, path) is None:
        write_table(player_match_figures(balls(spark, data_dir)), path)
    return read_table(spark, path)


def stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-match stats of a data folder (one row per appearance)."""
    from crease.operators.stats import stats_from_figures
    return stats_from_figures(figures(spark, data_dir))


def features(spark: SparkSession, data_dir: str):
    """The player-match feature table over a data folder."""
    from crease.operators.features import player_match_features
    return player_match_features(balls(spark, data_dir), figures=figures(spark, data_dir),
                                 bounds=match_bounds(spark, data_dir))
