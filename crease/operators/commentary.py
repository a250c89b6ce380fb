"""Commentary records from saved HTML pages, and their link to the ball table.

Parsing HTML is the one step with no Spark expression: it runs as a
``mapInPandas`` over Arrow batches of pages, one small parser call per page.
Pages without the block id prefix are dropped by a JVM-side filter first, so
only candidate pages cross into Python, and the output is flat rows that the
rest of the plan (joins, writes) handles on the JVM again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.html_blocks import BLOCK_ID_PREFIX, OVER_CLASS, TEXT_CLASS, extract_blocks

COMMENTARY_SCHEMA = "page_id string, block_no int, over_label string, commentary string"

PAGES_PER_TASK = 250


def extract_commentary(pages: DataFrame, id_prefix: str = BLOCK_ID_PREFIX,
                       over_class: str = OVER_CLASS, text_class: str = TEXT_CLASS) -> DataFrame:
    """One row per emitted block of every page: (page_id, block_no, over_label, commentary).

    ``block_no`` is the 0-based position among the page's emitted rows.
    """
    def parse(batches):
        for batch in batches:
            ids, nos, overs, texts = [], [], [], []
            for page_id, html in zip(batch["page_id"], batch["html"]):
                for i, (over, text) in enumerate(extract_blocks(html, id_prefix, over_class,
                                                                text_class)):
                    ids.append(page_id)
                    nos.append(i)
                    overs.append(over)
                    texts.append(text)
            yield pd.DataFrame({"page_id": ids, "block_no": pd.Series(nos, dtype="int32"),
                                "over_label": overs, "commentary": texts})

    candidates = pages.where(F.col("html").contains(id_prefix)).select("page_id", "html")
    # Parsing is the costly step: a table stored as a few large files would
    # otherwise be parsed by as few Python workers, so spread it over the cores. Pages are
    # far smaller in a shuffle than in Python, so their number decides how many go to a task.
    if not candidates.isStreaming:
        candidates = candidates.repartition(max(1, -(-pages.count() // PAGES_PER_TASK)), "page_id")
    return candidates.mapInPandas(parse, COMMENTARY_SCHEMA)


def commentary_ball_link(commentary: DataFrame, pages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Attach each commentary line with an 'over.ball' label to its ball.

    Only rows whose page names a match and innings are kept; the ball's
    batter, bowler and total runs are NULL when the ball is not in the table.
    """
    label = r"^([0-9]+)\.([0-9]+)$"
    meta = pages.where(F.col("match_id").isNotNull() & F.col("inning").isNotNull()).select(
        F.col("page_id").alias("_pid"), "match_id", "inning")
    lines = (commentary.where(F.col("over_label").rlike(label))
             .join(meta, commentary["page_id"] == meta["_pid"], "inner")
             .select("page_id", "block_no", "match_id", "inning",
                     F.regexp_extract("over_label", label, 1).try_cast("int").alias("over_no"),
                     F.regexp_extract("over_label", label, 2).try_cast("int").alias("ball"),
                     "commentary"))
    balls = deliveries.select(F.col("match_id").alias("_m"), F.col("inning").alias("_i"),
                              F.col("over_no").alias("_o"), F.col("ball").alias("_b"),
                              "batter", "bowler", "total_runs")
    # An outer join can't send its left side to all tasks, so it would shuffle every ball.
    # Keep the balls that some line names first: there the few lines can be sent.
    named = lines.select(F.col("match_id").alias("_m"), F.col("inning").alias("_i"),
                         F.col("over_no").alias("_o"), F.col("ball").alias("_b")).distinct()
    balls = balls.join(named, ["_m", "_i", "_o", "_b"])
    cond = ((F.col("match_id") == F.col("_m")) & (F.col("inning") == F.col("_i"))
            & (F.col("over_no") == F.col("_o")) & (F.col("ball") == F.col("_b")))
    return lines.join(balls, cond, "left").select(
        "page_id", "block_no", "match_id", "inning", "over_no", "ball", "commentary",
        "batter", "bowler", "total_runs")
