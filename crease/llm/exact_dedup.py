"""Exact de-duplication that no group of copies can overload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SALTS = 16


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document, the copy of its text that stays.

    Texts are equal when they are identical after each run of ASCII white space
    became one space; a null text counts as empty. The smallest id of equal texts
    stays. Returns doc_id, keep_id, group_size, kept and text_sha256, one row per
    input row; other columns of ``docs`` are ignored.

    Equal texts are first combined within a task (Spark's partial aggregation),
    then per digest and salt, then over the salts. Each step groups by the whole
    text and not just its digest. The way back from groups to documents runs over
    the same salts, so a text that a third of all documents share is spread over
    ``SALTS`` tasks both ways. Should two different texts ever have one SHA-256
    digest, the job stops with an error instead of merging them.

    A row whose id and text both repeat an earlier row counts in group_size, but
    only one such row is kept. A null id is kept only if its group has no other.
    """
    # Same result as replacing every run, but single spaces are left alone.
    spaced = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")),
                              r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    texts = docs.select(F.col(id_col).alias("doc_id"), spaced.alias("spaced")).select(
        "doc_id", "spaced", F.sha2("spaced", 256).alias("text_sha256"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    salted = texts.groupBy("text_sha256", "salt", "spaced").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    present = F.bit_or(F.expr("shiftleft(1, salt)"))
    whole = (salted.repartition("text_sha256").groupBy("text_sha256", "spaced")
             .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                  present.alias("salts"))
             .groupBy("text_sha256")
             .agg(F.count("*").alias("texts"), F.min("keep_id").alias("keep_id"),
                  F.sum("group_size").alias("group_size"), F.bit_or("salts").alias("salts")))
    one_text = F.when(F.col("texts") > 1, F.raise_error(F.concat(
        F.lit("different texts share the digest "), F.col("text_sha256"))).cast("long"))
    groups = whole.where("group_size > 1").select(
        "text_sha256", F.coalesce(one_text, "keep_id").alias("keep_id"), "group_size",
        F.explode(F.expr(f"filter(sequence(0, {SALTS - 1}), s -> getbit(salts, s) = 1)"))
        .alias("salt"))
    same_row = Window.partitionBy("text_sha256", "salt", "doc_id").orderBy("doc_id")
    return (texts.select("doc_id", "text_sha256", "salt")
            .join(groups, ["text_sha256", "salt"], "left")
            .withColumn("copy", F.row_number().over(same_row))
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id"))
                     & (F.col("copy") == 1)).alias("kept"),
                    "text_sha256"))
