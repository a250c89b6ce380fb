"""Rows that once went wrong: neighbours in a batch, ids beside nulls, long texts, clashing columns. All made up."""

import time

import pytest

import corpus_pipeline
from crease.llm import decontamination, jaccard_join, language_id, license_scan, suffix_dedup, toxicity, url_filter

LARGE = (1 << 60) + 1


def test_language_ignores_neighbours(spark):
    made = [(0, "the hill and the river " * 20, "en"), (1, "das haus und der wald " * 20, "de")]
    asked = [(2, "a", None), (3, "hill", None), (4, "a", None), (5, "haus", None), (6, "a", None)]
    schema = "doc_id long, text string, lang string"

    def predict(rows):
        docs = spark.createDataFrame(made + rows, schema).coalesce(1)
        got = language_id.identify_language(docs, docs["lang"].isNotNull()).collect()
        return {r.doc_id: (r.lang_pred, round(r.score, 9), round(r.cross_entropy, 9)) for r in got if r.doc_id > 1}

    together = predict(asked)
    assert together[2] == together[4] == together[6] and together[3][0] == "en" and together[5][0] == "de"


@pytest.mark.parametrize("apply", [
    license_scan.scan_licenses, suffix_dedup.remove_repeats, jaccard_join.jaccard_components,
    lambda docs: url_filter.judge_urls(docs, [], id_col="doc_id", url_col="text"),
    lambda docs: language_id.identify_language(docs, docs["doc_id"].isNotNull()),
    lambda docs: toxicity.score_toxicity(docs, docs.selectExpr("doc_id", "1 AS toxic")),
    lambda docs: decontamination.find_items(docs, docs.selectExpr("a AS item_id", "text").limit(1)),
])
def test_ids_beside_nulls_and_clashing_columns(spark, apply):
    text = "the stone river runs under the green hill and over the old house"
    rows = [(None, text, "en", 1, 2, 3), (LARGE, text, "en", 1, 2, 3), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, a int, b int, row int").coalesce(1)
    assert LARGE in {r.doc_id for r in apply(docs).collect()}


def test_many_license_lines_take_linear_time():
    rules = license_scan.signatures()
    words = frozenset(f" {phrase} " for phrase in license_scan.PHRASES)
    began = time.monotonic()
    n_words, n_base, first, last, *_ = license_scan.scan_text("cc by " * 100_000, [r for r in rules if not r], words)
    assert (n_words, n_base, first, last) == (200_000, 100_000, 0, 199_998) and time.monotonic() - began < 5


def test_short_items_and_repeated_characters(spark):
    """Items of any length are found, and a text of one repeated character takes seconds."""
    items = [(1, "Yes"), (2, "yes"), (3, "to be or"), (4, "exactly a line"), (5, "_" * 50), (6, "_" * 200), (7, " "), (8, None)]
    texts = ["so\nYES  it is", "yesterday, to  be or not", "see: exactly a line.", "exactly one line", "_" * 300_000, "_" * 49, None, ""]
    began = time.monotonic()
    found = decontamination.find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.place, r.edits) for r in found if r.doc_id < 4) == [
        (0, 1, 3, 0), (0, 2, 3, 0), (1, 3, 11, 0), (2, 4, 5, 0)]
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found if r.doc_id > 3) == [(4, 5, 0), (4, 6, 0), (5, 5, 1)]
    assert time.monotonic() - began < 60


def test_matches_equal_brute_force(spark):
    """Every text of few letters against every item: found if and only if the edits fit the budget."""
    import random
    import numpy as np
    rng = random.Random(4)

    def fewest_edits(item, text):
        row = [0] * (len(text) + 1)
        for i, letter in enumerate(item, 1):
            above, row = row, [i]
            for j, other in enumerate(text, 1):
                row.append(min(above[j - 1] + (letter != other), above[j] + 1, row[j - 1] + 1))
        return min(row)

    def edit(text, times):
        for _ in range(times):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1:]
        return text

    items = ["".join(rng.choices("abcd", k=rng.randint(12, 120))) for _ in range(12)]
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 60))) + edit(rng.choice(items), rng.randint(0, 8))
             + "".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(60)]
    budget = decontamination.edit_budget(np.array(list(map(len, items))), 0.06)
    want = {(d, i): n for d, text in enumerate(texts) for i, item in enumerate(items)
            if (n := fewest_edits(item, text)) <= budget[i]}
    found = decontamination.find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.edits for r in found.collect()} == want and len(want) > 20


def test_pipeline(spark, tmp_path):
    """Of these documents go: the toxic ones, a copy, a near copy and a leak; the rest may be mixed."""
    import random
    rng = random.Random(8)
    words = "the stone river green walk light over under hill tree house old mill road cold lake".split()

    def prose(n):
        return " ".join(rng.choice(words) + rng.choice(["", "s", "ed"]) for _ in range(n))

    clean = [prose(80) for _ in range(60)]
    toxic = [prose(40) + " blockhead numbskull nitwit" * 3 for _ in range(40)]
    item = prose(30)
    texts = clean + toxic + [clean[0], clean[1] + " end", prose(20) + " " + item + " " + prose(20)]
    rows = [(i, t, "en", "ab"[i % 2], 7) for i, t in enumerate(texts)] + [(None, prose(50), "en", None, 7)] * 2
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, repeats int").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(60 <= i < 100)) for i in range(100)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = [r.doc_id for r in got if r.doc_id is not None]
    assert len(kept) == len(set(kept)) and set(kept) <= set(range(60)) | {101} and not {1, 101} <= set(kept)
    assert len(kept) > 30 and all(1 <= r.repeats <= 3 for r in got)
