"""The quality classifier on made-up texts: held-out accuracy and odd rows."""

import random

import numpy as np
import pytest

from crease.llm.quality import follow_the_leader, score_quality, word_features

SCHEMA = "doc_id long, text string, score string, predicted string"
WORDS = [a + b for a in "ston riv gre walk lig und hil tre hous fie".split() for b in ("e", "er", "en", "ing", "s", "y")]


def text(rng, good):
    words = [rng.choice(WORDS) for _ in range(rng.randint(20, 80))]
    if good:
        return " ".join(words)
    kind = rng.randrange(3)
    return " ".join([w.upper() + "!!" for w in words] if kind == 0 else [w + " |" for w in words] if kind == 1
                    else [w for w in words[:9] for _ in range(7)])


def test_word_features():
    slots, values = word_features("a b a b")
    assert slots[0] == 0 and len(slots) == 1 + 2 + 3  # a, b; start-a, a-b, b-a
    assert values[1:] @ values[1:] == pytest.approx(1)
    for nothing in (None, "", " \n"):
        assert word_features(nothing)[0].tolist() == [0] and word_features(nothing)[1].tolist() == [1.0]
    once, often = word_features("é " * 9), word_features("é " * 900_000)  # the second is read in stretches
    assert once[0].tolist() == often[0].tolist()


def test_follow_the_leader():
    """One slot decides, the other is noise: only the first gets a large weight."""
    rng = random.Random(4)
    examples = [(np.array([0, 1 + label, 3 + rng.randrange(2)]), np.ones(3), float(label)) for label in [0, 1] * 50]
    weights = follow_the_leader(examples, 5)
    assert weights[2] > 1 and weights[1] < -1 and abs(weights[3] - weights[4]) < 1


def test_score_quality(spark):
    rng = random.Random(6)
    truth = {i: int(rng.random() < 0.7) for i in range(900)}
    rows = [(i, text(rng, good)) for i, good in truth.items()] + [(1 << 60, None), (None, "stone"), (1001, ""), (1002, " ")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows + rows[:30]], SCHEMA).repartition(6)
    labels = spark.createDataFrame([(i, q) for i, q in truth.items() if i % 3] + [(5000, 1), (None, 0), (7, None)],
                                   "doc_id long, quality int")
    got = score_quality(docs, labels).collect()
    assert len(got) == len(rows) + 30 and {r.doc_id for r in got} == {i for i, _ in rows}
    held_out = [r for r in got if r.doc_id in truth and r.doc_id % 3 == 0]
    assert np.mean([r.predicted == truth[r.doc_id] for r in held_out]) > 0.97
    assert len({r.score for r in got if r.doc_id in (1 << 60, 1001, 1002)}) == 1
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert sorted(map(str, got)) == sorted(map(str, score_quality(docs.repartition(2), labels).collect()))


def test_no_labels(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(nothing, labels).count() == 0
    assert [r.score for r in score_quality(spark.createDataFrame([(1, "a", "x", "y")], SCHEMA), labels).collect()] == [0.5]
